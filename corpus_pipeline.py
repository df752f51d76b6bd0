"""Pipeline that converts raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm import stages

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("toxicity", stages.drop_toxic),
    ("line_dedup", stages.deduplicate_lines),
    ("jaccard_join", stages.deduplicate_documents),
    ("best_fit_packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str, workdir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir``, saving outputs to ``workdir``."""
    return stages.run_stages(spark, STAGES, sf_dir, workdir)
