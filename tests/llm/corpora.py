"""Small synthetic corpora and helpers for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from quotemill import schemas
from quotemill.functions.arrays import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "it's they'LL  x  y  \n z　 é è ß\x1c \x85 ",
    "<|endoftext|> and <|startoftext|>",
    "ΟΔΟΣ İstanbul é a≠ 中文字符 🙂🙃 \x00 12345,678.9",
    "x" * 5000,
    "word " * 6000,
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows with three partitions."""
    schema = schemas.record(doc_id=schemas.LONG, text=schemas.STRING)
    return create_local_df(spark, schema, rows).repartition(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, a column whose name needs quoting, and an unorderable map column."""
    extra_cols = {name: lit("own") for name in (*names, "a.b")}
    return docs.withColumns(extra_cols | {"tags": create_map(lit("k"), lit(1))})


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words of three to eight characters from ``alphabet``."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
