"""Jobs that serve dashboard requests from the clean panel."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import serving
from quotemill.operators.panel import CleaningConfig
from quotemill.operators.published import open_panel, get_or_build_panel
from quotemill.session import resolve_workdir
from quotemill.sources.inputs import Inputs
from quotemill.sources.table import publish


def _load_serving_panel(
    inputs: Inputs, workdir: str | None, rules: CleaningConfig
) -> serving.ServingPanel:
    if workdir:
        published = get_or_build_panel(inputs, workdir, rules)
        return serving.ServingPanel(published.panel, published.items)
    return serving.ServingPanel(open_panel(inputs.spark, inputs.folder, None, rules))


def serve_charts(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Return clean prices for the items named in each chart request."""
    inputs = Inputs(spark, data_dir)
    return _load_serving_panel(inputs, workdir, rules).serve_charts(
        inputs.chart_requests()
    )


def filter_time_series(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Serve requests by item ids and date range, and quarantine those with reversed dates."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.slice_requests()
    publish(
        serving.get_invalid_range_requests(requests),
        f"{resolve_workdir(spark, workdir)}/rejected_requests",
    )
    return _load_serving_panel(inputs, workdir, rules).serve_slices(requests)


def item_name_options(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """List the dashboard's selectable item names with their sort positions and item ids."""
    return serving.get_name_options(open_panel(spark, data_dir, workdir, rules))
