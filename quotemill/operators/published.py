"""Clean panels that are written once and reused by later jobs.

Each panel's directory is named after a hash of its cleaning config and the state of its source
tables, so a change to the store causes a cache miss rather than a stale read. The manifest is
written last as a commit marker, and a directory without one is treated as incomplete.
"""

import hashlib
import json
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.panel import CleaningConfig, clean_panel
from quotemill.operators.reshape import build_item_lookup
from quotemill.schemas import DOUBLE, LONG, STRING, TIMESTAMP, record
from quotemill.sources.files import Folder
from quotemill.sources.inputs import Inputs
from quotemill.sources.table import Table

_NOTE = "published.json"
_ITEMS = record(item_id=LONG, name=STRING)
_PANEL = record(_ITEMS, datetime=TIMESTAMP, price=DOUBLE, margin=DOUBLE, volume=DOUBLE)


class PublishedPanel(NamedTuple):
    """A panel and its item lookup read from storage, and whether this call built them."""

    panel: DataFrame
    items: DataFrame
    built: bool


def get_or_build_panel(
    inputs: Inputs, workdir: str, rules: CleaningConfig = CleaningConfig()
) -> PublishedPanel:
    """Load the current clean panel from ``workdir``, building it first if it doesn't exist.

    The source is the store in ``workdir`` if there is one, and ``inputs`` otherwise.
    """
    spark = inputs.spark
    workdir_inputs = Inputs(inputs.spark, workdir)
    source = workdir_inputs if workdir_inputs.has_store() else inputs
    settings = {name: float(value) for name, value in asdict(rules).items()}
    manifest = json.dumps({"settings": settings, "source": source.state()}, indent=1)
    path = f"{workdir}/panels/{hashlib.sha256(manifest.encode()).hexdigest()[:32]}"

    panel = Table(spark, f"{path}/panel", _PANEL)
    items = Table(spark, f"{path}/items", _ITEMS)
    folder = Folder(spark, path)
    if needs_build := _NOTE not in folder.names():
        panel.overwrite(clean_panel(source.prices(), source.catalog(), rules))
        items.overwrite(build_item_lookup(panel.read()))
        folder.publish_text(_NOTE, manifest)
    return PublishedPanel(panel.read(), items.read(), needs_build)


def open_panel(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None,
    rules: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Return the published panel if ``workdir`` is set, or compute one without publishing it."""
    inputs = Inputs(spark, data_dir)
    if workdir:
        return get_or_build_panel(inputs, workdir, rules).panel
    return clean_panel(inputs.prices(), inputs.catalog(), rules)
