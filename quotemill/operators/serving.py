"""Filter the clean panel for dashboard requests, individually or in batches.

Always filter after cleaning. Filtering first would change the statistics used for cleaning, and
therefore the values returned.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
)

from quotemill.functions.clock import TimeLike, as_utc, timestamp_literal
from quotemill.operators.distribute import salted_join, with_row_index
from quotemill.operators.reshape import build_item_lookup
from quotemill.session import materialize

# A request for all items fans out into this many requests, one per item shard.
_ITEM_SHARDS = 1024


def filter_items(panel: DataFrame, item_ids: Collection[int] | None) -> DataFrame:
    """Filter by item id. ``None`` keeps all rows; an empty collection keeps none."""
    return (
        panel if item_ids is None else panel.where(col("item_id").isin(list(item_ids)))
    )


def filter_date_range(
    panel: DataFrame, start: TimeLike | None = None, end: TimeLike | None = None
) -> DataFrame:
    """Filter to rows between ``start`` and ``end``, inclusive. ``None`` means unbounded."""
    if start is not None and end is not None and as_utc(start) > as_utc(end):
        raise ValueError(f"The range starts at {start}, after its end at {end}")
    if start is not None:
        panel = panel.where(col("datetime") >= timestamp_literal(start))
    if end is not None:
        panel = panel.where(col("datetime") <= timestamp_literal(end))
    return panel


def get_name_options(panel: DataFrame) -> DataFrame:
    """Return each distinct item name with its sort position and item ids."""
    names = (
        build_item_lookup(panel)
        .groupBy("name")
        .agg(sort_array(collect_list("item_id")).alias("item_ids"))
    )
    options = with_row_index(names, ["name"], "sort_position")
    return options.select("name", "sort_position", "item_ids")


def _is_valid_range(start_col: str, end_col: str) -> Column:
    """Return whether ``start_col <= end_col``. A null is unbounded and always passes."""
    return coalesce(col(start_col) <= col(end_col), lit(True))


def get_invalid_range_requests(requests: DataFrame) -> DataFrame:
    """Return the slice requests whose ``start_date`` is after their ``end_date``."""
    return requests.where(~_is_valid_range("start_date", "end_date"))


def _join_requests_to_panel(request_items: DataFrame, panel: DataFrame) -> DataFrame:
    """Join requests to panel rows, packed as one array per item so the name is shuffled once."""
    row_struct = struct(
        *[column for column in panel.columns if column not in ("item_id", "name")]
    )
    series = panel.groupBy("item_id", "name").agg(
        collect_list(row_struct).alias("cells")
    )
    return salted_join(request_items, series, "item_id").select(
        *request_items.columns, "name", inline("cells")
    )


class ServingPanel:
    """A clean panel and its item lookup table, materialized once and reused across requests.

    For a published panel, pass its ``items`` to use both without materializing them again.
    """

    def __init__(self, panel: DataFrame, items: DataFrame | None = None) -> None:
        self.panel = materialize(panel) if items is None else panel
        self.items = (
            materialize(build_item_lookup(self.panel)) if items is None else items
        )

    def select_by_name(self, names: Collection[str] | None = None) -> DataFrame:
        """Return the series of items matching ``names``, or of all items if ``None``."""
        if names is None:
            return self.panel
        matched_items = self.items.where(col("name").isin(list(names)))
        return self.panel.join(matched_items, "item_id", "left_semi")

    def select(
        self,
        item_ids: Collection[int] | None = None,
        start: TimeLike | None = None,
        end: TimeLike | None = None,
    ) -> DataFrame:
        """Filter the panel by item ids and date range."""
        return filter_date_range(filter_items(self.panel, item_ids), start, end)

    def serve_charts(self, requests: DataFrame) -> DataFrame:
        """Return the prices of the items matching each request's ``item_names``."""
        prices = self.panel.select("item_id", "name", "datetime", "price")
        joined = _join_requests_to_panel(
            self._resolve(requests, "item_names", "name"), prices
        )
        return joined.select("request_id", *prices.columns)

    def serve_slices(self, requests: DataFrame) -> DataFrame:
        """Return the rows for each request's ``item_ids`` from ``start_date`` to ``end_date``."""
        valid_requests = requests.where(_is_valid_range("start_date", "end_date"))
        return (
            _join_requests_to_panel(
                self._resolve(valid_requests, "item_ids", "item_id"), self.panel
            )
            .where(
                _is_valid_range("start_date", "datetime")
                & _is_valid_range("datetime", "end_date")
            )
            .select("request_id", *self.panel.columns)
        )

    def _resolve(
        self, requests: DataFrame, selection_col: str, join_key: str
    ) -> DataFrame:
        """Explode requests to one row per item matching ``selection_col``; null matches all."""
        request_cols = [
            column for column in requests.columns if column != selection_col
        ]
        explicit_requests = requests.select(
            *request_cols, explode(array_distinct(selection_col)).alias(join_key)
        )
        all_shards = explode(sequence(lit(0), lit(_ITEM_SHARDS - 1))).alias("shard")
        wildcard_requests = requests.where(col(selection_col).isNull()).select(
            *request_cols, all_shards
        )
        sharded_items = self.items.withColumn(
            "shard", pmod(F.hash("item_id"), lit(_ITEM_SHARDS))
        )
        return materialize(
            explicit_requests.join(self.items, join_key)
            .select(*request_cols, "item_id")
            .union(
                wildcard_requests.join(sharded_items, "shard").select(
                    *request_cols, "item_id"
                )
            )
        )
