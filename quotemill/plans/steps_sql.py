"""DuckDB reference queries that reproduce the single-step jobs from the input tables."""

from quotemill.plans.cleaning_sql import WITH_STAGES
from quotemill.plans.forecasting_sql import WITH_FOLDS
from quotemill.plans.ingestion_sql import (
    FIRST_FETCHED_QUOTES,
    IS_COMPLETE,
    MEASURES,
    METRICS,
    NORMALIZE_LEGACY_PRICES,
    STORED_QUOTES,
)

SCAN_PRICES = f"SELECT item_id, datetime, {MEASURES} FROM hourly_prices"

SCAN_ITEMS = "SELECT id, name, description FROM item_catalog"

UNION_SNAPSHOTS = f"""
{SCAN_PRICES}
UNION ALL BY NAME SELECT * FROM ({FIRST_FETCHED_QUOTES})
UNION ALL BY NAME SELECT * FROM ({NORMALIZE_LEGACY_PRICES})
"""

DROP_INCOMPLETE_QUOTES = f"{STORED_QUOTES} WHERE {IS_COMPLETE}"

DISTINCT_PERIODS = "SELECT DISTINCT datetime FROM hourly_prices"

AVG_TRADED_VALUE = f"{WITH_STAGES} SELECT item_id, mean_traded FROM activity"

ITEM_ROW_COUNTS = f"{WITH_STAGES} SELECT item_id, quote_count FROM activity"

LIQUID_ITEMS = f"{WITH_STAGES} SELECT * FROM liquid"

PERIOD_COUNT = f"{WITH_STAGES} SELECT period_count FROM requirement"

COVERED_ITEMS = f"{WITH_STAGES} SELECT * FROM covered"

ATTACH_NAMES = f"""
SELECT item_id, name, datetime, {MEASURES}
FROM ({STORED_QUOTES}) LEFT JOIN item_catalog ON id = item_id
"""

PRICE_METRICS = f"SELECT item_id, datetime, {METRICS} FROM ({STORED_QUOTES})"

PRICE_CHANGE = (
    f"{WITH_STAGES} SELECT item_id, datetime, price, price_change FROM changes"
)

ITEM_TIME_GRID = f"{WITH_STAGES} SELECT item_id, datetime FROM grid"

DENSIFY = f"{WITH_STAGES} SELECT * EXCLUDE (name) FROM dense"

IMPUTE_ITEM_MEAN = f"""
{WITH_STAGES}
SELECT item_id, datetime,
       coalesce(price, avg(price) OVER item) AS price,
       coalesce(margin, avg(margin) OVER item) AS margin,
       coalesce(volume, avg(volume) OVER item) AS volume
FROM hourly WINDOW item AS (PARTITION BY item_id)
"""

SORT_SERIES = f"{WITH_STAGES} SELECT * FROM panel ORDER BY item_id, datetime"

FIRST_N = f"{WITH_STAGES} SELECT * FROM hourly ORDER BY item_id, datetime LIMIT 5"

ITEM_KEY = f"{WITH_STAGES} SELECT DISTINCT item_id, name FROM panel"

SORTED_DISTINCT = f"{WITH_STAGES} SELECT DISTINCT name FROM panel ORDER BY name"

FOLD_ROWS = f"{WITH_FOLDS} SELECT * FROM fold_rows WHERE step >= -7"

TRAILING_MEAN_FORECAST = f"{WITH_FOLDS} SELECT * FROM predictions"
