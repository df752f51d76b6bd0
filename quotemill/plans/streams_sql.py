"""DuckDB SQL queries that compute the streaming jobs' final results from the input tables."""

from quotemill.plans.cleaning_sql import WITH_STAGES
from quotemill.plans.forecasting_sql import FORECAST_NEXT_STEPS, RELATIVE_ERROR
from quotemill.plans.ingestion_sql import (
    BUCKET_MEASURES,
    SNAPSHOT_ENTRIES,
    METRICS,
    PARSE_SNAPSHOTS,
    STORED_QUOTES,
)

STREAM_INGEST = f"""
SELECT *, CASE WHEN datetime <= TIMESTAMP '2022-06-03 12:00' THEN 1 ELSE 2 END AS run_number
FROM ({PARSE_SNAPSHOTS})
ANTI JOIN hourly_prices USING (datetime) ANTI JOIN hour_blacklist USING (datetime)
WHERE datetime BETWEEN TIMESTAMP '2022-01-01 00:00' AND TIMESTAMP '2022-06-04 00:00'
"""

STREAM_RESAMPLE = f"""
SELECT item_id, time_bucket(INTERVAL 6 HOUR, datetime) AS datetime, {BUCKET_MEASURES},
       count(*) AS quote_count
FROM (SELECT item_id, datetime, {METRICS} FROM ({STORED_QUOTES}))
GROUP BY 1, 2
"""

STREAM_ITEM_LIQUIDITY = f"""
WITH stored AS ({STORED_QUOTES}), counted AS (
    SELECT item_id, avg_high_price * high_price_volume AS traded, true AS was_stored FROM stored
    UNION ALL
    SELECT item_id, avg_high_price * high_price_volume, false
    FROM ({PARSE_SNAPSHOTS}) ANTI JOIN stored USING (item_id, datetime)
)
SELECT item_id, count(*) AS quote_count, avg(traded) AS mean_traded,
       coalesce(mean_traded > 1e7, false) AS is_liquid,
       coalesce(avg(traded) FILTER (was_stored) > 1e7, false) AS was_liquid
FROM counted GROUP BY item_id
"""

STREAM_LATEST_QUOTES = f"""
SELECT item_id, name, datetime, {METRICS}
FROM ({PARSE_SNAPSHOTS}) LEFT JOIN item_catalog ON id = item_id
QUALIFY datetime = max(datetime) OVER (PARTITION BY item_id)
"""

STREAM_SPIKE_ALERTS = f"""
{WITH_STAGES}, watched AS (
    SELECT item_id, name, avg(price_change) AS mean_change, stddev_pop(price_change) AS deviation,
           max(datetime) FILTER (price IS NOT NULL) AS stored_time,
           arg_max(price, datetime) FILTER (price IS NOT NULL) AS stored_price
    FROM scored WHERE zscore IS NOT NULL GROUP BY ALL
), newer AS (
    SELECT *, {METRICS} FROM ({SNAPSHOT_ENTRIES}) JOIN watched USING (item_id) WHERE complete
    WINDOW earlier AS (
        PARTITION BY item_id ORDER BY snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY datetime > greatest(stored_time, max(datetime) OVER earlier)
)
SELECT item_id, name, datetime, price,
       price - coalesce(lag(price) OVER arrival, stored_price) AS price_change,
       (price_change - mean_change) / deviation AS zscore
FROM newer WINDOW arrival AS (PARTITION BY item_id ORDER BY snapshot_id)
QUALIFY zscore > 3
"""

STREAM_FORECAST_ERROR = f"""
WITH observed AS (
    SELECT forecasts.item_id, step, forecasts.datetime, predicted,
           avg((avg_high_price + avg_low_price) / 2) AS actual, count(*) AS quote_count
    FROM ({FORECAST_NEXT_STEPS}) forecasts JOIN ({PARSE_SNAPSHOTS}) landed
        ON landed.item_id = forecasts.item_id
        AND landed.datetime >= forecasts.datetime
        AND landed.datetime < forecasts.datetime + INTERVAL 6 HOUR
    WHERE predicted IS NOT NULL GROUP BY ALL
)
SELECT *, {RELATIVE_ERROR} AS relative_error FROM observed
"""
