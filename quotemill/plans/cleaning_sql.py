"""DuckDB reference queries that compute the cleaning job results from the input tables."""

from quotemill.plans.ingestion_sql import (
    BUCKET_MEASURES,
    METRICS,
    RESUME_UPDATE,
    STORED_QUOTES,
)

# CTEs for each cleaning stage. They expect a deduplicated `quotes` relation.
STAGE_CTES_TEMPLATE = f"""
activity AS (
    SELECT item_id, count(*) AS quote_count, avg(avg_high_price * high_price_volume) AS mean_traded
    FROM quotes GROUP BY item_id
), liquid AS (
    SELECT * FROM quotes
    WHERE item_id IN (SELECT item_id FROM activity WHERE mean_traded > {{min_traded}})
), requirement AS (
    SELECT count(DISTINCT datetime) AS period_count,
           round_even(period_count * {{percent}} / 100, 0)::BIGINT AS required_count
    FROM liquid
), covered AS (
    SELECT * FROM liquid
    QUALIFY count(*) OVER (PARTITION BY item_id) >= (SELECT required_count FROM requirement)
), hourly AS (
    SELECT item_id, name, datetime, {METRICS} FROM covered LEFT JOIN item_catalog ON id = item_id
), changes AS (
    SELECT *, coalesce(price - lag(price) OVER history, 0) AS price_change
    FROM hourly WINDOW history AS (PARTITION BY item_id ORDER BY datetime)
), scored AS (
    SELECT *, (price_change - avg(price_change) OVER item)
              / nullif(stddev_pop(price_change) OVER item, 0) AS zscore
    FROM changes WINDOW item AS (PARTITION BY item_id)
), despiked AS (
    SELECT * EXCLUDE (price_change, zscore) FROM scored WHERE zscore IS NULL OR zscore <= 3
), grid AS (
    SELECT item_id, name, unnest((SELECT list(DISTINCT datetime) FROM despiked)) AS datetime
    FROM (SELECT DISTINCT item_id, name FROM despiked)
), dense AS (
    SELECT grid.*, price, margin, volume, despiked.item_id IS NULL AS imputed
    FROM grid LEFT JOIN despiked USING (item_id, datetime)
), filled AS (
    SELECT * REPLACE (coalesce(price, avg(price) OVER item) AS price,
                      coalesce(margin, avg(margin) OVER item) AS margin,
                      coalesce(volume, avg(volume) OVER item) AS volume)
    FROM dense WINDOW item AS (PARTITION BY item_id)
), bucketed AS (
    SELECT * REPLACE (time_bucket(INTERVAL {{n_hours}} HOUR, datetime) AS datetime)
    FROM filled WHERE name IS NOT NULL
), buckets AS (
    SELECT item_id, name,
           unnest(generate_series(min(datetime), max(datetime), to_hours({{n_hours}}))) AS datetime
    FROM bucketed GROUP BY item_id, name
), panel AS (
    SELECT item_id, name, datetime, {BUCKET_MEASURES}
    FROM buckets LEFT JOIN bucketed USING (item_id, name, datetime) GROUP BY ALL
)
"""

STAGE_CTES = STAGE_CTES_TEMPLATE.format(n_hours=6, min_traded=1e7, percent=95)

WITH_STAGES = f"WITH quotes AS ({STORED_QUOTES}), {STAGE_CTES}"

PREPROCESS_PANEL = f"{WITH_STAGES} SELECT * FROM panel"

UPDATE_AND_PREPROCESS = (
    f"WITH quotes AS ({RESUME_UPDATE}), {STAGE_CTES} SELECT * FROM panel"
)

LOAD_PRICES = f"{WITH_STAGES} SELECT * FROM hourly"

FLAG_ANOMALIES = f"""
{WITH_STAGES}
SELECT item_id, datetime, price, price_change, zscore, coalesce(zscore > 5, false)::INT AS anomalous
FROM scored
"""

REMOVE_OUTLIERS = f"{WITH_STAGES} SELECT * FROM despiked"

REMOVE_OUTLIERS_IN_ROUNDS = f"""
WITH RECURSIVE passes AS (
    SELECT item_id, name, datetime, price,
           0 AS round_number, 0::DOUBLE AS price_change, 0::DOUBLE AS zscore
    FROM ({LOAD_PRICES})
    UNION ALL
    SELECT *, (step - avg(step) OVER (PARTITION BY item_id))
              / nullif(stddev_pop(step) OVER (PARTITION BY item_id), 0)
    FROM (
        SELECT item_id, name, datetime, price, round_number + 1,
               coalesce(price - lag(price) OVER (PARTITION BY item_id ORDER BY datetime), 0) AS step
        FROM passes WHERE round_number < 5 AND (zscore IS NULL OR zscore <= 3)
    )
)
SELECT * FROM passes WHERE zscore > 3
"""

FILL_MISSING = f"{WITH_STAGES} SELECT * FROM filled"

RESAMPLE_SPARSE = f"""
WITH bucketed AS (
    SELECT item_id, name, {METRICS},
           time_bucket(
               INTERVAL 7 HOUR, datetime, min(datetime::DATE::TIMESTAMP) OVER (PARTITION BY item_id)
           ) AS bucket
    FROM ({STORED_QUOTES}) JOIN item_catalog ON id = item_id WHERE name IS NOT NULL
), buckets AS (
    SELECT item_id, name,
           unnest(generate_series(min(bucket), max(bucket), INTERVAL 7 HOUR)) AS bucket
    FROM bucketed GROUP BY item_id, name
)
SELECT item_id, name, bucket AS datetime, {BUCKET_MEASURES}
FROM buckets LEFT JOIN bucketed USING (item_id, name, bucket) GROUP BY ALL
"""

ITEM_SCREEN_REPORT = f"""
{WITH_STAGES}, rated AS (
    SELECT item_id, name, quote_count, mean_traded,
           (SELECT period_count FROM requirement) AS period_count,
           (SELECT required_count FROM requirement) AS required_count
    FROM activity LEFT JOIN item_catalog ON id = item_id
)
SELECT *, CASE WHEN coalesce(mean_traded, 0) <= 1e7 THEN 'illiquid'
               WHEN quote_count < required_count THEN 'sparse' ELSE 'kept' END AS verdict
FROM rated
"""

SCREEN_THRESHOLD_SWEEP = f"""
{WITH_STAGES}, settings AS (
    SELECT min_traded::BIGINT AS min_traded, unnest([50, 90, 95]) AS coverage_percent,
           (SELECT count(DISTINCT datetime) FROM quotes JOIN activity USING (item_id)
            WHERE mean_traded > min_traded) AS period_count
    FROM unnest([1000000, 10000000, 100000000]) AS thresholds(min_traded)
), rated AS (
    SELECT *, quote_count >= round_even(period_count * coverage_percent / 100, 0) AS kept
    FROM settings LEFT JOIN activity ON mean_traded > min_traded
)
SELECT min_traded, coverage_percent, count(item_id) AS liquid_items, period_count,
       count(*) FILTER (kept) AS kept_items,
       coalesce(sum(quote_count) FILTER (kept), 0)::BIGINT AS kept_rows
FROM rated GROUP BY ALL
"""

ITEM_GAP_RUNS = f"""
{WITH_STAGES}, expected AS (
    SELECT item_id, unnest((SELECT list(DISTINCT datetime) FROM liquid)) AS datetime
    FROM (SELECT DISTINCT item_id FROM liquid)
), runs AS (
    SELECT expected.*, liquid.item_id IS NULL AS missing,
           count(liquid.item_id) OVER (PARTITION BY item_id ORDER BY datetime) AS rows_so_far
    FROM expected LEFT JOIN liquid USING (item_id, datetime)
)
SELECT item_id, min(datetime) AS gap_start, max(datetime) AS gap_end, count(*) AS missing_periods
FROM runs WHERE missing GROUP BY item_id, rows_so_far
"""

MARKET_SPIKE_HOURS = f"""
{WITH_STAGES}
SELECT datetime, count(*) AS item_count, count(*) FILTER (zscore > 3) AS spike_count,
       spike_count / item_count AS spike_share, max(zscore) AS max_zscore
FROM scored GROUP BY datetime HAVING spike_count > 0
"""

IMPUTATION_REPORT = f"""
{WITH_STAGES}, observed AS (
    SELECT item_id, name, count(*) AS observed_rows, count(*) FILTER (zscore > 3) AS removed_rows
    FROM scored GROUP BY ALL
), added AS (
    SELECT item_id, count(*) FILTER (imputed) AS added_rows,
           coalesce(sum(volume) FILTER (imputed), 0) / nullif(sum(volume), 0) AS added_volume_share
    FROM filled GROUP BY item_id
)
SELECT * FROM observed JOIN added USING (item_id)
"""

CLEANING_FUNNEL = WITH_STAGES + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, {stage_number} AS stage_number, count(*) AS row_count,
           count(DISTINCT item_id) AS item_count, count(DISTINCT datetime) AS period_count
    FROM {relation}
    """
    for stage_number, (stage, relation) in enumerate(
        [
            ("stored", "hourly_prices"),
            ("distinct", "quotes"),
            ("liquid", "liquid"),
            ("covered", "covered"),
            ("despiked", "despiked"),
            ("filled", "filled"),
            ("resampled", "panel"),
        ]
    )
)
