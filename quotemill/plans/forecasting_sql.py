"""DuckDB reference queries that reproduce the baseline forecasting jobs from the input tables."""

from quotemill.plans.cleaning_sql import WITH_STAGES

RELATIVE_ERROR = (
    "abs(actual - predicted) / greatest(abs(actual), 2.220446049250313e-16)"
)

WITH_FOLDS = f"""
{WITH_STAGES}, numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY datetime) - 1 AS place FROM panel
), folds AS (
    SELECT DISTINCT ((place - 506) // 7)::INT AS fold, place - 6 AS cut
    FROM numbered WHERE place >= 506 AND (place - 506) % 7 = 0
), fold_rows AS (
    SELECT item_id, fold, (place - cut)::INT AS step, datetime, price
    FROM numbered JOIN folds ON place < cut + 7
), predictions AS (
    SELECT item_id, fold, avg(price) AS predicted
    FROM fold_rows WHERE step BETWEEN -7 AND -1 GROUP BY ALL
), actuals AS (
    SELECT item_id, fold, step, datetime, price AS actual FROM fold_rows WHERE step >= 0
), forecasts AS (
    SELECT item_id, fold, step, datetime, predicted, actual
    FROM actuals JOIN predictions USING (item_id, fold)
)
"""

WALK_FORWARD_FOLDS = f"""
{WITH_FOLDS}
SELECT fold, min(datetime) AS train_start,
       min(datetime) FILTER (step = -7) AS lookback_start,
       min(datetime) FILTER (step = -1) AS train_end,
       min(datetime) FILTER (step = 0) AS test_start,
       max(datetime) AS test_end,
       count(*) FILTER (step < 0) AS train_rows,
       count(*) FILTER (step >= 0) AS test_rows
FROM fold_rows GROUP BY fold
"""

BACKTEST_FORECASTS = f"{WITH_FOLDS} SELECT * FROM forecasts"

BACKTEST_MAPE_BY_STEP = f"""
{WITH_FOLDS}
SELECT step, avg({RELATIVE_ERROR}) AS mape, count({RELATIVE_ERROR}) AS pair_count
FROM forecasts GROUP BY step HAVING pair_count > 0
"""

BACKTEST_MAPE_BY_ITEM = f"""
{WITH_FOLDS}
SELECT item_id, name, count({RELATIVE_ERROR}) AS pair_count, avg({RELATIVE_ERROR}) AS mape,
       max({RELATIVE_ERROR}) AS max_error
FROM forecasts JOIN item_catalog ON id = item_id GROUP BY ALL
"""

BACKTEST_LOOKBACK_SWEEP = f"""
{WITH_FOLDS}, trials AS (
    SELECT item_id, fold, lookback, avg(price) AS predicted
    FROM fold_rows JOIN unnest([1, 4, 7, 28]) AS lengths(lookback) ON step BETWEEN -lookback AND -1
    GROUP BY ALL
)
SELECT lookback, step, avg({RELATIVE_ERROR}) AS mape, count({RELATIVE_ERROR}) AS pair_count
FROM actuals JOIN trials USING (item_id, fold) GROUP BY ALL HAVING pair_count > 0
"""

BACKTEST_WITHOUT_LOOKAHEAD = f"""
{WITH_FOLDS}, starts AS (
    SELECT fold, min(datetime) AS test_start FROM actuals GROUP BY fold
), known_liquid AS (
    SELECT fold, test_start, item_id, datetime, (avg_high_price + avg_low_price) / 2 AS price
    FROM quotes JOIN starts ON datetime < test_start
    QUALIFY avg(avg_high_price * high_price_volume) OVER (PARTITION BY fold, item_id) > 1e7
), known_changes AS (
    SELECT *, coalesce(price - lag(price) OVER (item ORDER BY datetime), 0) AS price_change
    FROM known_liquid WINDOW item AS (PARTITION BY fold, item_id)
    QUALIFY count(*) OVER item
            >= round_even(count(DISTINCT datetime) OVER (PARTITION BY fold) * 95 / 100, 0)
), known AS (
    SELECT * FROM known_changes WINDOW item AS (PARTITION BY fold, item_id)
    QUALIFY price_change - avg(price_change) OVER item <= 3 * stddev_pop(price_change) OVER item
), recent_hours AS (
    SELECT DISTINCT fold, datetime FROM known WHERE datetime >= test_start - INTERVAL 42 HOUR
), recent_buckets AS (
    SELECT fold, item_id, avg(coalesce(price, mean_price)) FILTER (datetime IS NOT NULL) AS price
    FROM (SELECT fold, item_id, avg(price) AS mean_price FROM known GROUP BY ALL)
    LEFT JOIN recent_hours USING (fold) LEFT JOIN known USING (fold, item_id, datetime)
    GROUP BY fold, item_id, time_bucket(INTERVAL 6 HOUR, datetime)
)
SELECT item_id, fold, step, datetime, avg(price) AS predicted, actual
FROM actuals JOIN recent_buckets USING (item_id, fold) GROUP BY ALL
"""

FORECAST_NEXT_STEPS = f"""
{WITH_STAGES}, recent AS (
    SELECT * FROM panel QUALIFY dense_rank() OVER (ORDER BY datetime DESC) <= 7
), means AS (
    SELECT item_id, name, unnest(range(7))::INT AS step, avg(price) AS predicted
    FROM recent GROUP BY item_id, name
)
SELECT item_id, name, step,
       (SELECT max(datetime) FROM recent) + (step + 1) * INTERVAL 6 HOUR AS datetime, predicted
FROM means
"""
