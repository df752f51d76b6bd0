"""DuckDB reference queries that compute the exact exploration job results from the input tables."""

from quotemill.plans.cleaning_sql import WITH_STAGES

PRICE_BAND = f"""
{WITH_STAGES}
SELECT item_id, datetime, name || ' prices' AS title, price,
       price - margin AS band_low, price + margin AS band_high
FROM hourly
"""

PRICE_CHANGE_HISTOGRAM = f"""
{WITH_STAGES}, ranges AS (
    SELECT item_id, CASE WHEN min(price_change) = max(price_change) THEN 0.5 ELSE 0 END AS padding,
           min(price_change) - padding AS low, max(price_change) + padding AS high
    FROM changes GROUP BY item_id
), binned AS (
    SELECT *, least(floor((price_change - low) * 500 / (high - low)), 499)::INT AS bin
    FROM changes JOIN ranges USING (item_id)
)
SELECT item_id, bin, low + bin * (high - low) / 500 AS bin_low,
       low + (bin + 1) * (high - low) / 500 AS bin_high, count(*) AS change_count
FROM binned GROUP BY ALL
"""

STANDARDIZE_PRICES = f"""
{WITH_STAGES}
SELECT item_id, name, datetime, price,
       CASE WHEN min(price) OVER item < max(price) OVER item
            THEN (price - avg(price) OVER item) / stddev_samp(price) OVER item END AS price_scaled
FROM panel WINDOW item AS (PARTITION BY item_id)
"""

MINMAX_SCALE_PRICES = f"""
{WITH_STAGES}
SELECT item_id, name, datetime, price,
       (price - min(price) OVER item)
       / nullif(max(price) OVER item - min(price) OVER item, 0) AS price_scaled
FROM panel WINDOW item AS (PARTITION BY item_id)
"""

SERIES_VECTORS = f"""
SELECT item_id, name, count(*)::INT AS point_count, list(price_scaled ORDER BY datetime) AS series
FROM ({STANDARDIZE_PRICES}) WHERE price_scaled IS NOT NULL GROUP BY item_id, name
"""

PIVOT_WIDE = f"""
SELECT datetime, list(price_scaled ORDER BY name, item_id) AS prices_scaled,
       count(price_scaled) AS value_count
FROM ({STANDARDIZE_PRICES}) GROUP BY datetime
"""

MATRIX_BLOCKS = f"""
SELECT datetime, position // 4096 AS block, list(price_scaled ORDER BY position) AS prices_scaled,
       count(price_scaled) AS value_count
FROM (SELECT *, dense_rank() OVER (ORDER BY name, item_id) - 1 AS position
      FROM ({STANDARDIZE_PRICES}))
GROUP BY datetime, block
"""

SAMPLE_ITEMS = f"""
SELECT * FROM ({STANDARDIZE_PRICES})
QUALIFY dense_rank() OVER (ORDER BY md5('42:' || item_id), item_id) <= 10
"""
