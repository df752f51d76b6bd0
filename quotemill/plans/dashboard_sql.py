"""DuckDB reference queries that compute the dashboard job results from the input tables."""

from quotemill.plans.cleaning_sql import WITH_STAGES

SERVE_CHARTS = f"""
{WITH_STAGES}, chosen AS (
    SELECT request_id, item_id
    FROM chart_requests JOIN (SELECT DISTINCT item_id, name FROM panel)
        ON item_names IS NULL OR list_contains(item_names, name)
)
SELECT request_id, item_id, name, datetime, price FROM chosen JOIN panel USING (item_id)
"""

FILTER_TIME_SERIES = f"""
{WITH_STAGES}, chosen AS (
    SELECT request_id, item_id, start_date, end_date
    FROM slice_requests JOIN (SELECT DISTINCT item_id FROM panel)
        ON item_ids IS NULL OR list_contains(item_ids, item_id)
)
SELECT request_id, panel.* FROM chosen JOIN panel USING (item_id)
WHERE datetime BETWEEN coalesce(start_date, datetime) AND coalesce(end_date, datetime)
"""

ITEM_NAME_OPTIONS = f"""
{WITH_STAGES}
SELECT name, row_number() OVER (ORDER BY name) - 1 AS sort_position,
       list_sort(list(DISTINCT item_id)) AS item_ids
FROM panel GROUP BY name
"""
