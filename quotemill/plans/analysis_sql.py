"""DuckDB reference queries that compute the published panels from the input tables."""

from quotemill.plans.cleaning_sql import (
    PREPROCESS_PANEL,
    STAGE_CTES_TEMPLATE,
    UPDATE_AND_PREPROCESS,
)
from quotemill.plans.ingestion_sql import INCREMENTAL_UPDATE, STORED_QUOTES

OVERVIEW_PANEL = f"""
WITH quotes AS ({STORED_QUOTES}), {STAGE_CTES_TEMPLATE.format(n_hours=24, min_traded=1e6, percent=90)}
SELECT * FROM panel
"""

PUBLISH_CLEAN_PANEL = f"""
SELECT unnest([1, 3]) AS call_number, 6 AS n_hours, unnest(['built', 'reused']) AS outcome, *
FROM ({PREPROCESS_PANEL})
UNION ALL
SELECT 2, 24, 'built', * FROM ({OVERVIEW_PANEL})
UNION ALL
SELECT 4, 6, if(EXISTS ({INCREMENTAL_UPDATE}), 'built', 'reused'), * FROM ({UPDATE_AND_PREPROCESS})
"""
