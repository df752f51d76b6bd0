"""DuckDB reference queries that reproduce the ingestion jobs from the input tables."""

MEASURES = "avg_high_price, high_price_volume, avg_low_price, low_price_volume"
IS_COMPLETE = (
    "(" + " AND ".join(f"{name} IS NOT NULL" for name in MEASURES.split(", ")) + ")"
)

STORED_QUOTES = f"SELECT DISTINCT item_id, datetime, {MEASURES} FROM hourly_prices"

CALENDAR = """
SELECT datetime, epoch(datetime)::BIGINT AS hour_epoch
FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2022-06-03 12:00', INTERVAL 1 HOUR)
    AS hours(datetime)
"""

PARSED_FETCHES = r"""
SELECT snapshot_id,
       make_timestamp(hour_epoch * 1000000) AS datetime,
       CASE WHEN json_valid(payload) THEN payload END::JSON AS body,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'blank'
            WHEN body IS NULL THEN 'malformed'
            WHEN json_type(body, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
       END AS fault
FROM snapshot_payloads
"""

SNAPSHOT_ENTRIES = f"""
WITH entries AS (
    SELECT snapshot_id, datetime,
           unnest(json_keys(body, '$.data')) AS id, unnest(json_extract(body, '$.data.*')) AS quote
    FROM ({PARSED_FETCHES}) WHERE fault IS NULL
)
SELECT snapshot_id, try_cast(id AS BIGINT) AS item_id, datetime,
       try_cast(quote ->> 'avgHighPrice' AS DOUBLE) AS avg_high_price,
       try_cast(quote ->> 'highPriceVolume' AS BIGINT) AS high_price_volume,
       try_cast(quote ->> 'avgLowPrice' AS DOUBLE) AS avg_low_price,
       try_cast(quote ->> 'lowPriceVolume' AS BIGINT) AS low_price_volume,
       regexp_full_match(id, '[0-9]+') AND length(id) <= 18
           AND json_type(quote, '$.avgHighPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND json_type(quote, '$.avgLowPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND json_type(quote, '$.highPriceVolume') IN ('BIGINT', 'UBIGINT')
           AND json_type(quote, '$.lowPriceVolume') IN ('BIGINT', 'UBIGINT') AS complete
FROM entries
"""

FIRST_FETCHED_QUOTES = f"""
SELECT item_id, datetime, {MEASURES}, snapshot_id
FROM ({SNAPSHOT_ENTRIES}) WHERE complete
QUALIFY row_number() OVER (PARTITION BY item_id, datetime ORDER BY snapshot_id) = 1
"""

PARSE_SNAPSHOTS = f"SELECT * EXCLUDE (snapshot_id) FROM ({FIRST_FETCHED_QUOTES})"

VALIDATE_SNAPSHOTS = f"""
SELECT snapshot_id, fetches.datetime,
       coalesce(fault, CASE WHEN bool_or(complete) THEN 'ok' ELSE 'empty' END) AS status,
       count(entries.datetime) AS entry_count,
       count(*) FILTER (complete) AS complete_count
FROM ({PARSED_FETCHES}) fetches LEFT JOIN ({SNAPSHOT_ENTRIES}) entries USING (snapshot_id)
GROUP BY snapshot_id, fetches.datetime, fault
"""

ITEM_RECORDS = """
WITH pages AS (
    SELECT mapping_id,
           json_extract(CASE WHEN json_valid(payload) THEN payload END, '$[*]') AS records
    FROM mapping_payloads
), records AS (
    SELECT mapping_id, unnest(records) AS item, generate_subscripts(records, 1) AS place FROM pages
)
SELECT try_cast(item ->> 'id' AS BIGINT) AS id,
       item ->> 'name' AS name,
       item ->> 'description' AS description,
       item
FROM records
WHERE json_type(item, '$.id') IN ('BIGINT', 'UBIGINT')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY mapping_id DESC, place DESC) = 1
"""

PARSE_ITEM_MAPPING = f"SELECT id, name, description FROM ({ITEM_RECORDS})"

MISSING_HOURS = f"SELECT * FROM ({CALENDAR}) ANTI JOIN hourly_prices USING (datetime)"

PENDING_HOURS = (
    f"SELECT * FROM ({MISSING_HOURS}) ANTI JOIN hour_blacklist USING (datetime)"
)

EMPTY_HOURS = f"""
SELECT datetime FROM ({VALIDATE_SNAPSHOTS})
GROUP BY datetime HAVING bool_or(status = 'empty') AND NOT bool_or(status = 'ok')
"""

BOOTSTRAP_STORE = f"""
SELECT quotes.*, name
FROM ({PARSE_SNAPSHOTS}) quotes LEFT JOIN ({PARSE_ITEM_MAPPING}) ON id = item_id
WHERE datetime IN (TIMESTAMP '2022-01-01 00:00', TIMESTAMP '2022-01-01 01:00')
"""

BUILD_STORE = f"""
SELECT datetime, hour_epoch,
       CASE WHEN count(item_id) > 0 THEN 'stored'
            WHEN datetime IN ({EMPTY_HOURS}) THEN 'blacklisted'
            ELSE 'pending' END AS status,
       count(item_id) AS quote_count
FROM ({CALENDAR}) LEFT JOIN ({PARSE_SNAPSHOTS}) USING (datetime)
GROUP BY datetime, hour_epoch
"""

STORE_ITEM_RECORDS = f"""
WITH counts AS (
    SELECT item_id AS id, count(*) AS quote_count
    FROM ({PARSE_SNAPSHOTS}) SEMI JOIN ({CALENDAR}) USING (datetime) GROUP BY item_id
)
SELECT id, name, description,
       CASE WHEN json_type(item, '$.stackable') = 'BOOLEAN'
            THEN try_cast(item ->> 'stackable' AS BOOLEAN) END AS stackable,
       CASE WHEN json_type(item, '$.tradeCap') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(item ->> 'tradeCap' AS BIGINT) END AS trade_cap,
       coalesce(quote_count, 0) AS quote_count
FROM ({ITEM_RECORDS}) LEFT JOIN counts USING (id)
"""

INCREMENTAL_UPDATE = f"""
SELECT * FROM ({PARSE_SNAPSHOTS}) SEMI JOIN ({PENDING_HOURS}) USING (datetime)
"""

RESUME_UPDATE = f"""
SELECT *, false AS is_new FROM ({STORED_QUOTES})
UNION ALL
SELECT *, true FROM ({INCREMENTAL_UPDATE})
"""

BLACKLIST_EMPTY_HOURS = f"""
SELECT DISTINCT datetime, hour_epoch, false AS is_new FROM hour_blacklist
UNION ALL
SELECT *, true FROM ({PENDING_HOURS}) SEMI JOIN ({EMPTY_HOURS}) USING (datetime)
"""

NORMALIZE_LEGACY_PRICES = rf"""
WITH typed AS (
    SELECT row_id, trim(item_id, ' ') AS id_text, trim(datetime, ' ') AS time_text, {MEASURES},
           try_cast(time_text AS TIMESTAMP) AS moment
    FROM legacy_prices
)
SELECT row_id, try_cast(id_text AS BIGINT) AS item_id, moment AS datetime, {MEASURES}
FROM typed
WHERE regexp_full_match(id_text, '[0-9]+') AND length(id_text) <= 18
  AND regexp_replace(time_text, '\.000000$', '') = strftime(moment, '%Y-%m-%d %H:00:00')
"""

MERGE_LEGACY_PRICES = f"""
WITH stored AS ({STORED_QUOTES}), offered AS (
    SELECT * EXCLUDE (row_id) FROM ({NORMALIZE_LEGACY_PRICES}) WHERE {IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY item_id, datetime ORDER BY row_id) = 1
), changes AS (
    SELECT *, 'inserted' AS outcome FROM offered ANTI JOIN stored USING (item_id, datetime)
    UNION ALL
    SELECT *, 'repaired'
    FROM offered SEMI JOIN (FROM stored WHERE NOT {IS_COMPLETE}) USING (item_id, datetime)
)
SELECT * FROM changes
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN changes USING (item_id, datetime)
"""

UPSERT_ITEM_CATALOG = f"""
WITH downloaded AS ({PARSE_ITEM_MAPPING})
SELECT downloaded.*,
       CASE WHEN stale.id IS NULL THEN 'inserted'
            WHEN downloaded.name IS DISTINCT FROM stale.name
              OR downloaded.description IS DISTINCT FROM stale.description THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM downloaded LEFT JOIN item_catalog stale ON stale.id = downloaded.id
UNION ALL
SELECT id, name, description, 'retained' FROM item_catalog ANTI JOIN downloaded USING (id)
"""

COMPACT_STORE = f"""
SELECT item_id, datetime, {MEASURES}, datetime::DATE AS utc_day, count(*) AS copy_count
FROM hourly_prices GROUP BY ALL
"""

RUN_SQL_STORE_AUDIT = """
WITH facts AS (
    SELECT datetime, item_id, id IS NULL AS unmapped
    FROM hourly_prices LEFT JOIN item_catalog ON id = item_id
    UNION ALL
    SELECT datetime, NULL, false FROM hour_blacklist
)
SELECT datetime::DATE AS utc_day,
       count(item_id) AS stored_rows,
       count(DISTINCT (item_id, datetime)) FILTER (item_id IS NOT NULL) AS quote_count,
       count(DISTINCT datetime) FILTER (item_id IS NOT NULL) AS stored_hours,
       count(DISTINCT item_id) AS item_count,
       count(DISTINCT item_id) FILTER (unmapped) AS unmapped_items,
       count(DISTINCT datetime) FILTER (item_id IS NULL) AS blacklisted_hours
FROM facts GROUP BY utc_day
"""

METRICS = """
(avg_high_price + avg_low_price) / 2 AS price,
avg_high_price - avg_low_price AS margin,
high_price_volume::DOUBLE + low_price_volume AS volume
"""

BUCKET_MEASURES = (
    "avg(price) AS price, avg(margin) AS margin, coalesce(sum(volume), 0) AS volume"
)

REFRESH_RESAMPLED_PRICES = f"""
SELECT item_id, time_bucket(INTERVAL 6 HOUR, datetime) AS datetime, {BUCKET_MEASURES},
       count(*) AS quote_count,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'kept' END AS outcome
FROM (SELECT item_id, datetime, is_new, {METRICS} FROM ({RESUME_UPDATE}))
GROUP BY 1, 2
"""
