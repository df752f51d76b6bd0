"""Tests for parsing raw API responses. All payloads are synthetic, some deliberately malformed."""

import json
import re

from quotemill import schemas
from quotemill.sources import payloads
from tests.builders import make_df, mappings, page, collect_sorted_rows, snapshots


def build_payload(
    high: str = "3", high_volume: str = "4", key: str = "7", extra: str = ""
) -> str:
    fields = (
        f'"avgHighPrice":{high},"highPriceVolume":{high_volume},"avgLowPrice":1{extra}'
    )
    return f'{{"data":{{"{key}":{{{fields},"lowPriceVolume":0}}}}}}'


def parse_with_spark(spark, bodies):
    entries_df = payloads.explode_snapshot_entries(
        snapshots(spark, [(0, body) for body in bodies])
    )
    classified_df = payloads.classify_snapshots(entries_df)
    rows = collect_sorted_rows(
        classified_df, "snapshot_id", "status", "entry_count", "complete_count"
    )
    return {bodies[snapshot_id]: tuple(result) for snapshot_id, *result in rows}


def test_distinguishes_failed_fetches_from_empty_hours(spark):
    valid_payload = build_payload()
    bodies_by_status = {
        "blank": [None, "", " \t\r\n"],
        "malformed": [
            valid_payload[:-1],
            valid_payload + " x",
            valid_payload + valid_payload,
            valid_payload + ",1",
            valid_payload + ",1] x",
            valid_payload.replace('"', "'"),
            build_payload(high="NaN"),
            build_payload(high="01"),
            '{"data":{},}',
            "<html></html>",
            "\u00a0",
        ],
        "no_data": [
            '{"error":"busy"}',
            '{"data":null}',
            '{"data":[]}',
            '{"data":"{}"}',
            '{"Data":{}}',
            f"[{valid_payload}]",
            "null",
            "5",
        ],
        "empty": ['{"data":{}}', ' \n{ "data" : { } }\n'],
    }
    expected = {
        body: (status, 0, 0)
        for status, bodies in bodies_by_status.items()
        for body in bodies
    }
    assert parse_with_spark(spark, list(expected)) == expected


def test_quote_is_complete_only_with_valid_field_types(spark):
    complete = [
        build_payload(),
        build_payload(high="0", high_volume="0"),
        build_payload(high="2.5e3"),
        build_payload(key="9" * 18),
        build_payload(extra=',"flags":{"avgHighPrice":null}'),
    ]
    incomplete = [
        *[
            build_payload(high=value)
            for value in ("null", '"3"', '"NaN"', "true", "[3]", "{}")
        ],
        *[
            build_payload(high_volume=value)
            for value in ("null", '"4"', "4.5", "false", "9" * 20)
        ],
        *[
            build_payload(key=key)
            for key in ("", "x", "-7", " 7", "7\\n", "9" * 19, "\u0667")
        ],
        build_payload().replace("avgHighPrice", "avghighprice"),
        '{"data":{"7":null}}',
        '{"data":{"7":[1]}}',
    ]
    expected = dict.fromkeys(complete, ("ok", 1, 1)) | dict.fromkeys(
        incomplete, ("empty", 1, 0)
    )
    assert parse_with_spark(spark, list(expected)) == expected


def test_invalid_entry_does_not_affect_other_entries(spark):
    body = page({1: 10, 2: None, 3: 30}).replace('"3"', '"x": 5, "003"')
    quotes_df = payloads.parse_snapshots(snapshots(spark, [(5, body)]))
    assert collect_sorted_rows(quotes_df) == [
        (1, 5, 10, 1, 10, 1),
        (3, 5, 30, 1, 30, 1),
    ]


def test_deduplication_keeps_first_complete_quote(spark):
    bodies = [page({1: None}), page({1: 20}, volume=2), page({1: 5, 2: 6})]
    fetches = [*[(0, body) for body in bodies], (1, page({1: 7}))]
    quotes_df = payloads.parse_snapshots(snapshots(spark, fetches).repartition(3))
    assert collect_sorted_rows(quotes_df) == [
        (1, 0, 20, 2, 20, 2),
        (1, 1, 7, 1, 7, 1),
        (2, 0, 6, 1, 6, 1),
    ]


def test_large_payload_is_not_truncated(spark):
    body = page({item: item for item in range(1, 30_001)})
    quotes_df = payloads.parse_snapshots(snapshots(spark, [(0, body)]))
    assert quotes_df.where("item_id = avg_low_price").count() == 30_000


def test_item_mapping_keeps_latest_record_without_merging_fields(spark):
    bodies = [
        '[{"id":1,"name":"old","description":"gone"}]',
        '[{"id":2,"name":"first"},{"id":2,"name":"last"}]',
        '[{"id":1,"name":" Caf\\u00e9 \\"x\\""},7,null,{"id":"3"},{"id":4.5},{"ID":5},{"id":null}]',
        '[{"id":1,"name":"cut off"',
        '[{"id":1,"name":"trailing"}] x',
        '{"id":1,"name":"no list"}',
        None,
    ]
    items_df = payloads.parse_item_mapping(mappings(spark, bodies))
    assert collect_sorted_rows(items_df) == [(1, ' Café "x"', None), (2, "last", None)]


def test_extended_schema_parses_additional_fields(spark):
    extended_schema = schemas.record(schemas.CATALOG_SCHEMA, tradeCap=schemas.LONG)
    mappings_df = mappings(
        spark, ['[{"id":1,"name":"a","tradeCap":100},{"id":2,"tradeCap":"many"}]']
    )
    items_df = payloads.parse_item_mapping(mappings_df, extended_schema)
    assert collect_sorted_rows(items_df) == [(1, "a", None, 100), (2, None, None, None)]


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = make_df(spark, "a int, b int", [(1, 2)])
    second_df = make_df(spark, "b int", [(3,)])
    combined_df = payloads.union_snapshots(
        first_df, second_df, first_df.select("b", "a")
    )
    assert collect_sorted_rows(combined_df) == [(None, 3), (1, 2), (1, 2)]


def parse_with_python(body):
    """Return a payload's (status, entry count, complete count) using Python's JSON parser."""
    try:
        parsed = json.loads(body)
    except ValueError:
        return "malformed" if body.strip(" \t\r\n") else "blank", 0, 0
    if not isinstance(parsed, dict) or not isinstance(data := parsed.get("data"), dict):
        return "no_data", 0, 0
    complete_count = sum(
        bool(re.fullmatch("[0-9]{1,18}", key))
        and isinstance(quote, dict)
        and all(
            type(quote.get(f"avg{side}Price")) in (int, float)
            for side in ("High", "Low")
        )
        and all(
            type(quote.get(f"{side}PriceVolume")) is int for side in ("high", "low")
        )
        for key, quote in data.items()
    )
    return "ok" if complete_count else "empty", len(data), complete_count


def test_matches_python_parser_on_single_character_mutations(spark):
    valid_payload = build_payload(
        high="30.5", high_volume="40", extra=',"note":["a",true]'
    )
    mutation_chars = ["", *" \t\f\0\"'\\/,:{}[]0.eE+-x#\ufeff"]
    bodies = {valid_payload[:end] for end in range(len(valid_payload))} | {
        valid_payload[:offset] + char + valid_payload[offset + num_replaced :]
        for offset in range(len(valid_payload) + 1)
        for char in mutation_chars
        for num_replaced in (0, 1)
    }
    assert parse_with_spark(spark, sorted(bodies)) == {
        body: parse_with_python(body) for body in bodies
    }
