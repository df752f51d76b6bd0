"""Tests for serving dashboard queries from the cleaned panel."""

import pytest

from quotemill import schemas
from quotemill.functions.arrays import create_local_df
from quotemill.operators import serving
from tests.builders import at, panel, collect_sorted_rows


@pytest.fixture(scope="module")
def served(spark):
    panel_df = panel(spark, {1: [1.0, None], 2: [2.0, 2.0], 3: [3.0, 3.0]}, n_hours=6)
    return serving.ServingPanel(
        panel_df.replace({"item 1": "eel", "item 2": "eel", "item 3": "Eel "})
    )


def test_select_filters_by_id_and_date_range(served):
    assert served.select().count() == 6
    assert served.select([]).isEmpty()
    assert collect_sorted_rows(
        served.select([1, 9], at(6), at(6)), "item_id", "price"
    ) == [(1, None)]
    assert collect_sorted_rows(
        served.select([2], end="2022-01-01 05:59"), "datetime"
    ) == [(0,)]
    assert collect_sorted_rows(
        served.select([2], start="2022-01-01 00:00:01"), "datetime"
    ) == [(6,)]
    with pytest.raises(ValueError, match="after its end"):
        served.select(start=at(1), end=at(0))


def test_select_by_name_returns_all_matching_items(served):
    assert served.select_by_name().count() == 6
    assert set(
        collect_sorted_rows(served.select_by_name(["eel", "pike"]), "item_id")
    ) == {(1,), (2,)}
    assert collect_sorted_rows(serving.get_name_options(served.panel)) == [
        ("Eel ", 0, [3]),
        ("eel", 1, [1, 2]),
    ]


def test_chart_requests_match_names_exactly_without_duplicates(spark, served):
    requests = [
        (1, None),
        (2, []),
        (3, ["eel", "eel", None]),
        (4, ["EEL", "Eel"]),
        (5, ["Eel "]),
    ]
    charts = served.serve_charts(
        create_local_df(spark, schemas.CHART_REQUESTS_SCHEMA, requests)
    )
    expected_pairs = [(1, 1), (1, 2), (1, 3), (3, 1), (3, 2), (5, 3)]
    assert collect_sorted_rows(charts, "request_id", "item_id") == sorted(
        expected_pairs * 2
    )


def test_serves_valid_slice_requests_and_reports_reversed_date_ranges(spark, served):
    rows = [
        (1, None, at(0.5), None),
        (2, [], None, None),
        (3, [2, 2, None, 9], at(0), at(0)),
        (4, None, at(6), at(0)),
        (5, [3], None, None),
    ]
    requests = create_local_df(spark, schemas.SLICE_REQUESTS_SCHEMA, rows)
    slices = collect_sorted_rows(
        served.serve_slices(requests), "request_id", "item_id", "datetime"
    )
    assert slices == [(1, 1, 6), (1, 2, 6), (1, 3, 6), (3, 2, 0), (5, 3, 0), (5, 3, 6)]
    assert collect_sorted_rows(
        serving.get_invalid_range_requests(requests), "request_id"
    ) == [(4,)]
