"""Tests for converting cumulative totals to daily deltas, in full and incrementally."""

from collections import defaultdict

import pytest
from hypothesis import strategies as st
from epitally.operators.joins import join_as_of, upsert
from epitally.operators.series import join_totals, union_with_label, to_deltas
from tests.support import day, make_df, load_time, collect_sorted


@pytest.mark.parametrize(
    ("totals", "expected"),
    [
        ([1_999_999, 2_000_000], [1_999_999, 1]),
        ([1, 3, 10, 9, 15], [1, 2, 7, -1, 6]),
        ([1, 3, None, 9, 15], [1, 2, 0, 0, 6]),
        ([None, 3, 10, 9, 15], [0, 0, 7, -1, 6]),
    ],
)
def test_deltas_are_computed_per_series_for_any_counter(spark, totals, expected):
    rows = [
        (meter, day(3 * n), total) for meter in "ab" for n, total in enumerate(totals)
    ]
    readings_df = make_df(
        spark, reversed(rows), "meter string, read_on date, kwh bigint"
    )
    deltas = collect_sorted(to_deltas(readings_df, ["kwh"], ["meter"], "read_on"))
    assert [kwh for _, _, kwh in deltas] == expected * 2


def test_day_missing_from_one_table_is_included_in_next_delta(spark):
    schema = "country string, obs_date date, total bigint"
    cases_df = make_df(
        spark, [("A", day(0), 2), ("A", day(1), 20), ("A", day(2), 35)], schema
    )
    deaths_df = make_df(spark, [("A", day(0), 1), ("A", day(2), 4)], schema)
    deltas_df = to_deltas(
        join_totals({"cases": cases_df, "deaths": deaths_df}, ["country"]),
        keys=["country"],
    )
    assert collect_sorted(deltas_df, "obs_date", "cases", "deaths") == [
        (day(0), 2, 1),
        (day(2), 33, 3),
    ]


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = make_df(spark, [("x", 1)] * 2, "a string, b int")
    second_df = make_df(spark, [(3, "y")], "c int, a string")
    assert collect_sorted(
        union_with_label({"first": first_df, "second": second_df})
    ) == [
        ("first", "x", 1, None),
        ("first", "x", 1, None),
        ("second", "y", None, 3),
    ]


raw_rows = st.lists(
    st.tuples(
        st.integers(0, 5).map(lambda n: str(day(7 * n))),
        st.none() | st.integers(-5, 50),
        st.just("A"),
        st.sampled_from(["x", "y"]),
        st.integers(0, 1).map(lambda n: load_time(day(n))),
    ),
    min_size=8,
    max_size=25,
)


def brute_force_deltas(cases, deaths):
    latest_totals = []
    for rows in (cases, deaths):
        sorted_rows = sorted(rows, key=lambda row: (row[4], row[1] is not None, row[1]))
        latest_totals.append(
            {(area, date_str): total for date_str, total, _, area, _ in sorted_rows}
        )
    previous_totals = defaultdict(lambda: (0, 0))
    for area, date_str in sorted(latest_totals[0].keys() & latest_totals[1].keys()):
        totals = tuple(metric_totals[area, date_str] for metric_totals in latest_totals)
        pairs = zip(totals, previous_totals[area], strict=True)
        yield area, date_str, *(
            0 if None in pair else pair[0] - pair[1] for pair in pairs
        )
        previous_totals[area] = totals


def test_as_of_join_is_inclusive_and_matches_null_keys(spark):
    history_rows = [("a", day(1), 1), ("a", day(5), None), (None, day(2), 9)]
    history_df = make_df(spark, history_rows, "k string, obs_date date, v int")
    query_rows = [
        ("a", day(0)),
        ("a", day(1)),
        ("a", day(1)),
        ("a", day(6)),
        (None, day(6)),
    ]
    joined_df = join_as_of(
        make_df(spark, query_rows, "k string, at date"), history_df, ["k"], "at"
    )
    assert collect_sorted(joined_df) == [
        (None, day(6), day(2), 9),
        ("a", day(0), None, None),
        ("a", day(1), day(1), 1),
        ("a", day(1), day(1), 1),
        ("a", day(6), day(5), None),
    ]


def test_upsert_replaces_whole_rows_even_with_nulls(spark):
    target_df = make_df(spark, [("a", 1), ("b", 2), (None, 3)], "k string, v int")
    updates_df = make_df(spark, [(None, "a"), (7, None), (8, "c")], "v int, k string")
    assert collect_sorted(upsert(target_df, updates_df, ["k"])) == [
        (None, 7),
        ("a", None),
        ("b", 2),
        ("c", 8),
    ]
