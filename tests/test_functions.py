"""Tests for strict parsing of dates and feed responses."""

from datetime import date

import pytest

from epitally.functions.dates import parse_iso_date, parse_year_month, week_start
from epitally.operators.feed import (
    extract_feed_entries,
    extract_feed_items,
    validate_responses,
)
from tests.awkward_rows import BAD_DATES
from tests.support import make_df, make_response, collect_sorted

RUN_DATE = date(2021, 1, 1)
VALID_BODY = '{"Italy": {"All": {"dates": {"2020-03-01": 5}}}}'


def make_responses_df(spark, *bodies):
    return make_df(
        spark,
        [make_response(RUN_DATE, "confirmed", body) for body in bodies],
        "feed_responses",
    )


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    date_strings = [
        *BAD_DATES,
        "0000-01-01",
        "+2021-03-01",
        "２０２１-03-01",
        "2021-03",
        "2020-02-29",
    ]
    parsed_df = (
        make_df(spark, zip(date_strings), "text string")
        .select(parse_iso_date("text"))
        .dropna()
    )
    assert collect_sorted(parsed_df) == [(date(2020, 2, 29),)]


def test_parse_year_month_ignores_case_but_rejects_whitespace(spark):
    rows = [
        ("2021", "mAR"),
        ("2020", "Dec"),
        ("21", "Mar"),
        ("2021", " Mar"),
        (None, "Mar"),
    ]
    df = make_df(spark, rows, "year string, month string")
    assert collect_sorted(
        df.select(parse_year_month("year", "month").alias("m")).dropna()
    ) == [
        ("2020-12",),
        ("2021-03",),
    ]


def test_weeks_run_from_monday_to_sunday(spark):
    df = make_df(spark, [(date(2021, 1, 3),), (date(2021, 1, 4),)], "day date")
    assert collect_sorted(df.select(week_start("day"))) == [
        (date(2020, 12, 28),),
        (date(2021, 1, 4),),
    ]


def test_validate_responses_classifies_bodies(spark):
    # The malformed bodies are synthetic test data.
    expected = {
        VALID_BODY: "ok",
        f" {VALID_BODY}\n": "ok",
        VALID_BODY[:-1]: "not_json",
        VALID_BODY + "}": "not_json",
        VALID_BODY + VALID_BODY: "not_json",
        f"{VALID_BODY},{VALID_BODY}": "not_json",
        VALID_BODY.replace('"', "'"): "not_json",
        VALID_BODY.replace("5", "NaN"): "not_json",
        VALID_BODY.replace("5", "05"): "not_json",
        VALID_BODY.replace("5", "5,"): "not_json",
        "<html></html>": "not_json",
        "": "not_json",
        None: "not_json",
        "null": "no_items",
        '"text"': "no_items",
        "{}": "no_items",
        f"[{VALID_BODY}]": "no_items",
        '{"Italy": {"All": {"dates": {}}, "North": {"dates": null}}}': "no_items",
    }
    validated_df = validate_responses(make_responses_df(spark, *expected))
    verdicts = [
        verdict for _, verdict in collect_sorted(validated_df, "response_id", "verdict")
    ]
    assert dict(zip(expected, verdicts, strict=True)) == expected


def test_http_error_takes_precedence_over_valid_body(spark):
    failed_responses = [
        make_response(RUN_DATE, "deaths", VALID_BODY, code) for code in (500, None)
    ]
    items_df = extract_feed_items(make_df(spark, failed_responses, "feed_responses"))
    assert (
        collect_sorted(items_df, "verdict", "body", "obs_date")
        == [("http_error", VALID_BODY, None)] * 2
    )


def test_only_json_integers_are_parsed_as_totals(spark):
    values = [
        "-3",
        "9007199254740993",
        '"12"',
        "1.0",
        "1e3",
        "true",
        "null",
        "[1]",
        "9" * 20,
    ]
    fields = ", ".join(f'"2020-03-0{n + 1}": {value}' for n, value in enumerate(values))
    entries_df = extract_feed_entries(
        make_responses_df(spark, VALID_BODY.replace('"2020-03-01": 5', fields))
    )
    totals = [total for _, total in collect_sorted(entries_df, "obs_date", "total")]
    assert totals == [-3, 9007199254740993] + [None] * 7


def test_schema_mismatches_do_not_drop_valid_sibling_fields(spark):
    body = (
        '{"note": "x", "Caf\\u00e9": {"a": [], "b": {"dates": 3}, "c": {"dates": '
        '{"2020-03-01": 1, "2020-03-01": 2}}}, "Caf\\u00e9": {"c": {"dates": {"2020-03-02": 3}}}}'
    )
    assert collect_sorted(
        extract_feed_entries(make_responses_df(spark, body)), "country", "area", "total"
    ) == [
        ("Café", "c", 1),
        ("Café", "c", 2),
        ("Café", "c", 3),
    ]


@pytest.mark.parametrize("name", ["dates", "d\\u0061tes"])
def test_duplicate_dates_keys_are_all_parsed_regardless_of_order(spark, name):
    first = '"dates": {"2020-03-01": 9, "2020-03-02": 3}'
    second = f'"{name}": {{ "2020-03-01": 5 }}'
    field_orders = [(first, second), (second, '"dates": { }', first, '"dates": null')]
    bodies = ['{"A": {"x": {' + ", ".join(fields) + "}}}" for fields in field_orders]
    totals = collect_sorted(
        extract_feed_entries(make_responses_df(spark, *bodies)), "total"
    )
    assert totals == [(3,), (3,), (5,), (5,), (9,), (9,)]
