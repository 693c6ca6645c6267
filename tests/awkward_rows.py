"""Synthetic malformed and edge-case rows to append to the sample tables."""

from datetime import date, datetime

from tests.support import day, make_feed_body, load_time, make_response

BAD_DATES = [
    "2021-02-30",
    "2021-3-1",
    "2021-03-01 ",
    "2021-03-01\n",
    "2021-03-1T",
    "",
    None,
]
INT32_MAX = 2**31 - 1


def _raw(scale: int) -> list[tuple]:
    early_load = load_time(date(2021, 3, 9))
    late_load = datetime(2022, 1, 1)
    totals = [10, 30, None, 25, 25, -1, 0, 90]
    return [
        *((bad_date, 1, "Oddland", "A", early_load) for bad_date in BAD_DATES),
        *(
            (str(day(offset)), total and total // scale, "Oddland", "A", early_load)
            for offset, total in enumerate(totals)
        ),
        # Conflicting totals in one load, a later null, and a revision exactly at a cutoff.
        (str(day(0)), 12, "Oddland", "A", early_load),
        (str(day(0)), None, "Oddland", "A", early_load),
        (str(day(1)), None, "Oddland", "A", load_time(day(20))),
        (str(day(3)), 2, "Oddland", "A", late_load),
        # A date present in only one table, and a long gap spanning the saved cursor.
        (str(day(8 + scale)), 95, "Oddland", "A", early_load),
        ("2022-02-20", 120, "Oddland", "A", load_time(date(2022, 2, 21))),
        # A baseline total before the initial cursor, and int32 boundary values.
        ("2019-12-31", 4, "Oddland", "", early_load),
        ("2020-01-01", 6, "Oddland", "", early_load),
        ("2020-02-29", -INT32_MAX, "Oddland", "", early_load),
        ("2021-11-13", INT32_MAX, "Oddland", "", late_load),
        ("2021-11-14", INT32_MAX, "Oddland", "", late_load),
        (str(day(7)), 91, " ODDLAND", "a ", late_load),
        (str(day(0)), 5, None, "A", early_load),
        (str(day(0)), 5, "Oddland", None, early_load),
        (str(day(0)), 7, "Oddland", f'Only "{scale}", 区', early_load),
    ]


def _daily() -> list[tuple]:
    return [
        *((bad_date, "Oddland", "A", 1, 1) for bad_date in BAD_DATES),
        *((str(day(offset)), "Oddland", "A", 7, offset % 3) for offset in range(70)),
        *(
            (str(day(offset)), "Oddland", "", offset % 7, offset % 7)
            for offset in range(70)
        ),
        *[(str(day(30)), "Oddland", "A", INT32_MAX, None)] * 3,
        (str(day(30)), "Oddland", "A", INT32_MAX, 0),
        (str(day(69)), "Oddland", "A", -900, -2),
        ("2022-01-01", "Oddland", "😀", None, None),
        ("2022-01-01", "Oddland", "￿", None, None),
        ("2019-12-31", "Norway", "Before", 3, 1),
        ("2022-01-02", "Poland", "After", 3, 1),
        (str(day(0)), None, "A", 5, 5),
        (str(day(0)), "Oddland", None, 5, 5),
    ]


def _make_responses() -> list[tuple]:
    first_date = date(2020, 4, 1)
    middle_date = date(2021, 7, 1)
    last_date = date(2022, 4, 1)
    mixed_body = (
        '{"message": "partly down", "Oddland": {"gone": 5, "list": {"dates": [1]}, "\\u0041": '
        '{"note": {"dates": {"2020-03-09": 1}}, "dates": {"2020-03-01": 4, "2020-03-01": 6, '
        '"2020-03-02": "7", "2020-03-03": 7.5, "2020-03-04": true, "2020-02-30": null, '
        '"2020-01-01": 1}}}}'
    )
    wrong_continent_body = make_feed_body({("Italy", "All"): {"2020-03-01": 10**12}})
    valid_body = make_feed_body({("Oddland", "B"): {"2020-03-01": 1}})
    return [
        *(
            make_response(first_date, metric, mixed_body)
            for metric in ("confirmed", "deaths", "recovered")
        ),
        *(
            make_response(middle_date, "confirmed", body)
            for body in (valid_body + "}", valid_body[:-1])
        ),
        *(
            make_response(middle_date, "deaths", body)
            for body in ("null", "3", f"[{valid_body}]", None)
        ),
        make_response(middle_date, "deaths", valid_body.replace('"', "'")),
        make_response(middle_date, "deaths", valid_body, http_code=None),
        make_response(
            middle_date,
            "confirmed",
            make_feed_body({("Oddland", "A"): {"2020-03-01": 9}}),
        ),
        make_response(
            last_date,
            "confirmed",
            make_feed_body({("Oddland", "A"): {"2020-03-01": 6}}),
        ),
        make_response(
            last_date, "deaths", make_feed_body({("Oddland", "A"): {"2020-03-02": 7}})
        ),
        make_response(first_date, "deaths", wrong_continent_body, continent="Asia"),
    ]


def _make_requests() -> list[tuple]:
    request_params = [
        ("Oddland", None, "2021", "mAR", day(0), day(0)),
        ("Oddland", "", "2021", "Apr", day(-5), day(400)),
        ("Oddland", "A", "2021\n", "Mar", day(31), day(30)),
        ("Oddland", "😀", "2022", "Jan", None, day(400)),
        ("Oddland", "A", "2021", "March", day(100), day(110)),
        (None, None, "2021", "Mar", day(0), day(9)),
    ]
    return [
        (1_000_000 + i, datetime(2022, 1, 1), *params)
        for i, params in enumerate(request_params)
    ]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return the edge-case rows, keyed by input table name."""
    return {
        "cases_raw": _raw(scale=1),
        "deaths_raw": _raw(scale=2),
        "daily_counts": _daily(),
        "feed_responses": _make_responses(),
        "report_requests": _make_requests(),
        "areas": [
            (1_000_000, "Oddland", "A", 10),
            (1_000_001, "Oddland", "A", 49_000),
            (1_000_002, "Oddland", "", 100),
            (1_000_003, "Oddland", "", None),
        ],
    }
