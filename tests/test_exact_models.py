"""Tests for models with no SQL equivalent, using brute-force references on small datasets."""

import math
from collections import defaultdict
from datetime import date
from itertools import combinations, pairwise
from statistics import fmean

import numpy as np
import pytest

from epitally.plans.models import curves, regressions
from tests.support import day, load_time, collect_sorted, write_inputs

INVALID_ROWS = [("2021-3-1", "A", "long", 99, 9), (str(day(0)), "A", None, 99, 9)]


@pytest.fixture(scope="module")
def daily_rows():
    rng = np.random.default_rng(3)
    rows = [
        (str(day(n)), "A", area, int(rng.integers(-5, 9 + (n // 21 % 2) * 900)), n % 5)
        for area in ("long", "other")
        for n in range(77)
        if rng.random() < 0.8 and not (area == "other" and 28 <= n < 35)
    ]
    collinear_rows = [
        (str(day(7 * n)), "B", "flat", 2_000_000, 30_000) for n in range(4)
    ]
    edge_case_rows = [
        (str(day(3)), "A", "long", None, 2),
        (str(day(0)), "A", "single", -4, None),
    ]
    return [*rows, *rows[:9], *collinear_rows, *edge_case_rows]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, daily_rows):
    return write_inputs(
        tmp_path_factory.mktemp("models"), daily_counts=daily_rows + INVALID_ROWS
    )


def sum_by_period(daily_rows, days_per_period, column=3):
    sums = defaultdict(lambda: defaultdict(int))
    for row in set(daily_rows):
        period = (date.fromisoformat(row[0]) - day(0)).days // days_per_period
        sums[row[1:3]][period] += row[column] or 0
    return {series: dict(sorted(periods.items())) for series, periods in sums.items()}


def test_monotone_fit_matches_isotonic_min_max_formula(spark, tmp_path):
    series = {
        "rising": [1, 1, 4],
        "rough": [5, 3, 40, 4, 6, -1, 9, 9, 2, 30],
        "single": [-1],
    }
    rows = [
        (str(day(2 * n)), total, "A", area, load_time(day(50)))
        for area, totals in series.items()
        for n, total in enumerate(totals)
    ]
    superseded = [
        (str(day(2)), 77, "A", "rough", load_time(day(9))),
        (str(day(2)), None, "A", "rough", load_time(day(60))),
    ]
    fitted_df = curves.monotone_totals_fit(
        spark, write_inputs(tmp_path, cases_raw=rows + superseded)
    )
    expected = [
        max(
            min(fmean(totals[a : b + 1]) for b in range(n, len(totals)))
            for a in range(n + 1)
        )
        for totals in series.values()
        for n in range(len(totals))
    ]
    assert [row[-1] for row in collect_sorted(fitted_df)] == pytest.approx(expected)


def test_back_projection_matches_reference_implementation(spark, data_dir, daily_rows):
    expected = {}
    for series, reported in sum_by_period(daily_rows, 1).items():
        y = {
            t: max(reported.get(t, 0), 0)
            for t in range(min(reported), max(reported) + 1)
        }
        x = dict.fromkeys(range(min(y) - 9, max(y) - 2), 1.0)
        for _ in range(10):
            e = {t: fmean(x[s] for s in range(t - 9, t - 2)) for t in y}
            for s in x:
                x[s] *= fmean(
                    y[t] / e[t] if e[t] else 0 for t in range(s + 3, s + 10) if t in y
                )
        expected.update({(*series, day(s)): value for s, value in x.items()})
    result = collect_sorted(curves.infection_back_projection(spark, data_dir))
    assert {row[:3]: row[3] for row in result} == pytest.approx(expected)


def test_change_points_minimise_segmentation_cost(spark, data_dir, daily_rows):
    weekly_cases = sum_by_period(daily_rows, 7)
    result = collect_sorted(curves.wave_change_points(spark, data_dir))
    assert [row[:2] for row in result] == sorted(weekly_cases)
    for country, area, week_count, min_cost, phase_starts in result:
        weeks = weekly_cases[country, area]
        values = np.log1p(np.maximum(list(weeks.values()), 0))
        expected_cost, expected_starts = min(
            (
                sum(
                    segment.var() * len(segment) + 3
                    for segment in np.split(values, splits)
                ),
                (0, *splits),
            )
            for num_splits in range(len(values))
            for splits in combinations(range(1, len(values)), num_splits)
        )
        assert (week_count, min_cost) == (len(weeks), pytest.approx(expected_cost))
        assert phase_starts == [
            day(7 * list(weeks)[start]) for start in expected_starts
        ]


def test_death_weights_match_ridge_regression_solution(spark, data_dir, daily_rows):
    deaths = sum_by_period(daily_rows, 7, column=4)
    examples = defaultdict(list)
    for series, cases in sum_by_period(daily_rows, 7).items():
        for week in cases:
            if all(week - lag in cases for lag in (1, 2, 3)):
                features = [cases[week - lag] for lag in (1, 2, 3)]
                examples[series[0]].append([*features, deaths[series][week]])
    result = collect_sorted(regressions.deaths_from_cases_model(spark, data_dir))
    assert [row[:2] for row in result] == [("A", len(examples["A"])), ("B", 1)]
    for country, _, *weights in result:
        augmented = np.vstack([examples[country], np.eye(3, 4)])
        expected = np.linalg.lstsq(augmented[:, :3], augmented[:, 3])[0]
        assert weights == pytest.approx(expected, rel=1e-7)


def test_reproduction_number_matches_renewal_equation(spark, data_dir, daily_rows):
    shape, scale = (4.7 / 2.9) ** 2, 2.9**2 / 4.7
    density = {lag: lag ** (shape - 1) * math.exp(-lag / scale) for lag in range(1, 15)}
    expected, expected_flags = {}, {}
    for series, reported in sum_by_period(daily_rows, 1).items():
        cases = defaultdict(int, {t: max(count, 0) for t, count in reported.items()})
        for t in range(min(reported), max(reported) + 1):
            week = range(t - 6, t + 1)
            infected = sum(cases[s] for s in week)
            infectious = sum(
                cases[s - lag] * w for s in week for lag, w in density.items()
            )
            infectious /= sum(density.values())
            expected[*series, day(t)] = infected / infectious if infectious else None
            expected_flags[*series, day(t)] = (
                min(infected, round(infectious)) < 12,
                t < min(reported) + 20,
            )
    result = collect_sorted(curves.reproduction_number(spark, data_dir))
    assert {row[:3]: row[4] for row in result} == pytest.approx(expected)
    assert {row[:3]: row[6:] for row in result} == expected_flags


def test_reproduction_number_increases_with_growth_and_is_one_for_constant_cases():
    days = np.arange(40)
    estimates = [
        curves.renewal_ratio(days, np.rint(1e4 * factor**days).astype(int))[2][
            20:
        ].mean()
        for factor in (0.95, 1.0, 1.05)
    ]
    assert estimates[1] == pytest.approx(1) and all(
        a < b for a, b in pairwise(estimates)
    )
