"""Tests that compare approximations and ML models with exact results or held-out data."""

from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeansModel

from epitally.operators.clusters import k_means
from epitally.operators.neighbours import find_nearest_neighbours
from epitally.operators.slicing import filter_through_date
from epitally.plans.models import forecasts, nowcast, shapes, waves
from epitally.plans.models.examples import build_weekly_examples
from epitally.plans.shared_sql import (
    DAILY_FIGURES,
    KNOWN_TOTALS,
    RAW_ROWS,
    WEEKLY_FIGURES,
    latest_rows_cte,
)
from epitally.plans.trends import sketches
from epitally.sources.inputs import read_input
from epitally.sources.warehouse import Warehouse
from tests.support import (
    day,
    make_df,
    load_time,
    collect_sorted,
    run_duckdb,
    write_inputs,
)

TEST_WEEKS_SQL = f"""
WITH {WEEKLY_FIGURES}
SELECT country, area, week_start, greatest(cases, 0) AS cases,
       greatest(lag(cases) OVER w, 0) AS previous_cases
FROM weekly WINDOW w AS (PARTITION BY country, area ORDER BY week_start)
QUALIFY lag(week_start, 3) OVER w = week_start - 21 AND week_start >= DATE '2021-07-05'
    AND week_start + 6 <= (SELECT max(obs_date) FROM daily)
"""


def collect_sql_rows(sql, data_dir):
    return sorted(tuple(row.values()) for row in run_duckdb(sql, data_dir).to_pylist())


def build_case_matrix(data_dir, period):
    sql = f"""WITH {DAILY_FIGURES}
              SELECT country, area, date_trunc('{period}', obs_date) AS period,
                     greatest(sum(cases), 0)::DOUBLE AS cases FROM daily GROUP BY 1, 2, 3"""
    cases_pdf = run_duckdb(sql, data_dir).to_pandas()
    return cases_pdf.pivot(
        index=["country", "area"], columns="period", values="cases"
    ).fillna(0)


def hit_rate(unit_vectors, matches):
    """Validate the matches against exact cosine similarities and return the top-5 hit rate.

    A match is a hit if its similarity is at most 0.01 below the exact fifth-highest value.
    """
    exact = unit_vectors @ unit_vectors.T
    np.fill_diagonal(exact, -1)
    ids, neighbour_ids, similarity = map(np.array, zip(*matches, strict=True))
    assert len(set(zip(ids, neighbour_ids, strict=True))) == len(ids) and set(
        np.bincount(ids)
    ) == {5}
    assert len(ids) == 5 * len(unit_vectors)
    np.testing.assert_allclose(similarity, exact[ids, neighbour_ids], atol=1e-9)
    return np.mean(similarity >= np.sort(exact)[ids, -5] - 0.01)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tmp_path):
    values = np.random.default_rng(1).lognormal(3, 2, 30_000).astype(int) - 5
    groups = {
        "big": values.tolist(),
        "pair": [7, -2],
        "ten": list(range(10)),
        "one": [3],
    }
    rows = [
        ("2021-03-05", name, "x", value, 0) for name in groups for value in groups[name]
    ]
    rows += [("2021-03-05", "one", "x", None, 0), ("2021-3-5", "one", "x", 9, 0)]
    data_dir = write_inputs(tmp_path, daily_counts=rows)
    result = collect_sorted(sketches.approx_daily_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (n, "2021-03", len(groups[n])) for n in sorted(groups)
    ]
    for country, _, _, *estimates in result:
        group = np.array(groups[country])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in group
            assert (
                (group < estimate).mean() - 0.01
                <= quantile
                <= (group <= estimate).mean() + 0.01
            )


def test_affected_areas_are_counted_once_per_period(spark, tmp_path):
    area_ids_by_date = {
        "2020-12-31": range(9_000),
        "2021-01-01": range(6_000),
        "2021-02-01": range(3_000, 20_000),
    }
    rows = [
        (date_str, "big", f"area {n}", 1, 0)
        for date_str, ids in area_ids_by_date.items()
        for n in ids
    ]
    rows += [
        ("2021-01-01", "small", *row, 0)
        for row in [("", 1), ("", 1), ("b", 0), ("c", None)]
    ]
    distinct_areas = defaultdict(set)
    for date_str, country, area, cases, _ in rows:
        for period in (date_str[:7], date_str[:4], "all") if cases else ():
            distinct_areas[country, period].add(area)
    result = sketches.approx_affected_areas(
        spark, write_inputs(tmp_path, daily_counts=rows)
    )
    expected = {key: len(areas) for key, areas in distinct_areas.items()}
    assert {row[:2]: row[2] for row in collect_sorted(result)} == pytest.approx(
        expected, rel=0.03
    )


def test_similar_curves_match_brute_force_search(spark, awkward_dir):
    weekly_cases = build_case_matrix(awkward_dir, "week")
    weekly_cases = weekly_cases[(weekly_cases > 0).sum(axis=1) >= 8]
    series_ids = {series: n for n, series in enumerate(weekly_cases.index)}
    result = collect_sorted(shapes.approx_similar_curves(spark, awkward_dir))
    matches = [(series_ids[row[:2]], series_ids[row[3:5]], row[5]) for row in result]
    assert (
        hit_rate(
            weekly_cases.values / np.linalg.norm(weekly_cases.values, axis=1)[:, None],
            matches,
        )
        == 1
    )
    assert [row[2] for row in result] == [1, 2, 3, 4, 5] * len(weekly_cases)
    assert (np.diff(np.reshape([row[5] for row in result], (-1, 5))) <= 0).all()


def test_neighbour_search_is_accurate_with_small_blocks_and_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.random((40, 24))[rng.integers(40, size=3000)] + rng.random((3000, 24))
    points[:1000] = points[0]
    points /= np.linalg.norm(points, axis=1)[:, None]
    vectors_df = spark.createDataFrame(
        pa.table({"id": range(3000), "vector": points.tolist()})
    )
    neighbours_df = find_nearest_neighbours(vectors_df, 5, block_size=64)
    assert (
        hit_rate(points, collect_sorted(neighbours_df, "id", "other_id", "similarity"))
        >= 0.93
    )


def test_neighbour_search_expands_undersized_blocks(spark):
    points = np.random.default_rng(9).standard_normal((300, 40))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        pa.table({"id": range(300), "vector": points.tolist()})
    )
    neighbours_df = find_nearest_neighbours(vectors_df, 5, block_size=4)
    assert (
        hit_rate(points, collect_sorted(neighbours_df, "id", "other_id", "similarity"))
        >= 0.96
    )


def test_nowcast_derives_daily_rate_from_previous_report_regardless_of_age(
    spark, tmp_path
):
    last_date = date(2021, 12, 10)
    rows = [
        (
            str(day(-lag, last_date)),
            450 - 10 * lag,
            "A",
            f"gap {gap}",
            load_time(last_date),
        )
        for gap in (34, 35)
        for lag in (gap, 0)
    ]
    estimates_df = nowcast.nowcast_late_reports(
        spark, write_inputs(tmp_path, cases_raw=rows)
    )
    assert (
        collect_sorted(estimates_df.where("obs_date = '2021-12-31'"), "estimated_total")
        == [(660,)] * 2
    )


def test_neighbour_search_returns_all_pairs_with_fewer_than_k_vectors(spark):
    vectors_df = spark.createDataFrame(
        pa.table({"id": range(3), "vector": np.identity(3).tolist()})
    )
    pairs = collect_sorted(find_nearest_neighbours(vectors_df, 5), "id", "other_id")
    assert pairs == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)]


def test_clustering_converges_and_writes_profiles(spark, sample_dir, tmp_path):
    monthly_cases = build_case_matrix(sample_dir, "month")
    monthly_cases = monthly_cases.loc[
        monthly_cases.sum(axis=1) > 0, monthly_cases.sum() > 0
    ]
    result = shapes.cluster_curve_shapes(spark, sample_dir, str(tmp_path)).toPandas()
    assert len(result) == len(monthly_cases)
    result = result.set_index(["country", "area"]).loc[monthly_cases.index]
    profiles = monthly_cases.div(result.profile_cases, axis=0)
    np.testing.assert_allclose(profiles.sum(axis=1), 1)

    centroids = profiles.groupby(result.cluster_no).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[range(len(result)), result.cluster_no]
    )
    assert np.mean(distances.argmin(axis=1) == result.cluster_no) >= 0.99
    saved_profiles = collect_sorted(
        Warehouse(spark, str(tmp_path)).snapshot(shapes.CLUSTER_PROFILES).read()
    )
    np.testing.assert_allclose(
        [row[2] for row in saved_profiles], centroids.values.ravel(), atol=1e-12
    )


@pytest.mark.parametrize("different", [2, 5])
def test_k_means_recovers_from_degenerate_centroids(spark, monkeypatch, different):
    monkeypatch.setattr(KMeansModel, "clusterCenters", lambda _: [np.zeros(1)] * 2)
    values = [0.1] * 30 + [float(n) for n in range(1, different)]
    clustered_df, centroids = k_means(
        spark.createDataFrame(pa.table({"vector": zip(values)})), 5
    )
    assert (
        len(set(collect_sorted(clustered_df, "cluster_no")))
        == len(centroids)
        == different
    )
    assert max(collect_sorted(clustered_df, "distance"))[0] == pytest.approx(
        0, abs=1e-12
    )


def test_forecast_outperforms_naive_baseline(spark, sample_dir, tmp_path):
    result = collect_sorted(
        forecasts.forecast_weekly_cases(spark, sample_dir, str(tmp_path))
    )
    assert [row[:5] for row in result] == collect_sql_rows(TEST_WEEKS_SQL, sample_dir)
    actual, baseline, predicted = np.array([row[3:] for row in result]).T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert np.abs(predicted - actual).sum() < 0.8 * np.abs(baseline - actual).sum()
    assert list(tmp_path.glob("forecast_models/*/metadata"))


def test_forecast_outperforms_naive_baseline_in_earlier_backtest(spark, sample_dir):
    history_df = filter_through_date(
        read_input(spark, sample_dir, "daily_counts"), date(2021, 7, 4)
    )
    inputs = {"daily_counts": history_df}
    result = forecasts.forecast_weekly_cases(
        spark, inputs, first_test_week=date(2021, 1, 4)
    )
    actual, baseline, predicted = np.array([row[3:] for row in result.collect()]).T
    assert np.abs(predicted - actual).sum() < 0.8 * np.abs(baseline - actual).sum()


def test_surge_classifier_meets_auc_threshold(spark, sample_dir):
    result = collect_sorted(forecasts.surge_classifier(spark, sample_dir))
    assert [row[:4] for row in result] == [
        (*row[:3], row[3] >= max(20, 1.5 * row[4]))
        for row in collect_sql_rows(TEST_WEEKS_SQL, sample_dir)
    ]
    is_surge, scores = (np.array([row[column] for row in result]) for column in (3, 4))
    assert scores.min() >= 0 and scores.max() <= 1
    assert np.mean(scores[is_surge, None] > scores[~is_surge]) > 0.8


def test_midweek_outlook_outperforms_naive_baseline(spark, sample_dir):
    monday = date(2022, 1, 10)
    history_df = filter_through_date(
        read_input(spark, sample_dir, "daily_counts"), day(2, monday)
    )
    result = collect_sorted(
        forecasts.next_week_outlook(spark, {"daily_counts": history_df})
    )
    assert {row[2] for row in result} == {monday} and all(
        0 <= row[5] <= 1 for row in result
    )
    actual = {
        row[:3]: row[3]
        for row in collect_sql_rows(TEST_WEEKS_SQL, sample_dir)
        if row[2] == monday
    }
    errors = np.abs(
        [np.subtract(row[3:5], actual[row[:3]]) for row in result if row[:3] in actual]
    )
    baseline_error, model_error = errors.sum(axis=0)
    assert len(errors) == len(actual) and model_error < baseline_error


def test_features_do_not_leak_target_week_data(spark):
    base_cases = {"x": 5, "y": 40}
    history = [
        (str(day(n)), "A", area, n + base_cases[area], 0)
        for n in (6, 13, 20)
        for area in base_cases
    ]
    decline = [(str(day(27)), "A", "x", 1, 0)]
    surge = [(str(day(27)), "A", area, 900, 0) for area in base_cases]
    decline_df, surge_df = (
        build_weekly_examples(make_df(spark, history + future, "daily_counts")).where(
            "area = 'x'"
        )
        for future in (decline, surge)
    )
    assert decline_df.first().features == pytest.approx(surge_df.first().features)


def test_models_fall_back_to_baseline_without_training_data(spark, tmp_path):
    rows = [(str(day(7 * n + 6, date(2021, 8, 2))), "A", "x", 30, 0) for n in range(4)]
    data_dir = write_inputs(tmp_path, daily_counts=rows)
    assert forecasts.forecast_weekly_cases(spark, data_dir).first()[
        -1
    ] == pytest.approx(30)
    assert forecasts.surge_classifier(spark, data_dir).first()[-1] == pytest.approx(0.5)


def test_nowcast_outperforms_forward_fill_baseline(spark, sample_dir):
    result = collect_sorted(nowcast.nowcast_late_reports(spark, sample_dir))
    as_of_filter = (
        "dataset = 'cases' AND total IS NOT NULL AND loaded_at < TIMESTAMP '2022-01-01'"
    )
    missing_days_sql = f"""
        WITH {RAW_ROWS}, {latest_rows_cte("seen", as_of_filter)}
        SELECT country, area,
               unnest(range(max(obs_date) + 1, DATE '2022-01-01', INTERVAL 1 DAY))::DATE,
               arg_max(total, obs_date)
        FROM seen GROUP BY country, area HAVING max(obs_date) >= DATE '2021-12-04'"""
    assert [row[:4] for row in result] == collect_sql_rows(missing_days_sql, sample_dir)

    actual_sql = (
        f"WITH {KNOWN_TOTALS} SELECT country, area, obs_date, total FROM known_cases"
    )
    actual = {row[:3]: row[3] for row in collect_sql_rows(actual_sql, sample_dir)}
    errors = np.abs(
        [np.subtract(row[3:], actual[row[:3]]) for row in result if row[:3] in actual]
    )
    baseline_error, nowcast_error = np.median(errors, axis=0)
    assert len(errors) >= 100 and nowcast_error < baseline_error / 2


def test_nowcast_handles_single_decreasing_and_negative_totals(spark, tmp_path):
    reports = {"steady": {0: 10, 10: 30}, "fell": {9: 50, 11: 8}, "lone": {11: -1}}
    rows = [
        (str(day(n)), total, "A", area, load_time(day(12)))
        for area, totals in reports.items()
        for n, total in totals.items()
    ]
    result = nowcast.nowcast_late_reports(
        spark, write_inputs(tmp_path, cases_raw=rows), day(13)
    )
    assert collect_sorted(result, "area", "estimated_total") == [
        ("fell", 8),
        ("lone", 0),
        ("steady", 32),
        ("steady", 34),
    ]


def simulate_wave_totals(rng, wave_params, days=300):
    curve = sum(
        size / (1 + np.exp(-rate * (np.arange(-1, days) - peak)))
        for peak, rate, size in wave_params
    )
    return np.cumsum(rng.poisson(np.diff(curve) * rng.gamma(25, 1 / 25, days) + 1))


def test_wave_fit_recovers_overlapping_waves_from_dirty_totals(spark, tmp_path):
    wave_params = [(70, 0.1, 8_000), (125, 0.08, 20_000), (230, 0.06, 5_000)]
    totals = simulate_wave_totals(np.random.default_rng(4), wave_params).tolist()
    totals[60:70] = [totals[59]] * 10
    totals[97], totals[139], totals[160] = totals[97] * 10, -1, None
    series = {"waves": totals, "flat": [5] * 300, "short": [1, 2], "blank": [None]}
    series["steady"] = list(range(0, 800, 4))
    rows = [
        (str(day(n)), total, "A", area, load_time(day(n + 1)))
        for area in series
        for n, total in enumerate(series[area])
    ]
    fitted_df = waves.wave_curve_fit(spark, write_inputs(tmp_path, cases_raw=rows))
    *unfitted_rows, first, second, third = fitted_df.orderBy(
        "wave_no", "area"
    ).collect()
    assert [(row.area, row.status, row.peak_date) for row in unfitted_rows] == [
        ("blank", "too_few_rises", None),
        ("flat", "too_few_rises", None),
        ("short", "too_few_rises", None),
        ("steady", "no_wave", None),
    ]
    assert unfitted_rows[-1].background_per_day == pytest.approx(4, rel=0.01)
    for wave, (peak, rate, size) in zip(
        (first, second, third), wave_params, strict=True
    ):
        assert (wave.status, wave.converged, wave.at_limit) == ("fitted", True, False)
        assert abs((wave.peak_date - day(peak)).days) <= 3
        assert (wave.growth_rate, wave.final_size) == pytest.approx(
            (rate, size), rel=0.15
        )


def test_weekly_increments_use_first_and_last_totals(spark):
    rows = [
        ("A", "x", day(7 * week), total) for week, total in enumerate([1, 3, 7, 15])
    ]
    totals_df = make_df(
        spark, rows, "country string, area string, obs_date date, total bigint"
    )
    assert collect_sorted(waves.compute_weekly_increments(totals_df), "rise") == [
        (2,),
        (4,),
        (8,),
    ]


def test_wave_fit_flags_parameters_at_bounds_and_non_convergence(monkeypatch):
    week_edges = np.arange(0, 147, 7)
    spike = np.where(np.arange(20) == 10, 50_000, 0)
    spike[[9, 11]] = 200
    _, converged, _, _, _, _, at_limit, *_ = waves.select_waves(
        week_edges[:-1], week_edges[1:], spike
    )
    assert all(converged) and any(at_limit)
    monkeypatch.setattr(waves, "_MAX_STEPS", 1)
    assert not any(waves.select_waves(week_edges[:-1], week_edges[1:], spike)[1])


def test_wave_confidence_intervals_cover_true_size():
    rng = np.random.default_rng(5)
    covered = []
    week_edges = np.arange(0, 300, 7)
    for _ in range(60):
        increments = np.diff(
            simulate_wave_totals(rng, [(150, 0.07, 10_000)])[week_edges]
        )
        *_, sizes, std_errors = waves.select_waves(
            week_edges[:-1], week_edges[1:], increments
        )
        covered.append(
            abs(sizes.max() - 10_000) <= 2 * std_errors[sizes.argmax()] < 2_000
        )
    assert np.mean(covered) >= 0.8
