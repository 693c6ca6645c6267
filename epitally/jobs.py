"""Registry of the batch jobs available to the CLI, by group and by name."""

from epitally.plans.exchange import catalog, pages, transfers
from epitally.plans.loading import (
    archive,
    daily_job,
    ingest,
    maintenance,
    recovery,
    refresh,
    revisions,
    series_cursors,
)
from epitally.plans.models import curves, forecasts, nowcast, regressions, shapes, waves
from epitally.plans.quality import (
    feed_checks,
    national_gap,
    row_checks,
    scorecard,
    series_checks,
)
from epitally.plans.reports import dashboard, periods, requests
from epitally.plans.trends import cumulative, episodes, rates, rhythm, sketches

GROUPS = {
    "loading": (
        ingest.ingest_cases_feed,
        ingest.ingest_deaths_feed,
        refresh.build_daily_first_load,
        refresh.refresh_daily_incremental,
        refresh.refresh_national_tables,
        refresh.totals_at_cursor,
        daily_job.daily_run_end_to_end,
        daily_job.daily_run_all_series,
        daily_job.change_tracked_countries,
        daily_job.run_audit_log,
        recovery.full_refresh_after_reset,
        recovery.ingest_restart_after_stop,
        recovery.refresh_restart_after_stop,
        series_cursors.ingest_per_series_cursor,
        revisions.upsert_feed_snapshots,
        revisions.feed_revision_history,
        revisions.cursor_missed_entries,
        revisions.withdrawn_feed_entries,
        maintenance.compact_raw_tables,
        maintenance.restate_daily_after_late_loads,
        archive.archive_handled_raw_rows,
    ),
    "reports": (
        dashboard.dashboard_figures,
        periods.report_latest_day,
        periods.report_monthly_totals,
        periods.monthly_report_from_totals,
        periods.report_range_totals,
        periods.report_range_detail,
        periods.preview_daily_rows,
        periods.monthly_continent_rollup,
        periods.top_areas_by_month,
        requests.answer_latest_requests,
        requests.answer_month_requests,
        requests.answer_range_requests,
        requests.report_page,
    ),
    "exchange": (
        pages.flatten_landed_files,
        transfers.export_rows_since_cursor,
        transfers.database_round_trip,
        catalog.adhoc_sql_table_counts,
        catalog.table_lifecycle,
    ),
    "quality": (
        feed_checks.validate_feed_responses,
        feed_checks.feed_missing_series,
        national_gap.national_series_gap,
        row_checks.quarantine_raw_rows,
        row_checks.conform_series_names,
        row_checks.daily_with_conformed_names,
        series_checks.unmatched_days,
        series_checks.implausible_totals,
        series_checks.reporting_gaps,
        series_checks.series_freshness,
        series_checks.reconcile_daily_to_totals,
        series_checks.reporting_delay_profile,
        scorecard.series_scorecard,
    ),
    "trends": (
        cumulative.fill_calendar_totals,
        cumulative.country_cumulative_totals,
        cumulative.running_totals_from_daily,
        cumulative.doubling_time,
        rates.rolling_incidence,
        rates.weekly_growth,
        rates.lagged_fatality_ratio,
        episodes.outbreak_episodes,
        episodes.spike_days,
        rhythm.weekday_reporting_factors,
        rhythm.spread_gap_figures,
        sketches.approx_daily_quantiles,
        sketches.approx_affected_areas,
    ),
    "models": (
        curves.monotone_totals_fit,
        curves.smoothed_trend_forecast,
        curves.infection_back_projection,
        curves.reproduction_number,
        curves.wave_change_points,
        regressions.growth_rate_fit,
        regressions.case_death_lag,
        regressions.deaths_from_cases_model,
        forecasts.forecast_weekly_cases,
        forecasts.surge_classifier,
        forecasts.next_week_outlook,
        nowcast.nowcast_late_reports,
        shapes.approx_similar_curves,
        shapes.cluster_curve_shapes,
        waves.wave_curve_fit,
    ),
}

JOBS = {job.__name__: job for jobs in GROUPS.values() for job in jobs}
