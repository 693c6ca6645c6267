"""DuckDB SQL queries that give the expected output of the closed-form models."""

from epitally.plans.shared_sql import DAILY_FIGURES, WEEKLY_FIGURES

GROWTH_RATES_SQL = f"""
WITH {DAILY_FIGURES}, fitted AS (
    SELECT country, area, yearmo, count(*) AS days_used,
           regr_intercept(ln(greatest(cases, 1)), day(obs_date)) AS a,
           regr_slope(ln(greatest(cases, 1)), day(obs_date)) AS b
    FROM daily WHERE cases > 0 GROUP BY ALL HAVING count(*) >= 5)
SELECT country, area, yearmo, days_used, exp(b) AS daily_factor, exp(a + 15 * b) AS mid_month_cases
FROM fitted
"""

DEATH_LAGS_SQL = f"""
WITH {DAILY_FIGURES}, lags AS (
    SELECT c.country, c.area, days_later, corr(c.cases, d.deaths) AS r,
           max(corr(c.cases, d.deaths)) OVER (PARTITION BY c.country, c.area) AS best
    FROM (SELECT *, unnest(range(29))::INTEGER AS days_later FROM daily) c
    JOIN daily d
      ON d.country = c.country AND d.area = c.area AND d.obs_date = c.obs_date + days_later
    GROUP BY c.country, c.area, days_later
    HAVING count(*) >= 30 AND min(c.cases) < max(c.cases) AND min(d.deaths) < max(d.deaths))
SELECT country, area, min(days_later) AS lag_days, max(r) AS correlation
FROM lags WHERE r >= best - 1e-9 GROUP BY country, area
"""

SMOOTHED_TREND_SQL = f"""
WITH RECURSIVE {WEEKLY_FIGURES}, smoothed AS (
    SELECT country, area, min(week_start) AS week_start, max(week_start) AS last_week,
           greatest(arg_min(cases, week_start), 0) AS cases,
           greatest(arg_min(cases, week_start), 0)::DOUBLE AS level, 0::DOUBLE AS trend
    FROM weekly GROUP BY country, area
    UNION ALL
    SELECT s.country, s.area, s.week_start + 7, last_week, greatest(w.cases, 0),
           0.5 * greatest(w.cases, 0) + 0.5 * (level + trend) AS new_level,
           0.25 * (new_level - level) + 0.75 * trend
    FROM smoothed s LEFT JOIN weekly w
      ON w.country = s.country AND w.area = s.area AND w.week_start = s.week_start + 7
    WHERE s.week_start < last_week)
SELECT country, area, week_start, cases, level AS smoothed_cases, level + trend AS next_week_cases
FROM smoothed
"""
