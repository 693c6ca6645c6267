"""DuckDB SQL queries defining the expected results of the exact (non-approximate) indicators."""

from epitally.plans.shared_sql import (
    DAILY_FIGURES,
    KNOWN_TOTALS,
    POPULATIONS,
    RAW_ROWS,
    WEEKLY_FIGURES,
    clean_table,
)

CALENDAR_TOTALS_SQL = f"""
WITH {KNOWN_TOTALS}, calendar AS (
    SELECT country, area,
           unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM known_cases GROUP BY country, area)
SELECT c.country, c.area, c.obs_date, a.obs_date = c.obs_date AS reported, a.total AS carried_total,
       a.total + (b.total - a.total) * (c.obs_date - a.obs_date)
           / greatest(b.obs_date - a.obs_date, 1) AS interpolated_total
FROM calendar c
ASOF JOIN known_cases a ON c.country = a.country AND c.area = a.area AND c.obs_date >= a.obs_date
ASOF JOIN known_cases b ON c.country = b.country AND c.area = b.area AND c.obs_date <= b.obs_date
"""

COUNTRY_TOTALS_SQL = f"""
WITH {KNOWN_TOTALS}, grid AS (
    SELECT * FROM (SELECT DISTINCT country, obs_date FROM known_cases)
    JOIN (SELECT DISTINCT country, area FROM known_cases) USING (country))
SELECT g.country, g.obs_date, sum(total)::BIGINT AS number_of_cases, count(*) AS areas_known,
       count(*) FILTER (k.obs_date = g.obs_date) AS areas_reporting
FROM grid g
ASOF JOIN known_cases k ON g.country = k.country AND g.area = k.area AND g.obs_date >= k.obs_date
GROUP BY g.country, g.obs_date
"""

RUNNING_TOTALS_SQL = f"""
WITH {DAILY_FIGURES}
SELECT country, area, obs_date,
       (sum(cases) OVER overall)::BIGINT AS number_of_cases,
       (sum(deaths) OVER overall)::BIGINT AS number_of_deaths,
       (sum(cases) OVER monthly)::BIGINT AS cases_month_to_date,
       (sum(deaths) OVER monthly)::BIGINT AS deaths_month_to_date
FROM daily
WINDOW overall AS (PARTITION BY country, area ORDER BY obs_date),
       monthly AS (PARTITION BY country, area, yearmo ORDER BY obs_date)
"""

DOUBLING_TIME_SQL = f"""
WITH {KNOWN_TOTALS}, positive AS (SELECT * FROM known_cases WHERE total > 0)
SELECT n.country, n.area, n.obs_date, n.total AS number_of_cases, max(h.obs_date) AS half_date,
       (n.obs_date - max(h.obs_date))::INTEGER AS doubling_days
FROM positive n LEFT JOIN positive h
  ON h.country = n.country AND h.area = n.area AND h.obs_date < n.obs_date
 AND 2 * h.total <= n.total
GROUP BY n.country, n.area, n.obs_date, n.total
"""

ROLLING_INCIDENCE_SQL = f"""
WITH {DAILY_FIGURES}, {POPULATIONS}
SELECT country, area, obs_date, sum(cases) OVER seven / 7 AS cases_avg_7,
       sum(deaths) OVER seven / 7 AS deaths_avg_7,
       CASE WHEN population > 0 THEN sum(cases) OVER fourteen * 100000 / population END
           AS incidence_14
FROM daily LEFT JOIN people USING (country, area)
WINDOW seven AS (PARTITION BY country, area ORDER BY obs_date RANGE INTERVAL 6 DAYS PRECEDING),
       fourteen AS (PARTITION BY country, area ORDER BY obs_date RANGE INTERVAL 13 DAYS PRECEDING)
"""

WEEKLY_GROWTH_SQL = f"""
WITH {WEEKLY_FIGURES}
SELECT w.country, w.area, w.week_start, w.cases, p.cases AS previous_cases,
       y.cases AS year_ago_cases, CASE WHEN p.cases > 0 THEN w.cases / p.cases END AS growth_ratio
FROM weekly w
LEFT JOIN weekly p ON p.country = w.country AND p.area = w.area AND p.week_start = w.week_start - 7
LEFT JOIN weekly y
  ON y.country = w.country AND y.area = w.area AND y.week_start = w.week_start - 364
"""

FATALITY_RATIO_SQL = f"""
WITH {DAILY_FIGURES}, died AS (
    SELECT country, area, yearmo, sum(deaths)::BIGINT AS deaths FROM daily GROUP BY 1, 2, 3
), fell_ill AS (
    SELECT country, area, strftime(obs_date + 14, '%Y-%m') AS yearmo, sum(cases)::BIGINT AS cases
    FROM daily GROUP BY 1, 2, 3)
SELECT country, area, yearmo, deaths, coalesce(cases, 0) AS earlier_cases,
       CASE WHEN cases > 0 THEN deaths / cases END AS fatality_ratio
FROM died LEFT JOIN fell_ill USING (country, area, yearmo)
"""

OUTBREAKS_SQL = f"""
WITH {WEEKLY_FIGURES}, {POPULATIONS}, high AS (
    SELECT *, week_start - 7 IS DISTINCT FROM
              lag(week_start) OVER (PARTITION BY country, area ORDER BY week_start) AS opens
    FROM weekly JOIN people USING (country, area)
    WHERE population > 0 AND cases * 1000 >= population
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY country, area ORDER BY week_start)
              AS episode
    FROM high)
SELECT country, area, min(week_start) AS first_week, max(week_start) AS last_week,
       sum(n.cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths,
       first(week_start ORDER BY n.cases DESC, week_start) AS peak_week, max(n.cases) AS peak_cases
FROM numbered n GROUP BY country, area, episode
"""

SPIKE_DAYS_SQL = f"""
WITH {DAILY_FIGURES}
SELECT country, area, obs_date, cases, median(cases) OVER recent AS baseline FROM daily
WINDOW recent AS (PARTITION BY country, area ORDER BY obs_date
                  RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY count(*) OVER recent >= 7 AND abs(cases - baseline) > greatest(50, 5 * abs(baseline))
"""

WEEKDAY_FACTORS_SQL = f"""
WITH {DAILY_FIGURES}, overall AS (
    SELECT country, unnest([1, 2, 3, 4, 5, 6, 7]) AS weekday,
           sum(cases) / 7 AS cases, sum(deaths) / 7 AS deaths
    FROM daily GROUP BY country)
SELECT o.country, weekday, count(obs_date) AS days_reported,
       CASE WHEN o.cases > 0 THEN coalesce(sum(d.cases), 0) / o.cases END AS cases_factor,
       CASE WHEN o.deaths > 0 THEN coalesce(sum(d.deaths), 0) / o.deaths END AS deaths_factor
FROM overall o LEFT JOIN daily d ON d.country = o.country AND isodow(obs_date) = weekday
GROUP BY o.country, weekday, o.cases, o.deaths
"""

SPREAD_FIGURES_SQL = f"""
WITH {RAW_ROWS}, {clean_table("clean")}, spans AS (
    SELECT country, area, obs_date AS last_day, number_of_covid_cases_daily AS cases,
           number_of_covid_deaths_daily AS deaths,
           coalesce(obs_date - lag(obs_date) OVER (PARTITION BY country, area ORDER BY obs_date), 1)
               AS n
    FROM clean)
SELECT last_day - (n - 1 - i)::INTEGER AS obs_date, country, area, i = n - 1 AS reported,
       (floor(cases * (i + 1) / n) - floor(cases * i / n))::BIGINT AS number_of_covid_cases_daily,
       (floor(deaths * (i + 1) / n) - floor(deaths * i / n))::BIGINT AS number_of_covid_deaths_daily
FROM (SELECT *, unnest(range(n)) AS i FROM spans)
"""
