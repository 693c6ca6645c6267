"""DuckDB SQL queries defining the expected result of each report."""

from epitally.plans.shared_sql import DAILY_FIGURES, RAW_ROWS, TRACKED_LIST, clean_table

_IN_DEFAULT_RANGE = "obs_date BETWEEN DATE '2020-01-01' AND DATE '2022-01-01'"


def _sum_counts_sql(suffix: str) -> str:
    return f"""sum(cases)::BIGINT AS number_of_covid_cases_{suffix},
               sum(deaths)::BIGINT AS number_of_covid_deaths_{suffix}"""


LATEST_DAY_SQL = f"""
WITH {DAILY_FIGURES}
SELECT obs_date, country, area, {_sum_counts_sql("daily")} FROM daily GROUP BY obs_date, country, area
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY country, area)
"""

MONTHLY_TOTALS_SQL = f"""
WITH {DAILY_FIGURES}
SELECT yearmo, country, area, {_sum_counts_sql("monthly")} FROM daily GROUP BY ALL
"""

RANGE_TOTALS_SQL = f"""
WITH {DAILY_FIGURES}
SELECT country, {_sum_counts_sql("custom")} FROM daily WHERE {_IN_DEFAULT_RANGE} GROUP BY ALL
"""

RANGE_DETAIL_SQL = f"""
WITH {DAILY_FIGURES}
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY obs_date) - 1)::INTEGER AS row_no,
       obs_date AS date, {_sum_counts_sql("daily")}
FROM daily WHERE {_IN_DEFAULT_RANGE} GROUP BY country, obs_date
"""

PREVIEW_SQL = f"""
WITH {DAILY_FIGURES}
SELECT (row_number() OVER (ORDER BY country DESC, obs_date DESC, area DESC) - 1)::INTEGER AS row_no,
       obs_date, country, area, {_sum_counts_sql("daily")}
FROM daily GROUP BY obs_date, country, area QUALIFY row_no < 5
"""

MONTHLY_FROM_TOTALS_SQL = f"""
WITH {RAW_ROWS}, {clean_table("clean")}
SELECT strftime(obs_date, '%Y-%m') AS yearmo, country,
       sum(number_of_covid_cases_daily)::BIGINT AS number_of_covid_cases_monthly,
       sum(number_of_covid_deaths_daily)::BIGINT AS number_of_covid_deaths_monthly
FROM clean GROUP BY ALL
"""

CONTINENT_ROLLUP_SQL = f"""
WITH {DAILY_FIGURES}, placed AS (
    SELECT daily.*, coalesce(continent, 'Unknown') AS continent
    FROM daily LEFT JOIN countries USING (country))
SELECT yearmo,
       CASE WHEN country IS NOT NULL THEN 'country'
            WHEN continent IS NOT NULL THEN 'continent' ELSE 'world' END AS grain,
       coalesce(country, continent, 'World') AS place,
       count(DISTINCT (country, area)) AS series_count, {_sum_counts_sql("monthly")}
FROM placed GROUP BY GROUPING SETS ((yearmo, country), (yearmo, continent), (yearmo))
"""

TOP_AREAS_SQL = f"""
WITH {DAILY_FIGURES}, months AS (
    SELECT country, yearmo, area, sum(cases)::BIGINT AS cases,
           sum(sum(cases)) OVER (PARTITION BY country, yearmo) AS country_cases
    FROM daily GROUP BY country, yearmo, area)
SELECT country, yearmo,
       (row_number() OVER (PARTITION BY country, yearmo ORDER BY cases DESC, area))::INTEGER
           AS rank_no,
       area, cases AS number_of_covid_cases_monthly,
       CASE WHEN country_cases > 0 THEN cases / country_cases END AS case_share
FROM months QUALIFY rank_no <= 5
"""

DASHBOARD_SQL = f"""
WITH {DAILY_FIGURES}, latest AS (
    SELECT country, obs_date AS last_date, {_sum_counts_sql("daily")} FROM daily GROUP BY country, obs_date
    QUALIFY obs_date = max(obs_date) OVER (PARTITION BY country)
), months AS (
    SELECT country, yearmo, {_sum_counts_sql("monthly")} FROM daily
    WHERE year(obs_date) BETWEEN 2020 AND 2022 GROUP BY ALL
), custom AS (
    SELECT country, {_sum_counts_sql("custom")} FROM daily WHERE {_IN_DEFAULT_RANGE} GROUP BY ALL)
SELECT country, yearmo, latest.* EXCLUDE (country), months.* EXCLUDE (country, yearmo),
       custom.* EXCLUDE (country)
FROM months JOIN latest USING (country) LEFT JOIN custom USING (country)
WHERE country IN ({TRACKED_LIST})
"""

_SELECTED = f"""{DAILY_FIGURES}, country_days AS (
    SELECT country, obs_date, yearmo, sum(cases) AS cases, sum(deaths) AS deaths
    FROM daily GROUP BY ALL
), selected AS (
    SELECT r.*, obs_date, yearmo, cases, deaths
    FROM report_requests r JOIN daily USING (country, area)
    UNION ALL
    SELECT r.*, obs_date, yearmo, cases, deaths
    FROM report_requests r JOIN country_days USING (country) WHERE r.area IS NULL)"""

LATEST_ANSWERS_SQL = f"""
WITH {_SELECTED}
SELECT request_id, obs_date AS last_date, {_sum_counts_sql("daily")}
FROM selected WHERE obs_date < requested_at::DATE GROUP BY request_id, obs_date
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY request_id)
"""

MONTH_ANSWERS_SQL = f"""
WITH {_SELECTED}
SELECT request_id, yearmo, {_sum_counts_sql("monthly")} FROM selected
WHERE report_year = strftime(obs_date, '%Y')
  AND lower(report_month) = lower(strftime(obs_date, '%b'))
GROUP BY ALL
"""

RANGE_ANSWERS_SQL = f"""
WITH {_SELECTED}
SELECT request_id, count(*) AS days_reported, {_sum_counts_sql("custom")}
FROM selected WHERE obs_date BETWEEN start_date AND end_date GROUP BY ALL
"""

FULL_PAGES_SQL = f"""
SELECT * FROM (SELECT request_id FROM report_requests)
LEFT JOIN ({LATEST_ANSWERS_SQL}) USING (request_id)
LEFT JOIN ({MONTH_ANSWERS_SQL}) USING (request_id)
LEFT JOIN ({RANGE_ANSWERS_SQL}) USING (request_id)
"""
