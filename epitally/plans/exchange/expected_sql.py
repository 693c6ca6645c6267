"""DuckDB SQL queries that define the expected output of the exchange jobs."""

from epitally.plans.shared_sql import FEED_ENTRIES, iso_date_sql, saved_cursor_sql

FLATTENED_SQL = f"""
WITH {FEED_ENTRIES}
SELECT response_id, metric, country, area, obs_date, max(total) AS total
FROM items WHERE obs_date IS NOT NULL GROUP BY ALL
"""

EXPORTED_ROWS_SQL = f"""
SELECT 'cases' AS dataset, {iso_date_sql("c.obs_date")} AS obs_date, country, area,
       number_of_cases::BIGINT AS number_of_cases, NULL::BIGINT AS number_of_deaths
FROM cases_raw c WHERE {iso_date_sql("c.obs_date")} > {saved_cursor_sql("last_date_covid_cases")}
UNION ALL
SELECT 'deaths', {iso_date_sql("d.obs_date")}, country, area, NULL, number_of_deaths
FROM deaths_raw d WHERE {iso_date_sql("d.obs_date")} > {saved_cursor_sql("last_date_covid_deaths")}
"""

COUNTRY_PROFILES_SQL = f"""
SELECT table_name, country, count(*) AS row_count, count(DISTINCT area) AS area_count,
       min({iso_date_sql("obs_date")}) AS first_date, max({iso_date_sql("obs_date")}) AS last_date
FROM (SELECT 'cases_raw' AS table_name, country, area, obs_date FROM cases_raw
      UNION ALL SELECT 'deaths_raw', country, area, obs_date FROM deaths_raw
      UNION ALL SELECT 'daily_counts', country, area, obs_date FROM daily_counts)
GROUP BY table_name, country
"""

LIFECYCLE_SQL = """
WITH sizes AS (
    SELECT 'cases_store' AS table_name, count(*) AS size FROM cases_raw
    UNION ALL SELECT 'deaths_store', count(*) FROM deaths_raw
    UNION ALL SELECT 'daily_store', count(*) FROM daily_counts)
SELECT stage, table_name, CASE stage WHEN 'created' THEN 0 ELSE size END AS row_count
FROM (SELECT *, unnest(['created', 'loaded', 'recreated', 'dropped']) AS stage FROM sizes)
WHERE NOT (stage = 'dropped' AND table_name = 'cases_store')
"""

DATABASE_SUMMARY_SQL = f"""
SELECT country, area, count(*) AS row_count,
       coalesce(sum(number_of_covid_cases_daily), 0)::BIGINT AS cases,
       coalesce(sum(number_of_covid_deaths_daily), 0)::BIGINT AS deaths,
       max({iso_date_sql("obs_date")}) AS last_date
FROM daily_counts GROUP BY country, area
"""
