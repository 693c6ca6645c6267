"""Shared DuckDB SQL fragments used by the ``expected_sql`` modules to define expected results.

The constants are common table expressions (CTEs) over the input tables, for use after ``WITH``.
"""

from epitally.domain import TRACKED_COUNTRIES

TRACKED_LIST = ", ".join(f"'{name}'" for name in TRACKED_COUNTRIES)


def iso_date_sql(column: str) -> str:
    """Build an expression that parses ``column`` as a strict ISO date, or is NULL if invalid."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND {column} >= '0001' THEN try_cast({column} AS DATE) END"""


def latest_rows_cte(name: str, condition: str = "true") -> str:
    """Build a CTE that filters ``dated`` and keeps the latest row per dataset, series and date."""
    return f"""{name} AS (
    SELECT dataset, country, area, obs_date, total, loaded_at,
           count(*) OVER (PARTITION BY dataset, country, area, obs_date) AS copies
    FROM dated WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY dataset, country, area, obs_date
                               ORDER BY loaded_at DESC, total DESC NULLS LAST) = 1)"""


def paired_totals_cte(name: str, totals_table: str) -> str:
    """Build a CTE that inner-joins case and death totals on series and date."""
    return f"""{name} AS (
    SELECT country, area, obs_date, c.total AS cases, d.total AS deaths
    FROM {totals_table} c JOIN {totals_table} d USING (country, area, obs_date)
    WHERE c.dataset = 'cases' AND d.dataset = 'deaths')"""


def daily_deltas_cte(name: str, paired_table: str) -> str:
    """Build a CTE that converts paired cumulative totals to the clean table's daily deltas."""
    return f"""{name} AS (
    SELECT obs_date, country, area,
           coalesce(cases - lag(cases, 1, 0) OVER w, 0) AS number_of_covid_cases_daily,
           coalesce(deaths - lag(deaths, 1, 0) OVER w, 0) AS number_of_covid_deaths_daily
    FROM {paired_table} WINDOW w AS (PARTITION BY country, area ORDER BY obs_date))"""


def clean_table(name: str, condition: str = "true") -> str:
    """Build the CTEs for a full refresh of the clean table.

    ``name`` holds the result and ``<name>_paired`` holds the underlying cumulative totals.
    """
    return ",\n".join(
        [
            latest_rows_cte(f"{name}_totals", condition),
            paired_totals_cte(f"{name}_paired", f"{name}_totals"),
            daily_deltas_cte(name, f"{name}_paired"),
        ]
    )


def saved_cursor_sql(name: str) -> str:
    """Build a scalar subquery that reads the named cursor from the job properties."""
    return f"""(SELECT coalesce(max({iso_date_sql("property_value")}), DATE '2020-01-01')
                FROM job_properties WHERE property_name = '{name}')"""


RAW_ROWS = f"""raw AS (
    SELECT 'cases' AS dataset, obs_date, country, area, number_of_cases::BIGINT AS total, loaded_at
    FROM cases_raw
    UNION ALL
    SELECT 'deaths', obs_date, country, area, number_of_deaths, loaded_at FROM deaths_raw
), dated AS (
    SELECT * FROM (SELECT * REPLACE ({iso_date_sql("obs_date")} AS obs_date) FROM raw)
    WHERE obs_date IS NOT NULL AND country IS NOT NULL AND area IS NOT NULL)"""

KNOWN_TOTALS = f"""{RAW_ROWS}, {latest_rows_cte("known", "total IS NOT NULL")},
known_cases AS (SELECT * FROM known WHERE dataset = 'cases')"""

DAILY_FIGURES = f"""stored AS (
    SELECT * FROM (
        SELECT country, area, {iso_date_sql("obs_date")} AS obs_date,
               number_of_covid_cases_daily AS cases, number_of_covid_deaths_daily AS deaths
        FROM daily_counts)
    WHERE obs_date IS NOT NULL AND country IS NOT NULL AND area IS NOT NULL
), daily AS (
    SELECT country, area, obs_date, strftime(obs_date, '%Y-%m') AS yearmo,
           coalesce(sum(cases), 0)::BIGINT AS cases, coalesce(sum(deaths), 0)::BIGINT AS deaths
    FROM (SELECT DISTINCT * FROM stored) GROUP BY country, area, obs_date)"""

WEEKLY_FIGURES = f"""{DAILY_FIGURES}, weekly AS (
    SELECT country, area, date_trunc('week', obs_date)::DATE AS week_start,
           sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths
    FROM daily GROUP BY 1, 2, 3)"""

POPULATIONS = """people AS (
    SELECT country, area, population FROM areas
    QUALIFY row_number() OVER (PARTITION BY country, area ORDER BY area_id DESC) = 1)"""


def feed_entries_cte(responses_table: str) -> str:
    """Build the ``items`` and ``entries`` CTEs, which flatten the JSON in ``responses_table``."""
    return f"""documents AS (
    SELECT response_id, run_date, continent, metric,
           CASE WHEN json_valid(body) THEN body END AS body
    FROM {responses_table} WHERE http_code = 200
), country_members AS (
    SELECT documents.* EXCLUDE (body), unnest(json_keys(body)) AS country,
           unnest(json_extract(body, '$.*')) AS members
    FROM documents
), area_members AS (
    SELECT country_members.* EXCLUDE (members), unnest(json_keys(members)) AS area,
           unnest(json_extract(members, '$.*')) AS fields
    FROM country_members
), date_members AS (
    SELECT area_members.* EXCLUDE (fields), unnest(json_keys(fields, '$.dates')) AS date_text,
           unnest(json_extract(fields, '$.dates.*')) AS figure
    FROM area_members
), items AS (
    SELECT response_id, run_date, continent, metric, country, area,
           {iso_date_sql("date_text")} AS obs_date,
           CASE WHEN json_type(figure) IN ('BIGINT', 'UBIGINT')
                THEN try_cast(figure AS BIGINT) END AS total
    FROM date_members
), entries AS (
    SELECT run_date, metric, country, area, obs_date, max(total) AS total
    FROM items WHERE obs_date IS NOT NULL GROUP BY ALL)"""


FEED_ENTRIES = feed_entries_cte("feed_responses")


def incremental_load_cte(
    name: str, entries_table: str, cursor_key: str = "metric"
) -> str:
    """Build a CTE of the entries appended by incremental loads, with a cursor per ``cursor_key``."""
    return f"""{name}_cursors AS (
    SELECT {cursor_key}, run_date,
           greatest(DATE '2020-01-01', max(max(obs_date)) OVER (
               PARTITION BY {cursor_key} ORDER BY run_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS cursor_before
    FROM {entries_table} GROUP BY {cursor_key}, run_date
), {name} AS (
    SELECT metric, country, area, obs_date, total, run_date,
           CASE metric WHEN 'confirmed' THEN 'cases' WHEN 'deaths' THEN 'deaths' END AS dataset
    FROM {entries_table} JOIN {name}_cursors USING ({cursor_key}, run_date)
    WHERE obs_date > cursor_before)"""
