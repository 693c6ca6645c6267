"""DuckDB SQL queries that define the expected output of the loading jobs."""

from epitally.plans.shared_sql import (
    FEED_ENTRIES,
    RAW_ROWS,
    TRACKED_LIST,
    clean_table,
    daily_deltas_cte,
    iso_date_sql,
    incremental_load_cte,
    paired_totals_cte,
    saved_cursor_sql,
    latest_rows_cte,
)

_TRACKED_ENTRIES = f"""{FEED_ENTRIES}, tracked AS (
    SELECT run_date, metric, country, area, obs_date, max(total) AS total FROM items
    WHERE obs_date IS NOT NULL AND continent = 'Europe' AND area = 'All'
      AND country IN ({TRACKED_LIST})
    GROUP BY ALL
), complete AS (
    SELECT * FROM tracked
    QUALIFY count(DISTINCT country) OVER (PARTITION BY run_date, metric) = 7)"""

TRACKED_CASES_SQL = f"""
WITH {_TRACKED_ENTRIES}, {incremental_load_cte("loaded", "complete")}
SELECT obs_date, total AS number_of_cases, country FROM loaded WHERE dataset = 'cases'
"""

TRACKED_DEATHS_SQL = f"""
WITH {_TRACKED_ENTRIES}, {incremental_load_cte("loaded", "complete")}
SELECT obs_date, total AS number_of_deaths, country FROM loaded WHERE dataset = 'deaths'
"""

TRACKED_DAILY_SQL = f"""
WITH {_TRACKED_ENTRIES}, reached AS (
    SELECT * FROM complete
    WHERE run_date IN (SELECT run_date FROM complete WHERE metric = 'confirmed')
    QUALIFY run_date <= max(run_date) FILTER (metric = 'deaths') OVER ()
), {incremental_load_cte("loaded", "reached")}, {paired_totals_cte("pairs", "loaded")}, {daily_deltas_cte("clean", "pairs")}
SELECT * EXCLUDE (area) FROM clean
"""

ALL_SERIES_DAILY_SQL = f"""
WITH {FEED_ENTRIES}, {incremental_load_cte("loaded", "entries")},
     {paired_totals_cte("pairs", "loaded")}, {daily_deltas_cte("clean", "pairs")}
SELECT * FROM clean
"""

LATEST_RUN_DAILY_SQL = f"""
WITH {FEED_ENTRIES}, newest AS (
    SELECT * FROM entries WHERE run_date = (SELECT max(run_date) FROM feed_responses)
), {incremental_load_cte("loaded", "newest")}, {paired_totals_cte("pairs", "loaded")}, {daily_deltas_cte("clean", "pairs")}
SELECT * FROM clean
"""

LOADED_TOTALS_SQL = f"""
WITH {FEED_ENTRIES}, {incremental_load_cte("loaded", "entries")}
SELECT * EXCLUDE (dataset) FROM loaded WHERE dataset IS NOT NULL
"""

SERIES_CURSOR_TOTALS_SQL = f"""
WITH {FEED_ENTRIES}, {incremental_load_cte("loaded", "entries", "metric, country, area")}
SELECT * EXCLUDE (dataset) FROM loaded
"""

AUDIT_LOG_SQL = f"""
WITH {FEED_ENTRIES}, {incremental_load_cte("loaded", "entries")}, appended AS (
    SELECT run_date, dataset, obs_date FROM loaded WHERE dataset IS NOT NULL
    UNION ALL
    SELECT max(run_date), 'daily', obs_date FROM loaded WHERE dataset IS NOT NULL
    GROUP BY country, area, obs_date HAVING count(*) = 2
    UNION ALL
    SELECT DISTINCT run_date, unnest(['cases', 'deaths', 'daily']), NULL FROM feed_responses
), moved AS (
    SELECT run_date, dataset, count(obs_date) AS rows_appended,
           coalesce(max(max(obs_date)) OVER (PARTITION BY dataset ORDER BY run_date),
                    DATE '2020-01-01') AS cursor_after
    FROM appended GROUP BY run_date, dataset)
SELECT run_date, dataset, rows_appended,
       lag(cursor_after, 1, DATE '2020-01-01') OVER (PARTITION BY dataset ORDER BY run_date)
           AS cursor_before,
       cursor_after
FROM moved
"""

FIRST_LOAD_SQL = f"""
WITH {RAW_ROWS}, {clean_table("clean")}
SELECT * FROM clean WHERE obs_date > DATE '2020-01-01'
"""

INCREMENT_SQL = f"""
WITH {RAW_ROWS}, {clean_table("clean")}
SELECT * FROM clean WHERE obs_date > {saved_cursor_sql("last_date_cases_deaths")}
"""

THREE_REFRESHES_SQL = f"""
WITH {RAW_ROWS},
     {clean_table("seen_1", "loaded_at < TIMESTAMP '2021-01-01'")},
     {clean_table("seen_2", "loaded_at < TIMESTAMP '2022-01-01'")},
     {clean_table("seen_3")},
after_1 AS (SELECT *, 1 AS run_no FROM seen_1 WHERE obs_date > DATE '2020-01-01'),
after_2 AS (
    SELECT * FROM after_1 UNION ALL SELECT *, 2 FROM seen_2
    WHERE obs_date > (SELECT coalesce(max(obs_date), DATE '2020-01-01') FROM after_1))
SELECT * FROM after_2 UNION ALL SELECT *, 3 FROM seen_3
WHERE obs_date > (SELECT coalesce(max(obs_date), DATE '2020-01-01') FROM after_2)
"""

TOTALS_AT_CURSOR_SQL = f"""
WITH {RAW_ROWS}, {clean_table("clean")}
SELECT obs_date, country, area, cases AS number_of_cases, deaths AS number_of_deaths,
       obs_date = {saved_cursor_sql("last_date_cases_deaths")} AS on_cursor
FROM clean_paired WHERE obs_date <= {saved_cursor_sql("last_date_cases_deaths")}
QUALIFY row_number() OVER (PARTITION BY country, area ORDER BY obs_date DESC) = 1
"""

_CHANGES = f"""{FEED_ENTRIES}, changes AS (
    SELECT * FROM entries WHERE total IS NOT NULL
    QUALIFY total IS DISTINCT FROM
        lag(total) OVER (PARTITION BY metric, country, area, obs_date ORDER BY run_date))"""

MERGED_TOTALS_SQL = f"""
WITH {_CHANGES}
SELECT metric, country, area, obs_date, arg_max(total, run_date) AS total,
       min(run_date) AS inserted_on, nullif(max(run_date), min(run_date)) AS updated_on
FROM changes GROUP BY metric, country, area, obs_date
"""

REVISION_HISTORY_SQL = f"""
WITH {_CHANGES}
SELECT metric, country, area, obs_date, (row_number() OVER w)::INTEGER AS version_no, total,
       run_date AS valid_from, lead(run_date) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY metric, country, area, obs_date ORDER BY run_date)
QUALIFY count(*) OVER (PARTITION BY metric, country, area, obs_date) > 1
"""

MISSED_ENTRIES_SQL = f"""
WITH {FEED_ENTRIES}, {incremental_load_cte("loaded", "entries")}
SELECT metric, country, area, obs_date,
       CASE WHEN loaded.run_date IS NULL THEN 'missed' ELSE 'revised' END AS finding,
       loaded.total AS stored_total, entries.total AS newest_total
FROM entries LEFT JOIN loaded USING (metric, country, area, obs_date)
WHERE entries.run_date = (SELECT max(run_date) FROM feed_responses)
  AND obs_date > DATE '2020-01-01'
  AND (loaded.run_date IS NULL OR loaded.total IS DISTINCT FROM entries.total)
"""

WITHDRAWN_ENTRIES_SQL = f"""
WITH {FEED_ENTRIES}, series AS (
    SELECT metric, country, area, max(run_date) AS series_seen_on FROM entries GROUP BY ALL)
SELECT metric, country, area, obs_date, total AS last_total, run_date AS last_seen_on,
       series_seen_on
FROM entries JOIN series USING (metric, country, area)
QUALIFY run_date = max(run_date) OVER (PARTITION BY metric, country, area, obs_date)
    AND run_date < series_seen_on
"""

COMPACTED_SQL = f"""
WITH {RAW_ROWS}, {latest_rows_cte("totals")}
SELECT dataset, country, area, obs_date, strftime(obs_date, '%Y-%m') AS yearmo, total, loaded_at,
       copies
FROM totals
"""

CORRECTIONS_SQL = f"""
WITH {RAW_ROWS}, {clean_table("published", "loaded_at < TIMESTAMP '2022-01-01'")},
     {clean_table("corrected")}
SELECT country, area, obs_date,
       CASE WHEN p.country IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
       p.number_of_covid_cases_daily AS old_cases, p.number_of_covid_deaths_daily AS old_deaths,
       c.number_of_covid_cases_daily AS new_cases, c.number_of_covid_deaths_daily AS new_deaths
FROM corrected c LEFT JOIN published p USING (country, area, obs_date)
WHERE obs_date < DATE '2022-01-01'
  AND (old_cases IS DISTINCT FROM new_cases OR old_deaths IS DISTINCT FROM new_deaths)
"""

CHANGING_COUNTRIES_DAILY_SQL = f"""
WITH {FEED_ENTRIES}, listed AS (
    SELECT run_date, metric, country, area, obs_date, max(total) AS total,
           CASE WHEN run_date < DATE '2021-01-01' THEN ['Greece', 'Italy', 'Norway']
                ELSE ['Italy', 'Norway', 'Romania', 'Austria', 'Portugal', 'Poland'] END AS tracked
    FROM items WHERE obs_date IS NOT NULL AND continent = 'Europe' AND area = 'All'
    GROUP BY ALL
), complete AS (
    SELECT * FROM listed WHERE list_contains(tracked, country)
    QUALIFY count(DISTINCT country) OVER (PARTITION BY run_date, metric) = len(tracked)
), reached AS (
    SELECT * FROM complete
    WHERE run_date IN (SELECT run_date FROM complete WHERE metric = 'confirmed')
    QUALIFY run_date <= max(run_date) FILTER (metric = 'deaths') OVER ()
), loaded AS (
    SELECT *, CASE metric WHEN 'confirmed' THEN 'cases' WHEN 'deaths' THEN 'deaths' END AS dataset
    FROM reached WHERE obs_date > DATE '2020-01-01'
    QUALIFY run_date = min(run_date) OVER (PARTITION BY metric, country)
         OR obs_date > max(obs_date) OVER (
                PARTITION BY metric ORDER BY run_date
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
), {paired_totals_cte("pairs", "loaded")}, {daily_deltas_cte("clean", "pairs")}
SELECT * EXCLUDE (area) FROM clean
"""

LIVE_RAW_ROWS_SQL = f"""
WITH {RAW_ROWS}, bases AS (
    SELECT country, area, max(obs_date) AS base
    FROM (SELECT country, area, obs_date FROM dated
          WHERE obs_date <= {saved_cursor_sql("last_date_cases_deaths")}
          GROUP BY ALL HAVING count(DISTINCT dataset) = 2)
    GROUP BY ALL)
SELECT raw.* FROM raw LEFT JOIN bases USING (country, area)
WHERE ({iso_date_sql("obs_date")} < base) IS NOT TRUE
"""
