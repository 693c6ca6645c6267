"""DuckDB reference queries that define the expected output of the data quality checks."""

from epitally.plans.shared_sql import (
    FEED_ENTRIES,
    KNOWN_TOTALS,
    RAW_ROWS,
    TRACKED_LIST,
    clean_table,
    feed_entries_cte,
    iso_date_sql,
)

RESPONSE_VERDICTS_SQL = f"""
WITH {FEED_ENTRIES}, counted AS (
    SELECT response_id, count(*) AS item_count, count(*) - count(obs_date) AS bad_dates,
           count(*) - count(total) AS bad_totals
    FROM items GROUP BY response_id)
SELECT response_id,
       CASE WHEN http_code IS DISTINCT FROM 200 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
            WHEN counted.item_count IS NULL THEN 'no_items' ELSE 'ok' END AS verdict,
       coalesce(counted.item_count, 0) AS item_count, coalesce(counted.bad_dates, 0) AS bad_dates,
       coalesce(counted.bad_totals, 0) AS bad_totals
FROM feed_responses LEFT JOIN counted USING (response_id)
"""

MISSING_SERIES_SQL = f"""
WITH {FEED_ENTRIES},
runs AS (SELECT DISTINCT run_date, metric FROM feed_responses),
present AS (SELECT DISTINCT run_date, metric, country, area FROM entries),
expected AS (
    SELECT runs.run_date, metric, country, area, false AS tracked, present.run_date AS seen_on
    FROM runs JOIN present USING (metric) WHERE present.run_date < runs.run_date
    UNION ALL
    SELECT run_date, metric, unnest([{TRACKED_LIST}]), 'All', true, NULL FROM runs)
SELECT run_date, metric, country, area, bool_or(tracked) AS tracked, max(seen_on) AS last_seen_on
FROM expected ANTI JOIN present USING (run_date, metric, country, area)
GROUP BY run_date, metric, country, area
"""

REJECTED_ROWS_SQL = f"""
WITH {RAW_ROWS}, faulted AS (
    SELECT *, CASE WHEN country IS NULL OR area IS NULL OR obs_date IS NULL THEN 'null_key'
                   WHEN {iso_date_sql("obs_date")} IS NULL THEN 'bad_date'
                   WHEN total IS NULL THEN 'null_total'
                   WHEN total < 0 THEN 'negative_total' END AS fault
    FROM raw)
SELECT * EXCLUDE (fault),
       coalesce(fault, CASE WHEN min(total) OVER w < max(total) OVER w THEN 'conflict' END)
           AS reason
FROM faulted WINDOW w AS (PARTITION BY dataset, country, area, obs_date, fault)
QUALIFY reason IS NOT NULL
"""

NAME_MAPPING_SQL = f"""
WITH {RAW_ROWS}, series AS (
    SELECT country, area, count(*) AS row_count FROM raw
    WHERE country IS NOT NULL AND area IS NOT NULL GROUP BY ALL)
SELECT s.country, s.area, row_count,
       CASE WHEN a.country = s.country AND a.area = s.area THEN 'exact'
            WHEN area_id IS NOT NULL THEN 'folded' ELSE 'unknown' END AS match_kind,
       area_id
FROM series s LEFT JOIN areas a
  ON lower(trim(a.country, ' ')) = lower(trim(s.country, ' '))
 AND lower(trim(a.area, ' ')) = lower(trim(s.area, ' '))
QUALIFY row_number() OVER (PARTITION BY s.country, s.area ORDER BY match_kind, area_id DESC) = 1
"""

CONFORMED_DAILY_SQL = f"""
WITH {RAW_ROWS}, respelt AS (
    SELECT dated.* REPLACE (coalesce(a.country, dated.country) AS country,
                            coalesce(a.area, dated.area) AS area)
    FROM dated JOIN ({NAME_MAPPING_SQL}) m USING (country, area) LEFT JOIN areas a USING (area_id))
SELECT * FROM (WITH dated AS (SELECT * FROM respelt), {clean_table("clean")} SELECT * FROM clean)
"""

UNMATCHED_DAYS_SQL = f"""
WITH {RAW_ROWS}, {clean_table("clean")}, lone AS (
    SELECT * FROM clean_totals ANTI JOIN clean_paired USING (country, area, obs_date))
SELECT lone.country, lone.area, lone.obs_date, dataset AS present_in, total,
       later.obs_date AS folds_into
FROM lone ASOF LEFT JOIN clean_paired later
  ON lone.country = later.country AND lone.area = later.area AND lone.obs_date < later.obs_date
"""

IMPLAUSIBLE_TOTALS_SQL = f"""
WITH {KNOWN_TOTALS}
SELECT country, area, obs_date, dataset || '_fell' AS finding, total,
       lag(total) OVER (PARTITION BY dataset, country, area ORDER BY obs_date) AS compared_with
FROM known QUALIFY total < compared_with
UNION ALL
SELECT country, area, obs_date, 'deaths_above_cases', known.total, known_cases.total
FROM known JOIN known_cases USING (country, area, obs_date)
WHERE known.dataset = 'deaths' AND known.total > known_cases.total
"""

REPORTING_GAPS_SQL = f"""
WITH {KNOWN_TOTALS}
SELECT country, area, obs_date + 1 AS gap_start, lead(obs_date) OVER w - 1 AS gap_end,
       (lead(obs_date) OVER w - obs_date - 1)::INTEGER AS missing_days,
       lead(total) OVER w - total AS cases_across
FROM known_cases WINDOW w AS (PARTITION BY country, area ORDER BY obs_date)
QUALIFY missing_days > 0
"""

FRESHNESS_SQL = f"""
WITH {KNOWN_TOTALS}, compared AS (
    SELECT *, lag(total) OVER (PARTITION BY dataset, country, area ORDER BY obs_date) AS previous,
           max(obs_date) OVER (PARTITION BY dataset) AS newest
    FROM known)
SELECT dataset, country, area, count(*) AS days_reported, min(obs_date) AS first_date,
       max(obs_date) AS last_date, (max(newest) - max(obs_date))::INTEGER AS days_behind,
       coalesce(max(obs_date) FILTER (total <> previous), min(obs_date)) AS last_change
FROM compared GROUP BY dataset, country, area
"""

RECONCILIATION_SQL = f"""
WITH {RAW_ROWS}, {clean_table("clean")}
SELECT country, area, sum(number_of_covid_cases_daily)::BIGINT AS cases_summed,
       sum(number_of_covid_deaths_daily)::BIGINT AS deaths_summed,
       coalesce(arg_max(cases, obs_date) FILTER (cases IS NOT NULL), 0) - cases_summed
           AS cases_lost,
       coalesce(arg_max(deaths, obs_date) FILTER (deaths IS NOT NULL), 0) - deaths_summed
           AS deaths_lost
FROM clean JOIN clean_paired USING (country, area, obs_date) GROUP BY country, area
"""

DELAY_PROFILE_SQL = f"""
WITH {RAW_ROWS}, arrivals AS (
    SELECT dataset, country, min(loaded_at::DATE - obs_date)::INTEGER AS delay_days
    FROM dated GROUP BY dataset, country, area, obs_date)
SELECT DISTINCT dataset, country, delay_days,
       count(*) OVER (PARTITION BY dataset, country, delay_days) AS day_count,
       cume_dist() OVER (PARTITION BY dataset, country ORDER BY delay_days) AS share_arrived
FROM arrivals
"""

SCORECARD_SQL = f"""
SELECT country, area, count(reported) AS days_reported,
       coalesce(sum(missing), 0)::BIGINT AS missing_days, count(present_in) AS unmatched_days,
       count(DISTINCT doubted) AS implausible_days, coalesce(sum(lost), 0)::BIGINT AS cases_lost
FROM (
    (WITH {KNOWN_TOTALS} SELECT country, area, obs_date AS reported FROM known_cases)
    UNION ALL BY NAME SELECT country, area, missing_days AS missing FROM ({REPORTING_GAPS_SQL})
    UNION ALL BY NAME SELECT country, area, present_in FROM ({UNMATCHED_DAYS_SQL})
    UNION ALL BY NAME SELECT country, area, obs_date AS doubted FROM ({IMPLAUSIBLE_TOTALS_SQL})
    UNION ALL BY NAME SELECT country, area, cases_lost AS lost FROM ({RECONCILIATION_SQL}))
GROUP BY country, area HAVING days_reported > 0
"""

NATIONAL_GAP_SQL = f"""
WITH {feed_entries_cte("regional_responses")}, spans AS (
    SELECT *, lead(obs_date) OVER (PARTITION BY run_date, metric, country, area ORDER BY obs_date)
                  AS next_date
    FROM entries WHERE total IS NOT NULL
), compared AS (
    SELECT run_date, metric, country, day AS obs_date,
           max(total) FILTER (area = 'All' AND spans.obs_date = day) AS national_total,
           (sum(total) FILTER (area <> 'All'))::BIGINT AS area_total,
           count(*) FILTER (area <> 'All') AS areas_known,
           count(*) FILTER (area <> 'All' AND spans.obs_date = day) AS areas_reporting
    FROM (SELECT DISTINCT run_date, metric, country, obs_date AS day FROM spans)
    JOIN spans USING (run_date, metric, country)
    WHERE spans.obs_date <= day AND (next_date IS NULL OR day < next_date)
    GROUP BY run_date, metric, country, day)
SELECT *, national_total - area_total AS gap, gap / nullif(national_total, 0) AS gap_share
FROM compared
"""
