"""Brute-force DuckDB reference queries for results expressible in SQL. Assumes unique doc ids."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start : start + 3], ' ') AS shingle
    FROM worded, unnest(generate_series(1, greatest(len(words) - 3, least(len(words), 1)))) t(start)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, line_no AS first_no, row_number() OVER w AS place,
           [line_no, lead(line_no) OVER w, lead(line_no, 2) OVER w] AS numbers,
           [bare, lead(bare) OVER w, lead(bare, 2) OVER w] AS ahead
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
          FROM lines)
    WHERE bare <> '' WINDOW w AS (PARTITION BY doc_id ORDER BY line_no)
), runs AS (
    SELECT doc_id, first_no, numbers[width] AS last_no, ahead[1 : width] AS content, place, width
    FROM filled, (VALUES (1), (2), (3)) t(width)
), later AS (
    SELECT * FROM runs
    WHERE last_no IS NOT NULL AND (width = 3 OR
        len(regexp_extract_all(array_to_string(content, ' '), '[^\x20\x09-\x0D]+')) > 50)
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), merged AS (
    SELECT doc_id, run_no, min(first_no) AS first_no, max(last_no) AS last_no
    FROM (SELECT *, count(*) FILTER (place > reached)
                        OVER (PARTITION BY doc_id ORDER BY place, width) AS run_no
          FROM (SELECT *, max(place + width) OVER (PARTITION BY doc_id ORDER BY place, width
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
                FROM later))
    GROUP BY ALL
), judged AS (
    SELECT d.doc_id, count(run_no) AS n_removed_lines, count(DISTINCT run_no) AS n_runs,
           CASE WHEN count(line) > 0 THEN coalesce(
               string_agg(line, chr(10) ORDER BY line_no) FILTER (run_no IS NULL), '') END AS kept
    FROM documents d LEFT JOIN lines l USING (doc_id)
    LEFT JOIN merged m ON m.doc_id = d.doc_id AND line_no BETWEEN first_no AND last_no
    GROUP BY d.doc_id)
SELECT doc_id, n_removed_lines, n_runs, length(kept) AS n_chars_kept, sha256(kept) AS kept_sha256
FROM judged
"""
