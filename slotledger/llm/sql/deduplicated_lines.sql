-- Each text without the runs of lines that occurred earlier: three lines with twelve words, or any
-- with fifty. Twelve lines are always a run, so longer runs are covered by those up to twelve.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, split(text, chr(10)) AS parts FROM documents)
),
-- A blank line shares the place of the line before it.
placed AS (
    SELECT *, count(*) FILTER (words > 0) OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM (
        SELECT
            *,
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content,
            len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
        FROM lines
    )
),
stretches AS (
    SELECT doc_id, place, list(content) OVER ahead AS contents, list(words) OVER ahead AS sizes
    FROM placed
    WHERE words > 0
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING)
),
later_runs AS (
    SELECT doc_id, place, n_lines
    FROM (SELECT *, generate_subscripts(contents, 1) AS n_lines FROM stretches)
    WHERE list_sum(sizes[:n_lines]) >= if(n_lines >= 3, 12, 50)
    QUALIFY row_number() OVER (PARTITION BY contents[:n_lines] ORDER BY doc_id, place) > 1
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + n_lines)) AS place, true AS is_removed
    FROM later_runs
),
rebuilt AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '') AS text,
        count(is_removed) AS n_lines_removed
    FROM placed LEFT JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
