-- Each document's statistics and broken rules, and its host's failure rate under a beta prior.
WITH split AS (
    SELECT
        doc_id,
        source AS host,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY len(content) = 8
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1)
    )
    GROUP BY doc_id
),
counted AS (
    SELECT
        doc_id,
        host,
        len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(whole, '\p{Lu}')) AS n_capitals
    FROM split LEFT JOIN repeats USING (doc_id)
),
judged AS (
    SELECT *, [rule FOR rule IN [
        CASE WHEN n_words < 20 THEN 'too_short' END,
        CASE WHEN 100 * n_repeat_words > 30 * n_words THEN 'repeated_words' END,
        CASE WHEN 100 * n_dup_lines > 50 * n_lines THEN 'repeated_lines' END,
        CASE WHEN 100 * n_symbols > 25 * n_words THEN 'symbols' END,
        CASE WHEN 100 * n_capitals > 50 * word_chars THEN 'capitals' END
    ] IF rule IS NOT NULL] AS failed_rules
    FROM counted
),
hosts AS (
    SELECT host, count(*) AS n_documents, count(*) FILTER (failed_rules <> []) AS n_failed
    FROM judged
    WHERE host IS NOT NULL
    GROUP BY host
),
moments AS (
    SELECT
        *,
        round(avg(n_failed / n_documents) OVER (), 12) AS mean,
        round(var_samp(n_failed / n_documents) OVER (), 12) AS spread,
        round(avg(1 / n_documents) OVER (), 12) AS by_chance
    FROM hosts
),
shrunk AS (
    SELECT
        host,
        (spread / nullif(mean * (1 - mean), 0) - by_chance) / nullif(1 - by_chance, 0) AS likeness,
        if(likeness > 0, least(greatest(1 / likeness - 1, 2), 1e6), 1e6) AS strength,
        (n_failed + mean * strength) / (n_documents + strength) AS host_failure_rate
    FROM moments
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    failed_rules = [] AND coalesce(host_failure_rate, 0) <= 0.5 AS kept,
    failed_rules, host, host_failure_rate,
    coalesce(host_failure_rate, 0) > 0.5 AS host_rejected
FROM judged LEFT JOIN shrunk USING (host)
