-- uses: judged_export_lines
SELECT
    file_name,
    count(*) AS lines,
    count(*) FILTER (verdict = 'skipped') AS skipped,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict = 'bad_field_count') AS bad_field_count,
    count(*) FILTER (verdict = 'bad_id') AS bad_id,
    count(*) FILTER (verdict = 'bad_timestamp') AS bad_timestamp
FROM judged_export_lines
GROUP BY file_name
