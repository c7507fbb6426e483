-- Every line with its fields and its verdict, before lines of the same slot are compared.
WITH split AS (
    SELECT *, [nullif(field, '') FOR field IN string_split(line_text, '|')] AS fields
    FROM appointment_export
)
SELECT
    line_id, file_name, fields,
    CASE
        WHEN line_text = '' OR starts_with(line_text, 'appointment_id|') THEN 'skipped'
        WHEN len(fields) <> 13 THEN 'bad_field_count'
        WHEN fields[1] IS NULL OR list_bool_or([
            NOT regexp_full_match(field, '[0-9]{1,18}')
            FOR field IN list_select(fields, [1, 2, 3, 12, 13])
        ]) THEN 'bad_id'
        WHEN list_bool_or([
            field < '0001' OR length(field) <> 19
            OR strftime(try_cast(field AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM field
            FOR field IN fields[6:9]
        ]) THEN 'bad_timestamp'
        ELSE 'accepted'
    END AS verdict
FROM split
