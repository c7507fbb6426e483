WITH cells AS (
    SELECT 'raw_patients' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_patients)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_doctors', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_doctors)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_appointments', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_appointments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_billing', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_billing)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('raw_patients', 'raw_doctors', 'raw_appointments', 'raw_billing')
)
SELECT
    table_name, column_name,
    count(cells.table_name) AS row_count,
    row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    if(is_text, count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
    if(is_text, count(DISTINCT lower(trim(cell, ' '))), NULL) AS cleaned_distinct_count
FROM declared
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
