WITH rules (policy, source_table, warn_after, error_after) AS (
    VALUES
        ('declared', 'raw_appointments', 36, 48),
        ('declared', 'raw_billing', 48, 72),
        ('daily', 'raw_appointments', NULL, 25),
        ('daily', 'raw_billing', 72, NULL),
        ('daily', 'raw_patients', 168, NULL),
        ('daily', 'raw_doctors', 168, NULL)
),
newest (source_table, max_loaded_at) AS (
    SELECT 'raw_appointments', max(booked_at) FROM raw_appointments
    UNION ALL SELECT 'raw_billing', max(posted_at) FROM raw_billing
    UNION ALL SELECT 'raw_patients', max(registered_at) FROM raw_patients
    UNION ALL SELECT 'raw_doctors', max(hired_at) FROM raw_doctors
),
mornings AS (
    SELECT
        *,
        unnest(generate_series(
            TIMESTAMP '2025-01-01 06:00:00', TIMESTAMP '2025-01-08 06:00:00', INTERVAL 1 DAY
        )) AS as_of
    FROM rules
    JOIN newest USING (source_table)
)
SELECT
    policy, source_table, as_of, max_loaded_at,
    (epoch_us(as_of) - epoch_us(max_loaded_at)) / 3600e6 AS age_hours,
    CASE
        WHEN ifnull(age_hours, 'infinity') > error_after THEN 'error'
        WHEN ifnull(age_hours, 'infinity') > warn_after THEN 'warn'
        ELSE 'pass'
    END AS status
FROM mornings
