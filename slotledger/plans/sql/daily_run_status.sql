-- uses: data_test_suite
SELECT CASE
    WHEN (max(booked_at) + INTERVAL 25 HOUR >= TIMESTAMP '2025-01-01 06:00:00') IS NOT TRUE
        THEN 'stale_source'
    WHEN (SELECT max(failures) FROM data_test_suite) > 0 THEN 'tests_failed'
    ELSE 'published'
END AS run_status
FROM raw_appointments
