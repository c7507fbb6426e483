-- uses: resolved_slots, judged_links
WITH cases (monitor, percent_allowed, clinic, appointment_month, fails) AS (
    SELECT 'cancel_reason_null', 20, clinic, appointment_month, cancel_reason IS NULL
    FROM resolved_slots
    WHERE raw_status = 'cancelled'
    UNION ALL
    SELECT 'link_mismatch', 10, clinic, appointment_month, link_state <> 'sound' FROM judged_links
)
SELECT
    monitor, clinic, appointment_month,
    count(*) AS checked,
    count(*) FILTER (fails) AS failures,
    failures / checked AS failure_rate,
    percent_allowed / 100 AS rate_limit,
    CASE
        WHEN checked < 10 THEN 'too_few'
        WHEN 100 * failures > percent_allowed * checked THEN 'warn'
        ELSE 'pass'
    END AS status,
    (status = 'warn')::BIGINT AS stored_alerts
FROM cases
GROUP BY monitor, percent_allowed, clinic, appointment_month
