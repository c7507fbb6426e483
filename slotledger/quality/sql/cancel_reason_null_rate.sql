-- uses: resolved_slots
SELECT
    *,
    null_reason / cancelled AS null_rate,
    sum(null_reason) OVER same_month / sum(cancelled) OVER same_month AS all_clinics_null_rate
FROM (
    SELECT
        clinic, appointment_month,
        count(*) AS cancelled,
        count(*) FILTER (final_status = 'cancelled_unknown') AS null_reason,
        count(*) FILTER (final_status = 'flagged_dq') AS unmapped_reason
    FROM resolved_slots
    WHERE raw_status = 'cancelled'
    GROUP BY ALL
)
WINDOW same_month AS (PARTITION BY appointment_month)
