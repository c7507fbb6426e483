-- Rebuilds every day's schedule in full; the day before all others is the snapshot's own.
-- uses: stg_appointments, staged_updates
WITH versions AS (
    SELECT * FROM staged_updates
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '-infinity' AS received_at, FALSE AS is_deleted FROM stg_appointments
),
days AS (
    SELECT received_at::DATE AS run_date FROM appointment_updates UNION SELECT DATE '-infinity'
),
schedules AS (
    SELECT *
    FROM days
    JOIN versions ON received_at::DATE <= run_date
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY run_date, appointment_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
    )
),
counts AS (
    SELECT
        days.run_date,
        count(slot.appointment_id) AS total_slots,
        count(*) FILTER (slot.canonical_status IN ('attended', 'no_show', 'flagged_dq'))
            AS intended_visits,
        count(*) FILTER (slot.canonical_status = 'no_show' AND slot.rescheduled_to_id IS NULL)
            AS true_no_show_count,
        count(*) FILTER (slot.canonical_status = 'no_show') AS raw_no_show_count,
        count(*) FILTER (
            slot.canonical_status = 'flagged_dq'
            OR slot.canonical_status = 'rescheduled' AND target.appointment_id IS NULL
        ) AS flagged_dq_count
    FROM days
    LEFT JOIN schedules AS slot ON slot.run_date = days.run_date
    LEFT JOIN schedules AS target
        ON target.run_date = slot.run_date
        AND target.appointment_id = slot.rescheduled_to_id
        AND target.rescheduled_from_id = slot.appointment_id
        AND target.patient_id = slot.patient_id
    GROUP BY days.run_date
)
SELECT *, flagged_dq_count - lag(flagged_dq_count) OVER (ORDER BY run_date) AS flagged_change
FROM counts
QUALIFY flagged_change IS NOT NULL
