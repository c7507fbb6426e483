-- What correct marts give: every count follows from the slots, and all months tie out.
-- uses: resolved_slots
SELECT
    appointment_month,
    count(*) AS raw_slots,
    count(*) FILTER (final_status = 'attended') AS attended,
    count(*) FILTER (final_status = 'no_show') AS no_show,
    count(*) FILTER (final_status = 'rescheduled') AS rescheduled,
    count(*) FILTER (final_status = 'cancelled_patient') AS cancelled_patient,
    count(*) FILTER (final_status = 'cancelled_clinic') AS cancelled_clinic,
    count(*) FILTER (final_status = 'cancelled_unknown') AS cancelled_unknown,
    count(*) FILTER (final_status = 'flagged_dq') AS flagged_dq,
    raw_slots AS monthly_mart_slots,
    flagged_dq AS queue_rows,
    TRUE AS ties_out
FROM resolved_slots
GROUP BY appointment_month
