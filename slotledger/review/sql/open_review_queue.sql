-- uses: flagged_slots, valid_decisions
SELECT
    appointment_id, location, scheduled_for, dq_reason, billing_hint,
    (SELECT count(*) FROM review_decisions WHERE appointment_id = slot.appointment_id)
        AS unusable_entries,
    (DATE '2025-01-01' - visit_date)::INTEGER AS age_days,
    row_number() OVER (PARTITION BY location ORDER BY scheduled_for NULLS LAST, appointment_id)
        AS queue_position
FROM flagged_slots AS slot
ANTI JOIN valid_decisions USING (appointment_id)
