-- uses: resolved_slots, winning_decisions
SELECT
    slot.appointment_id,
    slot.final_status AS status_before,
    coalesce(confirmed_status, slot.final_status) AS final_status,
    coalesce(confirmed_status = 'no_show', slot.is_true_no_show) AS is_true_no_show,
    coalesce(confirmed_status IN ('attended', 'no_show'), slot.is_intended_visit)
        AS is_intended_visit,
    confirmed_by,
    confirmed_at
FROM resolved_slots AS slot
LEFT JOIN winning_decisions AS winner
    ON winner.appointment_id = slot.appointment_id AND slot.final_status = 'flagged_dq'
