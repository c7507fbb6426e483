-- Every slot with its final status; most other definitions start from here.
-- uses: stg_appointments, reschedule_chains
SELECT
    slot.*,
    if(canonical_status = 'rescheduled' AND NOT is_chain_validated, 'flagged_dq', canonical_status)
        AS final_status,
    canonical_status = 'no_show' AND NOT has_rescheduled_to_link AS is_true_no_show,
    canonical_status IN ('attended', 'no_show', 'flagged_dq') AS is_intended_visit,
    target_appointment_id, is_chain_validated, is_broken_chain, chain_role,
    lower(trim(location, ' ')) AS clinic,
    scheduled_for::DATE AS visit_date,
    date_trunc('month', scheduled_for)::TIMESTAMP AS appointment_month
FROM stg_appointments AS slot
LEFT JOIN reschedule_chains USING (appointment_id)
