-- uses: reschedule_chains
SELECT
    chain.appointment_id,
    target_appointment_id,
    CASE
        WHEN target.appointment_id IS NULL THEN 'waiting'
        WHEN is_broken_chain THEN 'broken'
        WHEN is_chain_validated THEN 'validated'
        ELSE 'unreciprocated'
    END AS chain_state,
    target.scheduled_for AS target_scheduled_for
FROM reschedule_chains AS chain
LEFT JOIN raw_appointments AS target ON target.appointment_id = target_appointment_id
WHERE chain_role = 'reschedule_origin'
