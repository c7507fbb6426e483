-- uses: billed_slots
SELECT
    *,
    CASE
        WHEN chain_role = 'status_only_mismatch' THEN 'status_rescheduled_no_link'
        WHEN is_broken_chain THEN 'broken_chain'
        WHEN chain_role IS NULL AND raw_status IS NOT NULL AND has_rescheduled_to_link
            THEN 'link_present_no_rescheduled_status'
        ELSE 'other'
    END AS dq_reason
FROM billed_slots
WHERE final_status = 'flagged_dq'
