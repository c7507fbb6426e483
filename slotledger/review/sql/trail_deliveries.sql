-- Each entry of the audit trail, with the first and the last time that it was delivered.
-- uses: flagged_slots
SELECT
    appointment_id, confirmed_status, confirmed_by, confirmed_at,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM review_decisions
SEMI JOIN flagged_slots USING (appointment_id)
WHERE is_reviewed
GROUP BY ALL
