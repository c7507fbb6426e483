-- uses: flagged_slots, valid_decisions, winning_decisions
SELECT
    confirmed_by,
    billing_hint,
    count(*) AS slots,
    count(*) FILTER (
        billing_hint = 'likely_' || regexp_replace(confirmed_status, 'cancelled_.*', 'late_cancel')
    ) AS agreeing,
    if(billing_hint = 'no_billing_signal', NULL, agreeing / slots) AS agreement,
    count(*) FILTER (statuses > 1) AS overruled
FROM flagged_slots
JOIN winning_decisions USING (appointment_id)
JOIN (
    SELECT appointment_id, count(DISTINCT confirmed_status) AS statuses
    FROM valid_decisions
    GROUP BY ALL
) USING (appointment_id)
GROUP BY confirmed_by, billing_hint
