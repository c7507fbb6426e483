-- uses: resolved_slots
SELECT
    raw_status, reason,
    count(*) AS slots,
    count(DISTINCT clinic) AS locations,
    min(scheduled_for) AS first_seen,
    max(scheduled_for) AS last_seen
FROM (
    SELECT *, if(raw_status = 'cancelled', lower(trim(cancel_reason, ' ')), NULL) AS reason
    FROM resolved_slots
)
WHERE raw_status IS NULL
    OR raw_status NOT IN ('attended', 'no_show', 'missed', 'no-show', 'cancelled', 'rescheduled')
    OR reason NOT IN ('patient_request', 'clinic_cancelled', 'provider_unavailable', 'weather')
GROUP BY ALL
