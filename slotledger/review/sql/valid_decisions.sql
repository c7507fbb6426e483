SELECT *
FROM review_decisions
WHERE is_reviewed
    AND confirmed_at IS NOT NULL
    AND confirmed_status IN (
        'attended', 'no_show', 'rescheduled',
        'cancelled_patient', 'cancelled_clinic', 'cancelled_unknown'
    )
