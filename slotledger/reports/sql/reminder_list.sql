-- uses: resolved_slots
SELECT
    appointment_id, patient_id, clinic, scheduled_for, prior_intended, prior_misses,
    if(100 * prior_misses >= 30 * prior_intended, 'high_risk', 'medium_risk') AS risk,
    (row_number() OVER (
        PARTITION BY clinic
        ORDER BY prior_misses / prior_intended DESC, prior_misses DESC, scheduled_for, appointment_id
    ))::INTEGER AS call_order
FROM resolved_slots
JOIN (
    SELECT
        patient_id,
        count(*) AS prior_intended,
        count(*) FILTER (is_true_no_show) AS prior_misses
    FROM resolved_slots
    WHERE is_intended_visit AND year(scheduled_for) < 2025
    GROUP BY patient_id
) USING (patient_id)
WHERE raw_status = 'scheduled'
    AND year(scheduled_for) >= 2025
    AND 100 * prior_misses >= 15 * prior_intended
QUALIFY call_order <= 10
