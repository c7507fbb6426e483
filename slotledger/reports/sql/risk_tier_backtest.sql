-- uses: resolved_slots, patient_history_at_booking
WITH shared AS (
    SELECT patient_id
    FROM resolved_slots
    WHERE is_true_no_show OR raw_status = 'attended'
    GROUP BY patient_id, appointment_month
    HAVING count(DISTINCT scheduled_for) > 31
)
SELECT
    *,
    misses / visits AS no_show_rate,
    visits / sum(visits) OVER () AS visit_share,
    misses / nullif(sum(misses) OVER (), 0) AS miss_share
FROM (
    SELECT
        if(patient_id IN (FROM shared), 'shared_record', risk_at_booking) AS risk_at_booking,
        count(*) AS visits,
        count(*) FILTER (is_true_no_show) AS misses
    FROM resolved_slots
    JOIN patient_history_at_booking USING (appointment_id)
    WHERE is_true_no_show OR raw_status = 'attended'
    GROUP BY ALL
)
