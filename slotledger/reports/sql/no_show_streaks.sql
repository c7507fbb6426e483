-- uses: resolved_slots
WITH outcomes AS (
    SELECT
        *,
        count(*) FILTER (NOT is_true_no_show) OVER (
            PARTITION BY patient_id ORDER BY scheduled_for DESC, appointment_id DESC
        ) AS visits_to_come
    FROM resolved_slots
    WHERE patient_id IS NOT NULL
        AND scheduled_for IS NOT NULL
        AND (is_true_no_show OR final_status = 'attended')
)
SELECT
    first(appointment_id ORDER BY scheduled_for, appointment_id) AS first_appointment_id,
    patient_id,
    count(*) FILTER (is_true_no_show) AS misses,
    min(scheduled_for) AS started_at,
    max(scheduled_for) FILTER (is_true_no_show) AS ended_at,
    max(scheduled_for) FILTER (NOT is_true_no_show) AS returned_at
FROM outcomes
GROUP BY patient_id, visits_to_come
HAVING misses >= 2
