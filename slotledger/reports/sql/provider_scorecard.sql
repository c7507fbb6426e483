-- uses: resolved_slots, stg_doctors
WITH visits AS (
    SELECT
        *,
        avg(is_true_no_show::INTEGER) OVER (PARTITION BY clinic, trim(appointment_type, ' '))
            AS stratum_rate
    FROM resolved_slots
    WHERE is_intended_visit
),
providers AS (
    SELECT
        doctor_id, specialty,
        count(appointment_id) AS intended_visits,
        count(*) FILTER (is_true_no_show) AS misses,
        misses / nullif(intended_visits, 0) AS no_show_rate,
        ifnull(fsum(stratum_rate), 0) AS expected_misses,
        misses / nullif(expected_misses, 0) AS miss_ratio
    FROM stg_doctors
    LEFT JOIN visits USING (doctor_id)
    GROUP BY doctor_id, specialty
)
SELECT
    *,
    if(
        intended_visits >= 30,
        rank() OVER (PARTITION BY specialty, intended_visits >= 30 ORDER BY no_show_rate DESC),
        NULL
    )::INTEGER AS specialty_rank
FROM providers
