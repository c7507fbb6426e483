-- uses: resolved_slots, stg_patients
SELECT
    [
        'age_band,sex,insurance_plan', 'age_band,sex', 'age_band,insurance_plan', 'age_band',
        'sex,insurance_plan', 'sex', 'insurance_plan', 'all'
    ][grouping(age_band, sex, insurance_plan) + 1] AS grouped_by,
    age_band, sex, insurance_plan,
    count(DISTINCT patient_id) AS patients,
    count(*) AS intended_visits,
    count(*) FILTER (is_true_no_show) AS misses,
    misses / nullif(intended_visits, 0) AS no_show_rate
FROM resolved_slots
LEFT JOIN stg_patients USING (patient_id)
WHERE is_intended_visit
GROUP BY CUBE (age_band, sex, insurance_plan)
