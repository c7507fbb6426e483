WITH lines AS (SELECT *, count(*) AS copies FROM raw_billing GROUP BY ALL),
judged AS (
    SELECT
        lines.*,
        copies > 1 AS is_repeated,
        count(*) OVER (PARTITION BY billing_id) > 1 AS id_conflict,
        slot.appointment_id IS NULL AS no_slot,
        (slot.patient_id <> lines.patient_id) IS TRUE AS wrong_patient,
        (insurance_covered + patient_responsibility = billed_amount) IS NOT TRUE AS bad_amounts,
        (posted_at < service_at) IS NOT FALSE AS bad_dates
    FROM lines
    LEFT JOIN raw_appointments AS slot USING (appointment_id)
)
SELECT *
FROM judged
WHERE is_repeated OR id_conflict OR no_slot OR wrong_patient OR bad_amounts OR bad_dates
