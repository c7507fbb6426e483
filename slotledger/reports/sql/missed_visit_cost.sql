-- uses: resolved_slots, stg_billing
WITH prices AS (
    SELECT appointment_type, sum(billed_amount)::DOUBLE / count(DISTINCT appointment_id) AS price
    FROM resolved_slots
    JOIN stg_billing USING (appointment_id)
    WHERE final_status = 'attended' AND is_office_visit AND billed_amount IS NOT NULL
    GROUP BY appointment_type
),
fees AS (
    SELECT appointment_id, sum(billed_amount) AS fee
    FROM stg_billing
    WHERE is_no_show_fee
    GROUP BY appointment_id
)
SELECT
    clinic, appointment_month,
    count(*) AS misses,
    count(*) - count(price) AS unpriced_misses,
    ifnull(fsum(price), 0) AS lost_revenue,
    ifnull(sum(fee), 0)::DECIMAL(22, 2) AS fees_billed
FROM resolved_slots AS slot
LEFT JOIN prices ON prices.appointment_type IS NOT DISTINCT FROM slot.appointment_type
LEFT JOIN fees USING (appointment_id)
WHERE is_true_no_show
GROUP BY clinic, appointment_month
