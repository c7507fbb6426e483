-- uses: stg_billing
SELECT
    appointment_id,
    bool_or(is_office_visit) AS has_office_visit_charge,
    bool_or(is_no_show_fee) AS has_no_show_fee,
    bool_or(is_late_cancel_fee) AS has_late_cancel_fee,
    sum(billed_amount)::DECIMAL(22, 2) AS total_billed,
    sum(insurance_covered)::DECIMAL(22, 2) AS total_insurance_covered,
    sum(patient_responsibility)::DECIMAL(22, 2) AS total_patient_responsibility,
    bool_or(is_cross_month_posting) AS has_cross_month_posting,
    count(*) AS billing_line_count
FROM stg_billing
GROUP BY ALL
