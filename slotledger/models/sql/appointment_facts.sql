-- uses: billed_slots, stg_patients, stg_doctors
SELECT
    appointment_id, patient_id, doctor_id, location, appointment_type,
    scheduled_for, booked_at, checked_in_at, checkout_at, cancel_reason,
    rescheduled_to_id, rescheduled_from_id, target_appointment_id,
    appointment_month,
    (isodow(scheduled_for) % 7)::INTEGER AS day_of_week,
    hour(scheduled_for)::INTEGER AS hour_of_day,
    raw_status, canonical_status, final_status, is_true_no_show, is_intended_visit,
    is_confirmed_reschedule_origin, is_reschedule_target, is_chain_validated, is_broken_chain,
    has_office_visit_charge, has_no_show_fee, has_late_cancel_fee, total_billed, billing_line_count,
    birth_year, sex, insurance_plan, home_location, age_band,
    provider_name, specialty, primary_location, is_active AS is_active_provider,
    has_rescheduled_status, has_rescheduled_to_link, chain_role, has_cross_month_posting
FROM billed_slots
LEFT JOIN stg_patients USING (patient_id)
LEFT JOIN stg_doctors USING (doctor_id)
