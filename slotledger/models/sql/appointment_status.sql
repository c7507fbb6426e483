-- uses: billed_slots
SELECT
    appointment_id, canonical_status, final_status, is_true_no_show, is_intended_visit,
    target_appointment_id, is_chain_validated, is_broken_chain, chain_role,
    has_office_visit_charge, has_no_show_fee, has_late_cancel_fee, has_cross_month_posting,
    total_billed, billing_line_count
FROM billed_slots
