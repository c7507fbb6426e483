-- Every resolved slot with its billing signals and the hint that they give.
-- uses: resolved_slots, billing_signals
SELECT
    slot.*,
    signals.has_office_visit_charge IS TRUE AS has_office_visit_charge,
    signals.has_no_show_fee IS TRUE AS has_no_show_fee,
    signals.has_late_cancel_fee IS TRUE AS has_late_cancel_fee,
    signals.has_cross_month_posting IS TRUE AS has_cross_month_posting,
    ifnull(signals.total_billed, 0) AS total_billed,
    ifnull(signals.billing_line_count, 0) AS billing_line_count,
    coalesce(
        if(signals.has_office_visit_charge, 'likely_attended', NULL),
        if(signals.has_no_show_fee, 'likely_no_show', NULL),
        if(signals.has_late_cancel_fee, 'likely_late_cancel', NULL),
        'no_billing_signal'
    ) AS billing_hint
FROM resolved_slots AS slot
LEFT JOIN billing_signals AS signals USING (appointment_id)
