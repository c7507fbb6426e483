SELECT
    appointment_id,
    count(*) AS line_count,
    ifnull(sum(billed_amount), 0)::DECIMAL(22, 2) AS total_billed,
    max(posted_at) AS last_posted_at,
    ifnull(
        ['likely_attended', 'likely_no_show', 'likely_late_cancel'][
            min(list_position(['office_visit', 'no_show_fee', 'late_cancel_fee'], lower(line_type)))
        ],
        'no_billing_signal'
    ) AS billing_hint
FROM (SELECT DISTINCT * FROM raw_billing WHERE appointment_id IS NOT NULL)
GROUP BY appointment_id
