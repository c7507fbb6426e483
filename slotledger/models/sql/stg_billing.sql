SELECT
    *,
    line_type IS NOT DISTINCT FROM 'office_visit' AS is_office_visit,
    line_type IS NOT DISTINCT FROM 'no_show_fee' AS is_no_show_fee,
    line_type IS NOT DISTINCT FROM 'late_cancel_fee' AS is_late_cancel_fee,
    (last_day(posted_at) <> last_day(service_at)) IS TRUE AS is_cross_month_posting
FROM (SELECT * REPLACE (lower(line_type) AS line_type) FROM raw_billing)
