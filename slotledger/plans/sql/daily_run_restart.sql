-- uses: daily_run_status, fct_appointments, dim_confirmed_dq
SELECT
    appointment_month,
    final_status,
    count(*) AS slots,
    count(*) FILTER (is_true_no_show) AS true_no_shows,
    sum(total_billed)::DECIMAL(22, 2) AS total_billed,
    count(*) FILTER (final_status = 'flagged_dq') AS queue_rows,
    ifnull(sum(entries), 0)::BIGINT AS audit_rows
FROM fct_appointments
LEFT JOIN (SELECT appointment_id, count(*) AS entries FROM dim_confirmed_dq GROUP BY ALL)
    USING (appointment_id)
WHERE (SELECT run_status FROM daily_run_status) = 'published'
GROUP BY appointment_month, final_status
