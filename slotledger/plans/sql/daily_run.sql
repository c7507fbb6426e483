-- uses: daily_run_status, fct_appointments, fct_no_show_by_month, dim_patient_engagement
-- uses: dim_flagged_dq, reconciliation_bridge, dim_confirmed_dq
WITH totals (table_name, row_total, slots, misses) AS (
    SELECT
        'fct_appointments', count(*), count(DISTINCT appointment_id),
        count(*) FILTER (is_true_no_show)
    FROM fct_appointments
    UNION ALL
    SELECT 'fct_no_show_by_month', count(*), sum(total_appointments), sum(true_no_show_count)
    FROM fct_no_show_by_month
    UNION ALL
    SELECT 'dim_patient_engagement', count(*), sum(total_appointments), sum(true_no_show_count)
    FROM dim_patient_engagement
    UNION ALL
    SELECT 'dim_flagged_dq', count(*), count(DISTINCT appointment_id), NULL FROM dim_flagged_dq
    UNION ALL
    SELECT 'reconciliation_bridge', 1, total_slots, true_no_show_count FROM reconciliation_bridge
    UNION ALL
    SELECT 'dim_confirmed_dq', count(*), count(DISTINCT appointment_id), NULL FROM dim_confirmed_dq
)
SELECT
    table_name,
    run_status,
    if(run_status = 'published', row_total, NULL)::BIGINT AS row_count,
    if(run_status = 'published', slots, NULL)::BIGINT AS slot_count,
    if(run_status = 'published', misses, NULL)::BIGINT AS no_show_count
FROM (SELECT *, (SELECT run_status FROM daily_run_status) AS run_status FROM totals)
