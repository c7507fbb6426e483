-- uses: resolved_slots
WITH steps (step, label, numerator, denominator) AS (
    SELECT 1, 'ops_dashboard', count(*) FILTER (final_status = 'no_show'), count(*)
    FROM resolved_slots
    UNION ALL
    SELECT 2, 'less_misflagged_reschedules', count(*) FILTER (is_true_no_show), count(*)
    FROM resolved_slots
    UNION ALL
    SELECT 3, 'less_cancellations', count(*) FILTER (is_true_no_show), count(*)
    FROM resolved_slots WHERE NOT starts_with(final_status, 'cancelled')
    UNION ALL
    SELECT 4, 'true_rate', count(*) FILTER (is_true_no_show), count(*)
    FROM resolved_slots WHERE is_intended_visit
    UNION ALL
    SELECT 5, 'less_misflagged_cancels', count(*) FILTER (is_true_no_show), count(*)
    FROM resolved_slots WHERE is_intended_visit AND (cancel_reason IS NULL OR NOT is_true_no_show)
)
SELECT *, rate_pct - lag(rate_pct) OVER (ORDER BY step) AS change_pts
FROM (SELECT *, 100 * numerator / nullif(denominator, 0) AS rate_pct FROM steps)
