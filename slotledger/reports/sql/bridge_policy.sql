-- uses: resolved_slots
SELECT
    count(*) AS total_slots,
    count(*) FILTER (status = 'attended') AS attended_count,
    count(*) FILTER (status = 'no_show') AS no_show_count,
    count(*) FILTER (status = 'flagged_dq') AS flagged_dq_count,
    count(*) FILTER (status <> final_status) AS link_only_count,
    attended_count + no_show_count AS rated_visits,
    (20000 * no_show_count + rated_visits) // nullif(2 * rated_visits, 0) / 100
        AS true_no_show_rate_pct,
    (20000 * (no_show_count + flagged_dq_count) + rated_visits + flagged_dq_count)
        // nullif(2 * (rated_visits + flagged_dq_count), 0) / 100 AS worst_case_rate_pct
FROM (
    SELECT
        final_status,
        if(final_status = 'no_show' AND has_rescheduled_to_link, 'flagged_dq', final_status)
            AS status
    FROM resolved_slots
)
