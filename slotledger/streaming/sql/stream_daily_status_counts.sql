-- uses: resolved_slots
SELECT
    clinic, visit_date,
    count(*) AS slots,
    count(*) FILTER (is_intended_visit) AS intended_visits,
    count(*) FILTER (is_true_no_show) AS misses,
    count(*) FILTER (final_status = 'no_show') AS keyed_no_shows,
    misses / nullif(intended_visits, 0) AS no_show_rate
FROM resolved_slots
GROUP BY clinic, visit_date
