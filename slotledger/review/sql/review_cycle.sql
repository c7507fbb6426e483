-- uses: resolved_slots, flagged_slots, valid_decisions, trail_deliveries
WITH runs (run, cutoff) AS (
    VALUES (1, TIMESTAMP '2024-01-01'), (2, TIMESTAMP '2024-07-01'), (3, TIMESTAMP 'infinity')
)
SELECT
    run,
    (audit_rows - lag(audit_rows, 1, 0) OVER (ORDER BY run)) AS appended_rows,
    audit_rows, resolved_slots, open_queue_rows, intended_visits, true_no_show_count,
    (20000 * true_no_show_count + intended_visits) // nullif(2 * intended_visits, 0) / 100
        AS true_no_show_rate_pct
FROM runs,
LATERAL (SELECT count(*) AS audit_rows FROM trail_deliveries WHERE first_received_at < cutoff),
LATERAL (
    SELECT
        count(decided) AS resolved_slots,
        count(*) FILTER (final_status = 'flagged_dq' AND decided IS NULL) AS open_queue_rows,
        count(*) FILTER (coalesce(decided IN ('attended', 'no_show'), is_intended_visit))
            AS intended_visits,
        count(*) FILTER (coalesce(decided = 'no_show', is_true_no_show)) AS true_no_show_count
    FROM resolved_slots
    LEFT JOIN (
        SELECT
            appointment_id,
            last(confirmed_status ORDER BY confirmed_at, confirmed_by NULLS FIRST, confirmed_status)
                AS decided
        FROM valid_decisions
        SEMI JOIN flagged_slots USING (appointment_id)
        WHERE received_at < cutoff
        GROUP BY appointment_id
    ) USING (appointment_id)
)
