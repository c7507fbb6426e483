-- Works out each day's winners from scratch.
-- uses: resolved_slots, flagged_slots, valid_decisions
WITH decided AS (SELECT * FROM valid_decisions JOIN flagged_slots USING (appointment_id)),
known AS (
    SELECT
        received_date, appointment_id, is_intended_visit,
        last(confirmed_status ORDER BY confirmed_at, confirmed_by NULLS FIRST, confirmed_status)
            AS winner
    FROM (SELECT DISTINCT received_at::DATE AS received_date FROM decided)
    JOIN decided ON received_at::DATE <= received_date
    GROUP BY ALL
),
days AS (
    SELECT
        received_date,
        (SELECT count(*) FROM flagged_slots) - count(*) AS open_slots,
        (SELECT count(*) FROM resolved_slots WHERE is_intended_visit)
            - count(*) FILTER (is_intended_visit)
            + count(*) FILTER (winner IN ('attended', 'no_show')) AS intended_visits,
        (SELECT count(*) FROM resolved_slots WHERE is_true_no_show)
            + count(*) FILTER (winner = 'no_show') AS true_no_show_count
    FROM known
    GROUP BY received_date
)
SELECT *, true_no_show_count / nullif(intended_visits, 0) AS no_show_rate
FROM days
