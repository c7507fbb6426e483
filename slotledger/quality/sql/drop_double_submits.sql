-- uses: resolved_slots, slots_with_original
SELECT
    clinic,
    count(*) AS slots_before,
    count(*) FILTER (is_kept) AS slots_after,
    count(*) FILTER (is_intended_visit) AS intended_before,
    count(*) FILTER (is_intended_visit AND is_kept) AS intended_after,
    count(*) FILTER (is_true_no_show) AS misses_before,
    count(*) FILTER (is_true_no_show AND is_kept) AS misses_after,
    misses_before / nullif(intended_before, 0) AS rate_before,
    misses_after / nullif(intended_after, 0) AS rate_after
FROM (
    SELECT
        *,
        appointment_id NOT IN (
            SELECT appointment_id FROM slots_with_original WHERE appointment_id <> original_id
        ) AS is_kept
    FROM resolved_slots
)
GROUP BY clinic
