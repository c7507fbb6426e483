-- uses: merge_slot_updates, fct_no_show_by_month
-- uses: fct_no_show_by_month over merge_slot_updates as rebuilt
WITH compared AS (
    SELECT
        appointment_month, location, specialty, appointment_type,
        sum(total_appointments * is_old)::BIGINT AS old_slots,
        sum(total_appointments * is_new)::BIGINT AS new_slots,
        sum(intended_visits * is_old)::BIGINT AS old_intended,
        sum(intended_visits * is_new)::BIGINT AS new_intended,
        sum(true_no_show_count * is_old)::BIGINT AS old_misses,
        sum(true_no_show_count * is_new)::BIGINT AS new_misses
    FROM (
        SELECT *, 1 AS is_old, 0 AS is_new FROM fct_no_show_by_month
        UNION ALL
        SELECT *, 0, 1 FROM rebuilt
    )
    GROUP BY ALL
)
SELECT
    appointment_month, location, specialty, appointment_type,
    CASE WHEN old_slots = 0 THEN 'added' WHEN new_slots = 0 THEN 'removed' ELSE 'changed' END
        AS change,
    old_slots, new_slots, old_intended, new_intended, old_misses, new_misses
FROM compared
WHERE old_slots <> new_slots OR old_intended <> new_intended OR old_misses <> new_misses
