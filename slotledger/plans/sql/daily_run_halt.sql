-- uses: merge_slot_updates, reconciliation_bridge
-- uses: data_test_suite over merge_slot_updates as next_tests
-- uses: reconciliation_bridge over merge_slot_updates as next_bridge
SELECT
    model, column_name, test, rows_checked, failures, halted,
    total_slots AS published_slots,
    true_no_show_count AS published_true_no_shows
FROM (SELECT *, max(failures) OVER () > 0 AS halted FROM next_tests)
JOIN (
    SELECT TRUE AS halted, * FROM reconciliation_bridge
    UNION ALL
    SELECT FALSE, * FROM next_bridge
) USING (halted)
