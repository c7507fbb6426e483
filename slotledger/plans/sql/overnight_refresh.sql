-- uses: soundly_updated_slots, data_test_suite over soundly_updated_slots as next_tests
-- uses: reconciliation_bridge over soundly_updated_slots as next_bridge
SELECT *
FROM (SELECT if(max(failures) > 0, 'tests_failed', 'published') AS run_status FROM next_tests)
LEFT JOIN next_bridge ON run_status = 'published'
