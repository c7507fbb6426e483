-- uses: valid_decisions
SELECT DISTINCT ON (appointment_id) appointment_id, confirmed_status, confirmed_by, confirmed_at
FROM valid_decisions
ORDER BY appointment_id, confirmed_at DESC, confirmed_by DESC NULLS LAST, confirmed_status DESC
