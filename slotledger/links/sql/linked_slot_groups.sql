-- uses: slots_with_original
WITH RECURSIVE ties AS (
    SELECT *
    FROM (
        SELECT appointment_id AS a, unnest([rescheduled_to_id, rescheduled_from_id]) AS b
        FROM raw_appointments
        UNION
        SELECT appointment_id, original_id FROM slots_with_original
    )
    WHERE a <> b AND b IN (SELECT appointment_id FROM raw_appointments)
),
edges AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reached (start_id, a) AS (
    SELECT a, a FROM edges GROUP BY a HAVING a < min(b)
    UNION
    SELECT start_id, b FROM reached JOIN edges USING (a) WHERE b > start_id
)
SELECT
    appointment_id,
    group_id,
    count(*) OVER same_group AS group_size,
    count(DISTINCT patient_id) OVER same_group AS group_patients
FROM (SELECT a AS appointment_id, min(start_id) AS group_id FROM reached GROUP BY a)
JOIN raw_appointments USING (appointment_id)
WINDOW same_group AS (PARTITION BY group_id)
