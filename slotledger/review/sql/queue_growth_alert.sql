-- uses: flagged_slots, valid_decisions
WITH dated AS (SELECT * FROM flagged_slots WHERE visit_date IS NOT NULL),
movements AS (
    SELECT visit_date AS queue_date, TRUE AS is_entry FROM dated
    UNION ALL
    SELECT greatest(visit_date, min(received_at)::DATE), FALSE
    FROM dated
    JOIN valid_decisions USING (appointment_id)
    GROUP BY appointment_id, visit_date
),
days AS (
    SELECT
        queue_date,
        count(*) FILTER (is_entry) AS entered,
        count(*) FILTER (NOT is_entry) AS resolved,
        entered - resolved AS growth
    FROM movements
    GROUP BY queue_date
)
SELECT *, (sum(growth) OVER (ORDER BY queue_date))::BIGINT AS queue_size, growth > 50 AS alert
FROM days
