-- uses: resolved_slots
WITH days AS (
    SELECT
        clinic, visit_date,
        count(*) FILTER (is_intended_visit) AS intended_visits,
        count(*) FILTER (is_true_no_show) AS misses
    FROM resolved_slots
    WHERE visit_date IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT
        this.*,
        this.visit_date - other.visit_date AS age,
        other.intended_visits AS visits_then,
        other.misses AS misses_then
    FROM days AS this
    JOIN days AS other ON other.clinic IS NOT DISTINCT FROM this.clinic
    WHERE age BETWEEN 0 AND 27 OR age BETWEEN 364 AND 391
)
SELECT
    clinic, visit_date, intended_visits, misses,
    (sum(visits_then) FILTER (age < 28))::BIGINT AS intended_28d,
    (sum(misses_then) FILTER (age < 28))::BIGINT AS misses_28d,
    misses_28d / nullif(intended_28d, 0) AS rate_28d,
    sum(misses_then) FILTER (age > 28) / nullif(sum(visits_then) FILTER (age > 28), 0)
        AS rate_28d_year_before
FROM pairs
GROUP BY clinic, visit_date, intended_visits, misses
