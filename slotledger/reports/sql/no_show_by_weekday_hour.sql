-- uses: resolved_slots
SELECT
    *,
    misses / intended_visits AS no_show_rate,
    misses / open_days AS misses_per_open_day,
    no_show_rate / nullif(sum(misses) OVER here / sum(intended_visits) OVER here, 0) AS lift
FROM (
    SELECT
        clinic,
        (isodow(scheduled_for) % 7)::INTEGER AS day_of_week,
        hour(scheduled_for)::INTEGER AS hour_of_day,
        count(*) AS intended_visits,
        count(*) FILTER (is_true_no_show) AS misses,
        count(DISTINCT visit_date) AS open_days
    FROM resolved_slots
    WHERE is_intended_visit AND scheduled_for IS NOT NULL
    GROUP BY ALL
)
WINDOW here AS (PARTITION BY clinic)
