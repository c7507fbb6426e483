-- uses: resolved_slots
WITH tiers AS (
    SELECT
        patient_id,
        date_trunc('quarter', scheduled_for)::DATE AS quarter_start,
        count(*) FILTER (is_intended_visit) AS visits,
        count(*) FILTER (is_true_no_show) AS misses,
        CASE
            WHEN misses = 0 THEN 'no_history'
            WHEN 100 * misses < 15 * visits THEN 'low_risk'
            WHEN 100 * misses < 30 * visits THEN 'medium_risk'
            ELSE 'high_risk'
        END AS tier
    FROM resolved_slots
    WHERE patient_id IS NOT NULL AND scheduled_for IS NOT NULL
    GROUP BY patient_id, quarter_start
)
SELECT *, patients / sum(patients) OVER (PARTITION BY quarter_start, from_tier) AS share
FROM (
    SELECT
        this.quarter_start,
        this.tier AS from_tier,
        ifnull(later.tier, 'absent') AS to_tier,
        count(*) AS patients
    FROM tiers AS this
    LEFT JOIN tiers AS later
        ON later.patient_id = this.patient_id
        AND later.quarter_start = this.quarter_start + INTERVAL 3 MONTH
    GROUP BY ALL
)
