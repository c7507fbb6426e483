SELECT
    *,
    (sum(billed) OVER so_far)::DECIMAL(22, 2) AS cumulative_billed,
    sum(lines) OVER so_far / sum(lines) OVER (PARTITION BY service_month) AS cumulative_line_share
FROM (
    SELECT
        date_trunc('month', service_at)::DATE AS service_month,
        date_diff('month', service_at, posted_at)::INTEGER AS months_late,
        count(*) AS lines,
        ifnull(sum(billed_amount), 0)::DECIMAL(22, 2) AS billed
    FROM raw_billing
    WHERE months_late IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY service_month ORDER BY months_late)
