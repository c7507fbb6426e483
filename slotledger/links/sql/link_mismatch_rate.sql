-- uses: judged_links
SELECT
    clinic, direction, link_state,
    count(*) AS links,
    count(*) / sum(count(*)) OVER (PARTITION BY clinic, direction) AS share
FROM judged_links
GROUP BY clinic, direction, link_state
