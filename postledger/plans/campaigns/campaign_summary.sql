WITH engagement AS (
    SELECT marketing_campaign_id, map(list(event), list({count: count, uu: uu})) AS totals
    FROM ({{engagement_totals}})
    GROUP BY ALL
)
SELECT issue_date, target_last_date, target_last_date - issue_date AS days,
       issue_date + 7 AS pediod_date, marketing_campaign_id, marketing_campaign_name,
       coalesce(COLUMNS(['processed', 'delivered', 'deferred', 'dropped', 'bounce']), 0),
       c.delivered - coalesce(c.dropped, 0) AS received,
       totals['open'].count AS open_count, totals['click'].count AS click_count,
       totals['open'].uu AS open_uu, totals['click'].uu AS click_uu
FROM ({{sent_campaigns}}) c LEFT JOIN engagement USING (marketing_campaign_id)
ORDER BY issue_date, marketing_campaign_name
