SELECT marketing_campaign_id, timezone('Asia/Tokyo', timestamp)::DATE AS date, event,
       count(DISTINCT sg_event_id) AS events, count(DISTINCT email) AS uu,
       max(timestamp) AS last_event_at
FROM ({{timely_copies}})
WHERE sg_event_id IS NOT NULL AND marketing_campaign_id IS NOT NULL AND event IS NOT NULL
GROUP BY ALL
