WITH dated AS (
    SELECT issue_date, marketing_campaign_id, marketing_campaign_name,
           map(list(event), list(count)) AS n
    FROM ({{campaign_event_counts}})
    WHERE event IN ('processed', 'delivered', 'deferred', 'dropped', 'bounce', 'spamreport',
                    'unsubscribe', 'group_unsubscribe', 'group_resubscribe')
    GROUP BY ALL
)
SELECT * EXCLUDE (n), n['processed'] AS processed, n['delivered'] AS delivered,
       n['deferred'] AS deferred, n['dropped'] AS dropped, n['bounce'] AS bounce,
       n['spamreport'] AS spamreport, n['unsubscribe'] AS unsubscribe,
       n['group_unsubscribe'] AS group_unsubscribe, n['group_resubscribe'] AS group_resubscribe
FROM dated
