SELECT *, least(issue_date + 7, DATE '2024-05-28') AS target_last_date
FROM ({{campaign_grid}})
WHERE processed > 0
