SELECT * FROM ({{event_copies}}) WHERE publish_time::DATE - timestamp::DATE IN (0, 1)
