SELECT * EXCLUDE (ip, asm_group_id, element) FROM ({{event_copies}})
