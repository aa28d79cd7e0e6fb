SELECT *, {{id raw_id}} AS entity_id FROM delivered_records WHERE is_current
