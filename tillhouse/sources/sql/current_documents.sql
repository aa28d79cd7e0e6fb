SELECT * FROM parsed_deliveries WHERE is_current
