SELECT
    entity_id AS campaign_id, source_file, row_num,
    {{title['&-] rec ->> 'campaign_name'}} AS campaign_name,
    {{title['&/-] rec ->> 'campaign_type'}} AS campaign_type,
    {{title['&/-] rec ->> 'target_audience'}} AS target_audience_segmentation,
    {{date rec ->> 'start_date'}} AS start_date,
    {{date rec ->> 'end_date'}} AS end_date,
    {{money rec ->> 'budget'}} AS budget,
    {{money rec ->> 'total_cost'}} AS total_cost,
    {{money rec ->> 'total_revenue'}} AS total_revenue,
    {{ratio rec ->> 'roi_calculation'}} AS roi_calculation,
    {{time rec ->> 'last_modified_date'}} AS last_modified_date,
    (end_date - start_date)::INTEGER AS campaign_duration_days
FROM newest_records
WHERE feed = 'campaigns'
