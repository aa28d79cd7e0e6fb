SELECT
    md5({{key_part campaign_id}}) AS campaign_key, campaign_id, campaign_name, campaign_type,
    target_audience_segmentation AS target_audience_segment, budget,
    campaign_duration_days AS duration, roi_calculation AS roi, start_date, end_date
FROM silver_campaigns
