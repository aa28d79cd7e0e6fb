"""Reports on the marketing performance fact table."""

from __future__ import annotations

from tillhouse.reports.fragments import dimension_join, money, percentage

_CAMPAIGN_JOIN = dimension_join("campaign", "campaign_type")
_SALES = money("total_sales_influenced")
_COST = money("total_campaign_cost")

# Date range within the calendar, new customers, repeat rate and influenced sales per campaign. New
# customers are summed across days, so a customer who orders on two days is counted twice.
CUSTOMER_ENGAGEMENT = f"""
SELECT
    campaign_key, campaign_id, campaign_type, campaign_start_date_key, campaign_end_date_key,
    new_customers_acquired, repeat_purchase_rate,
    double(sales) / days AS average_daily_sales_influenced, sales AS total_sales_influenced
FROM (
    SELECT
        campaign_key,
        min(date_key) AS campaign_start_date_key,
        max(date_key) AS campaign_end_date_key,
        sum(new_customers_acquired) AS new_customers_acquired,
        avg(repeat_purchase_rate) AS repeat_purchase_rate,
        {_SALES} AS sales,
        count(*) AS days
    FROM {{fact_marketing_performance}}
    GROUP BY campaign_key
)
{_CAMPAIGN_JOIN}
"""

# Influenced sales, cost and ROI per campaign and day, with the campaign type.
SALES_IMPACT = f"""
SELECT
    campaign_key, campaign.campaign_id, campaign_type, date_key, full_date,
    total_sales_influenced, total_campaign_cost, roi
FROM {{fact_marketing_performance}}
{_CAMPAIGN_JOIN}
"""

# Sales, cost and ROI by campaign type. Each budget is counted once per campaign day.
ROI_BY_CAMPAIGN_TYPE = f"""
SELECT
    campaign_type,
    count(DISTINCT campaign_key) AS campaign_count,
    {_SALES} AS total_sales_influenced,
    {_COST} AS total_campaign_cost,
    avg(roi) AS average_roi,
    {percentage(f"{_SALES} - {_COST}", _COST)} AS calculated_roi
FROM {{fact_marketing_performance}}
{_CAMPAIGN_JOIN}
GROUP BY campaign_type
"""
