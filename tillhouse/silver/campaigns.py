"""The cleaned campaign table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff

from tillhouse.bronze.documents import AUDIT_COLUMNS
from tillhouse.functions.text import LABEL_PUNCTUATION, title_case
from tillhouse.silver.entities import get_latest_records
from tillhouse.sources.feeds import CAMPAIGNS, raw
from tillhouse.sources.landing import DOCUMENT_KEY


def clean_campaigns(bronze: DataFrame) -> DataFrame:
    """Return the latest record per campaign. Financial figures are as reported by the source."""
    campaigns = get_latest_records(bronze, CAMPAIGNS).select(
        *CAMPAIGNS.values("campaign_id"),
        *DOCUMENT_KEY,
        title_case(raw("campaign_name"), "'&-").alias("campaign_name"),
        title_case(raw("campaign_type"), LABEL_PUNCTUATION).alias("campaign_type"),
        title_case(raw("target_audience"), LABEL_PUNCTUATION).alias(
            "target_audience_segmentation"
        ),
        *CAMPAIGNS.values(
            "start_date",
            "end_date",
            "budget",
            "total_cost",
            "total_revenue",
            "roi_calculation",
            "last_modified_date",
        ),
        *AUDIT_COLUMNS,
    )
    return campaigns.withColumn(
        "campaign_duration_days", datediff("end_date", "start_date")
    )
