"""Live table of the latest contact details for each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.text import upper_case
from tillhouse.silver.entities import person_name_columns
from tillhouse.sources.feeds import CUSTOMERS, raw
from tillhouse.sources.records import read_records
from tillhouse.storage.keyed import KeyedTable
from tillhouse.streaming.batches import arrival, start_foreach_batch

_CONTACT_FIELDS = [
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "loyalty_tier",
    "marketing_opt_in",
    "last_modified_date",
]


class CurrentCustomers:
    """Maintains ``contacts``: a cleaned copy of each customer's most recently modified record.

    Each micro-batch appends only the customers it updated. Replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._folder = base_path
        self.contacts = KeyedTable(spark, f"{base_path}/contacts", ["customer_id"])

    def start(
        self, customers_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        ordering_key = struct(CUSTOMERS.value("last_modified_date"), arrival())
        contacts_df = (
            read_records(customers_df, CUSTOMERS, _CONTACT_FIELDS)
            .withColumn("customer_id", CUSTOMERS.value("customer_id"))
            .dropna(subset=["customer_id"])
            .groupBy("customer_id")
            .agg(max_by(struct("record", "source_file"), ordering_key).alias("newest"))
            .select("customer_id", "newest.*")
            .select(
                "customer_id",
                *person_name_columns(),
                *CUSTOMERS.values("email", "phone"),
                upper_case(raw("loyalty_tier")).alias("loyalty_tier"),
                *CUSTOMERS.values("marketing_opt_in", "last_modified_date"),
                "source_file",
            )
            .drop("first_name", "last_name")
        )
        return start_foreach_batch(
            contacts_df, self._apply_batch, self._folder, interval
        )

    def _apply_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        self.contacts.put(batch_df)
