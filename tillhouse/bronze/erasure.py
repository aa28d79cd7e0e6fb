"""Remove the PII fields of specified customers from raw JSON, preserving all other data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    map_filter,
    to_variant_object,
    transform,
    transform_values,
    try_variant_get,
    when,
)

from tillhouse.functions.text import blank_to_null
from tillhouse.operators.joins import materialize_for_join
from tillhouse.sources.feeds import CUSTOMERS
from tillhouse.sources.landing import DELIVERY_KEY
from tillhouse.sources.records import (
    payload_json,
    read_records,
    root_array,
    with_document,
)

PERSONAL_FIELDS = ("first_name", "last_name", "email", "phone", "address", "birth_date")


def erase_from_documents(documents: DataFrame, erased: DataFrame) -> DataFrame:
    """Remove PII fields from the records in each document that match ``erased.customer_id``.

    A malformed JSON document could contain any customer's data, so its payload is set to null.
    """
    positions = (
        read_records(documents, CUSTOMERS, ["customer_id"])
        .select(*DELIVERY_KEY, "position", *CUSTOMERS.values("customer_id"))
        .join(erased, "customer_id", "left_semi")
        .groupBy(*DELIVERY_KEY)
        .agg(collect_set("position").alias("positions"))
    )

    def redact_record(payload: Column, index: Column) -> Column:
        should_redact = array_contains("positions", index + 1)
        return when(
            should_redact, to_variant_object(_drop_personal_fields(payload))
        ).otherwise(payload)

    records = to_variant_object(transform(root_array(CUSTOMERS), redact_record))
    redacted = transform_values(
        _parse_payload_map(col("document")),
        lambda key, value: when(key == CUSTOMERS.table, records).otherwise(value),
    )
    redacted_json = when(col("positions").isNotNull(), payload_json(redacted)).when(
        col("document").isNotNull(), col("raw_data")
    )
    joined = with_document(
        documents.join(materialize_for_join(positions), DELIVERY_KEY, "left")
    )
    return joined.withColumn("raw_data", redacted_json).select(*documents.columns)


def erase_from_history(versions: DataFrame, erased: DataFrame) -> DataFrame:
    """Remove PII fields from the history payloads of the customers in ``erased``."""
    should_redact = blank_to_null(col("entity_id")) == col("customer_id")
    joined = with_document(versions.join(erased, should_redact, "left"), "payload")
    payload = when(should_redact, payload_json(_drop_personal_fields(col("document"))))
    redacted = joined.withColumn("payload", payload.otherwise(col("payload")))
    return redacted.select(*versions.columns)


def _parse_payload_map(payload: Column) -> Column:
    return try_variant_get(payload, "$", "map<string,variant>")


def _drop_personal_fields(payload: Column) -> Column:
    return map_filter(
        _parse_payload_map(payload), lambda key, _: ~key.isin(*PERSONAL_FIELDS)
    )
