"""Cleaned supplier table. The source provides the address as a single comma-separated string."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, get, lit, split, trim, when

from tillhouse.bronze.documents import AUDIT_COLUMNS
from tillhouse.functions.parsing import read_postal_code
from tillhouse.functions.text import (
    LABEL_PUNCTUATION,
    NAME_PUNCTUATION,
    concat_non_empty,
    title_case,
    upper_case,
)
from tillhouse.silver.entities import get_latest_records, with_invalid_flag
from tillhouse.sources.feeds import SUPPLIERS, raw
from tillhouse.sources.landing import DOCUMENT_KEY

_ADDRESS = "contact_information.address"
_ADDRESS_PARTS = ("street", "city", "state", "postal_code", "country")


def supplier_address_part(part_name: str) -> Column:
    """Extract an untrimmed part of the supplier address, or null if it has too few parts."""
    return get(split(raw(_ADDRESS), ","), _ADDRESS_PARTS.index(part_name))


def clean_suppliers(bronze: DataFrame) -> DataFrame:
    """Return the latest record per supplier, with validated contacts and a parsed address."""
    street = _trimmed_address_part("street")
    city = title_case(_trimmed_address_part("city"))
    state = upper_case(_trimmed_address_part("state"))
    postal_text = _trimmed_address_part("postal_code")
    country = upper_case(_trimmed_address_part("country"))
    return get_latest_records(bronze, SUPPLIERS).select(
        *SUPPLIERS.values("supplier_id"),
        *DOCUMENT_KEY,
        title_case(raw("supplier_name"), "'&.,/-").alias("supplier_name"),
        title_case(raw("contact_information.contact_person"), NAME_PUNCTUATION).alias(
            "contact_name"
        ),
        *with_invalid_flag("email", SUPPLIERS.value("contact_information.email")),
        *with_invalid_flag("phone", SUPPLIERS.value("contact_information.phone")),
        trim(raw(_ADDRESS)).alias("raw_address"),
        street.alias("street"),
        city.alias("city"),
        state.alias("state"),
        *with_invalid_flag("postal_code", read_postal_code(postal_text)),
        country.alias("country"),
        concat_non_empty(", ", street, city, state, postal_text, country).alias(
            "standardized_address"
        ),
        title_case(raw("payment_terms")).alias("payment_terms"),
        title_case(raw("supplier_type"), LABEL_PUNCTUATION).alias("supplier_type"),
        *SUPPLIERS.values("last_modified_date"),
        *AUDIT_COLUMNS,
    )


def _trimmed_address_part(part_name: str) -> Column:
    """Return a trimmed address part: empty if the part is missing, null if the address is null."""
    trimmed_part = coalesce(trim(supplier_address_part(part_name)), lit(""))
    return when(raw(_ADDRESS).isNotNull(), trimmed_part)
