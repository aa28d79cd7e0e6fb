"""The cleaned customer table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import trim, when, year

from tillhouse.bronze.documents import AUDIT_COLUMNS
from tillhouse.functions.arithmetic import zero_if_null
from tillhouse.functions.text import concat_non_empty, title_case, upper_case
from tillhouse.silver.entities import (
    get_latest_records,
    person_name_columns,
    with_invalid_flag,
)
from tillhouse.sources.feeds import CUSTOMERS, raw
from tillhouse.sources.landing import DOCUMENT_KEY


def clean_customers(bronze: DataFrame, as_of: date) -> DataFrame:
    """Return the latest record per customer, with standardized names and validated contact details.

    Age is the year of ``as_of`` minus the birth year, even if the birthday has not yet passed.
    """
    street = title_case(raw("address.street"))
    city = title_case(raw("address.city"))
    state = upper_case(raw("address.state"))
    zip_code = trim(raw("address.zip_code"))
    country = upper_case(raw("address.country"))
    age = as_of.year - year(CUSTOMERS.value("birth_date"))
    return get_latest_records(bronze, CUSTOMERS).select(
        *CUSTOMERS.values("customer_id"),
        *DOCUMENT_KEY,
        *person_name_columns(),
        *with_invalid_flag("email", CUSTOMERS.value("email")),
        *with_invalid_flag("phone", CUSTOMERS.value("phone")),
        street.alias("street"),
        city.alias("city"),
        state.alias("state"),
        country.alias("country"),
        zip_code.alias("zip_code"),
        concat_non_empty(", ", street, city, state, zip_code, country).alias(
            "standardized_address"
        ),
        upper_case(raw("income_bracket")).alias("income_bracket"),
        title_case(raw("occupation")).alias("occupation"),
        upper_case(raw("loyalty_tier")).alias("loyalty_tier"),
        upper_case(raw("preferred_communication")).alias("preferred_communication"),
        upper_case(raw("preferred_payment_method")).alias("preferred_payment_method"),
        *CUSTOMERS.values(
            "marketing_opt_in",
            "birth_date",
            "registration_date",
            "last_purchase_date",
            "last_modified_date",
        ),
        zero_if_null(CUSTOMERS.value("total_purchases")).alias("total_purchases"),
        zero_if_null(CUSTOMERS.value("total_spend")).alias("total_spend"),
        age.alias("customer_age"),
        _age_segment(age).alias("customer_segment"),
        *AUDIT_COLUMNS,
    )


def _age_segment(age: Column) -> Column:
    return (
        when(age >= 56, "Senior")
        .when(age >= 36, "Middle-aged")
        .when(age >= 18, "Young")
    )
