"""The cleaned employee table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.bronze.documents import AUDIT_COLUMNS
from tillhouse.functions.text import LABEL_PUNCTUATION, title_case
from tillhouse.silver.entities import (
    get_latest_records,
    person_name_columns,
    with_invalid_flag,
)
from tillhouse.sources.feeds import EMPLOYEES, raw
from tillhouse.sources.landing import DOCUMENT_KEY


def clean_employees(bronze: DataFrame) -> DataFrame:
    """Return each employee's latest record: validated contact details, job, store and salary."""
    return get_latest_records(bronze, EMPLOYEES).select(
        *EMPLOYEES.values("employee_id"),
        *DOCUMENT_KEY,
        *person_name_columns(),
        *with_invalid_flag("email", EMPLOYEES.value("email")),
        *with_invalid_flag("phone", EMPLOYEES.value("phone")),
        title_case(raw("role"), LABEL_PUNCTUATION).alias("job_title"),
        title_case(raw("department"), LABEL_PUNCTUATION).alias("department"),
        EMPLOYEES.value("work_location").alias("store_id"),
        *EMPLOYEES.values("hire_date", "salary", "last_modified_date"),
        *AUDIT_COLUMNS,
    )
