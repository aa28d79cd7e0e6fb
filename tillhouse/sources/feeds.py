"""Definitions of the seven JSON feeds, with the type of each field the warehouse reads."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillhouse.functions import parsing
from tillhouse.functions.text import blank_to_null


@dataclass(frozen=True)
class FieldType:
    """A logical field type and the parser that converts a raw string to it."""

    name: str
    read: Callable[[Column], Column]


TEXT = FieldType("text", lambda text: text)
ID = FieldType("id", blank_to_null)
NUMBER = FieldType("number", parsing.read_number)
RATIO = FieldType("number", partial(parsing.read_number, scale=4))
RATE = FieldType("number", partial(parsing.read_number, scale=6))
INTEGER = FieldType("whole", parsing.read_whole)
MONEY = FieldType("money", parsing.read_money)
TIME = FieldType("time", parsing.read_time)
DATE = FieldType("date", parsing.read_date)
FLAG = FieldType("flag", parsing.read_flag)
EMAIL = FieldType("email", parsing.read_email)
PHONE = FieldType("phone", parsing.read_phone)
POSTAL = FieldType("postal", parsing.read_postal_code)


def raw(path: str) -> Column:
    """Return the raw string value of a field in the ``record`` column."""
    return col(f"record.{path}")


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed and its field types by path: ``a.b`` for objects, ``a[].b`` for arrays of objects."""

    name: str
    id_field: str
    fields: Mapping[str, FieldType]

    @property
    def table(self) -> str:
        """The landing table name, which is also the key of each document's record array."""
        return f"{self.name}_data"

    def value(self, path: str) -> Column:
        """Parse a field of the ``record`` column as its declared type."""
        return self.fields[path].read(raw(path))

    def values(self, *paths: str) -> list[Column]:
        """Parse several fields as their declared types, aliasing each to its last path segment."""
        return [self.value(path).alias(path.rpartition(".")[2]) for path in paths]


ITEM_FIELDS = {
    "product_id": ID,
    "quantity": INTEGER,
    "unit_price": MONEY,
    "cost_price": MONEY,
    "discount_amount": RATE,
}

ORDERS = Feed(
    "orders",
    "order_id",
    {
        "order_id": ID,
        "customer_id": ID,
        "store_id": ID,
        "employee_id": ID,
        "campaign_id": ID,
        "order_date": TIME,
        "order_status": ID,
        "shipping_date": DATE,
        "delivery_date": DATE,
        "estimated_delivery_date": DATE,
        "discount_amount": RATE,
        "shipping_cost": MONEY,
        "tax_amount": MONEY,
        **{
            f"order_items[].{name}": field_type
            for name, field_type in ITEM_FIELDS.items()
        },
    },
)

PRODUCTS = Feed(
    "products",
    "product_id",
    {
        "product_id": ID,
        "supplier_id": ID,
        "name": TEXT,
        "short_description": TEXT,
        "technical_specs": TEXT,
        "category": TEXT,
        "subcategory": TEXT,
        "product_line": TEXT,
        "brand": TEXT,
        "color": TEXT,
        "size": TEXT,
        "dimensions": TEXT,
        "warranty_period": TEXT,
        "weight": TEXT,
        "unit_price": MONEY,
        "cost_price": MONEY,
        "stock_quantity": INTEGER,
        "reorder_level": INTEGER,
        "is_featured": FLAG,
        "launch_date": DATE,
        "last_modified_date": DATE,
    },
)

CUSTOMERS = Feed(
    "customers",
    "customer_id",
    {
        "customer_id": ID,
        "first_name": TEXT,
        "last_name": TEXT,
        "email": EMAIL,
        "phone": PHONE,
        "address.street": TEXT,
        "address.city": TEXT,
        "address.state": TEXT,
        "address.zip_code": TEXT,
        "address.country": TEXT,
        "income_bracket": TEXT,
        "occupation": TEXT,
        "loyalty_tier": TEXT,
        "preferred_communication": TEXT,
        "preferred_payment_method": TEXT,
        "marketing_opt_in": FLAG,
        "total_purchases": INTEGER,
        "total_spend": NUMBER,
        "birth_date": DATE,
        "registration_date": DATE,
        "last_purchase_date": DATE,
        "last_modified_date": DATE,
    },
)

EMPLOYEES = Feed(
    "employees",
    "employee_id",
    {
        "employee_id": ID,
        "work_location": ID,
        "first_name": TEXT,
        "last_name": TEXT,
        "role": TEXT,
        "department": TEXT,
        "email": EMAIL,
        "phone": PHONE,
        "hire_date": DATE,
        "salary": NUMBER,
        "last_modified_date": TIME,
    },
)

STORES = Feed(
    "stores",
    "store_id",
    {
        "store_id": ID,
        "store_name": TEXT,
        "name": TEXT,
        "address.street": TEXT,
        "address.city": TEXT,
        "address.state": TEXT,
        "address.zip_code": POSTAL,
        "address.postal_code": POSTAL,
        "address.country": TEXT,
        "street": TEXT,
        "city": TEXT,
        "state": TEXT,
        "zip_code": POSTAL,
        "postal_code": POSTAL,
        "country": TEXT,
        "region": TEXT,
        "store_type": TEXT,
        "size_sq_ft": NUMBER,
        "opening_date": DATE,
        "sales_target": MONEY,
        "current_sales": MONEY,
        "employee_count": INTEGER,
        "last_modified_date": TIME,
    },
)

SUPPLIERS = Feed(
    "suppliers",
    "supplier_id",
    {
        "supplier_id": ID,
        "supplier_name": TEXT,
        "contact_information.contact_person": TEXT,
        "contact_information.email": EMAIL,
        "contact_information.phone": PHONE,
        "contact_information.address": TEXT,
        "payment_terms": TEXT,
        "supplier_type": TEXT,
        "last_modified_date": TIME,
    },
)

CAMPAIGNS = Feed(
    "campaigns",
    "campaign_id",
    {
        "campaign_id": ID,
        "campaign_name": TEXT,
        "campaign_type": TEXT,
        "target_audience": TEXT,
        "start_date": DATE,
        "end_date": DATE,
        "budget": MONEY,
        "total_cost": MONEY,
        "total_revenue": MONEY,
        "roi_calculation": RATIO,
        "last_modified_date": TIME,
    },
)

MASTER_FEEDS = (PRODUCTS, CUSTOMERS, EMPLOYEES, STORES, SUPPLIERS, CAMPAIGNS)
FEEDS = (ORDERS, *MASTER_FEEDS)
