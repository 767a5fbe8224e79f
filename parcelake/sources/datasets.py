"""Schemas, keys and domain constants for the marketplace's source datasets."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
HANDED_OVER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
PROMISED = "order_estimated_delivery_date"
MILESTONES = (PURCHASED, APPROVED, HANDED_OVER, DELIVERED)

# Order statuses: abandoned (will never be delivered), terminal, and the full set.
ABANDONED_STATUSES = ("canceled", "unavailable")
FINAL_STATUSES = ("delivered", *ABANDONED_STATUSES)
STATUSES = ("created", "approved", "shipped", *FINAL_STATUSES)

# Sort key for an order's versions, independent of arrival order.
VERSION = ("updated_at", "update_id")


@dataclass(frozen=True)
class Dataset:
    """A source dataset. ``name`` identifies its CSV files and ``table`` its typed export.

    Rows with the same ``key`` are exact duplicates. Datasets without a key are not deduplicated.
    """

    name: str
    table: str
    key: tuple[str, ...]
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def schema_for(self, header: list[str]) -> StructType:
        """Return the schema for a file with this header. Undeclared columns default to string."""
        declared_types = {field.name: field.dataType for field in self.schema}
        return _schema(**{name: declared_types.get(name, TEXT) for name in header})


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def text_schema(names: list[str]) -> StructType:
    return _schema(**dict.fromkeys(names, TEXT))


_ORDER_TYPES = {
    "order_id": TEXT,
    "customer_id": TEXT,
    "order_status": TEXT,
    **dict.fromkeys((*MILESTONES, PROMISED), TIME),
}

ORDERS = Dataset("orders", "raw_orders", ("order_id",), _schema(**_ORDER_TYPES))

ORDER_ITEMS = Dataset(
    "order_items",
    "raw_order_items",
    ("order_id", "order_item_id"),
    _schema(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=DOUBLE,
        freight_value=DOUBLE,
    ),
)

CUSTOMERS = Dataset(
    "customers",
    "raw_customers",
    ("customer_id",),
    _schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=INT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
)

PRODUCT_MEASURES = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

PRODUCTS = Dataset(
    "products",
    "raw_products",
    ("product_id",),
    _schema(
        product_id=TEXT,
        product_category_name=TEXT,
        **dict.fromkeys(PRODUCT_MEASURES, INT)
    ),
)

SELLERS = Dataset(
    "sellers",
    "raw_sellers",
    ("seller_id",),
    _schema(
        seller_id=TEXT, seller_zip_code_prefix=INT, seller_city=TEXT, seller_state=TEXT
    ),
)

GEOLOCATION = Dataset(
    "geolocation",
    "raw_geolocation",
    (),
    _schema(
        geolocation_zip_code_prefix=INT,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
)

EXPORTS = (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS, SELLERS, GEOLOCATION)

ORDER_UPDATES = Dataset(
    "order_updates",
    "order_updates",
    ("update_id",),
    _schema(update_id=LONG, **_ORDER_TYPES, updated_at=TIME, exported_at=TIME),
)

INBOX_LINES = Dataset(
    "inbox_lines",
    "inbox_lines",
    ("file_path", "line_no"),
    _schema(file_path=TEXT, line_no=LONG, line_text=TEXT),
)

# Snapshot of the input folder at the next delivery.
INBOX_NEXT_LINES = replace(
    INBOX_LINES, name="inbox_next_lines", table="inbox_next_lines"
)
