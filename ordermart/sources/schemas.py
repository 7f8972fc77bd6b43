"""Schemas for the nine raw tables, the two feeds and the export archive."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
TIME = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Timestamps remain strings until staging. Zip prefixes are strings to preserve leading zeros.
RAW_SCHEMAS = {
    "raw_orders": _build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TEXT,
        order_approved_at=TEXT,
        order_delivered_carrier_date=TEXT,
        order_delivered_customer_date=TEXT,
        order_estimated_delivery_date=TEXT,
    ),
    "raw_order_items": _build_schema(
        order_id=TEXT,
        order_item_id=INTEGER,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TEXT,
        price=NUMBER,
        freight_value=NUMBER,
    ),
    "raw_order_payments": _build_schema(
        order_id=TEXT,
        payment_sequential=INTEGER,
        payment_type=TEXT,
        payment_installments=INTEGER,
        payment_value=NUMBER,
    ),
    "raw_order_reviews": _build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INTEGER,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TEXT,
        review_answer_timestamp=TEXT,
    ),
    "raw_customers": _build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    # The misspelling "lenght" matches the source exports.
    "raw_products": _build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=NUMBER,
        product_description_lenght=NUMBER,
        product_photos_qty=NUMBER,
        product_weight_g=NUMBER,
        product_length_cm=NUMBER,
        product_height_cm=NUMBER,
        product_width_cm=NUMBER,
    ),
    "raw_sellers": _build_schema(
        seller_id=TEXT,
        seller_zip_code_prefix=TEXT,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    "raw_geolocation": _build_schema(
        geolocation_zip_code_prefix=TEXT,
        geolocation_lat=NUMBER,
        geolocation_lng=NUMBER,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "raw_category_translation": _build_schema(
        product_category_name=TEXT,
        product_category_name_english=TEXT,
    ),
}

ORDER_COLUMNS = tuple(RAW_SCHEMAS["raw_orders"].names)

_UPDATE_ENVELOPE = _build_schema(
    update_id=INTEGER, changed_at=TIME, received_at=TIME, is_deleted=BooleanType()
)

FEED_SCHEMAS = {
    "order_updates": StructType([*_UPDATE_ENVELOPE, *RAW_SCHEMAS["raw_orders"]]),
    "landed_files": _build_schema(
        file_id=INTEGER, drop_name=TEXT, file_path=TEXT, landed_at=TIME, content=TEXT
    ),
}

# The archive stores full snapshots from multiple export dates. This maps each archive table to its
# raw tables; when there are several, ``source_table`` identifies each row's source.
ARCHIVE_SOURCE_TABLES = {
    "export_orders": ("raw_orders",),
    "export_order_items": ("raw_order_items",),
    "export_order_payments": ("raw_order_payments",),
    "export_order_reviews": ("raw_order_reviews",),
    "export_master_data": (
        "raw_customers",
        "raw_products",
        "raw_sellers",
        "raw_geolocation",
    ),
}


def _build_archive_schema(raw_tables: tuple[str, ...]) -> StructType:
    discriminator_fields = (
        _build_schema(source_table=TEXT) if len(raw_tables) > 1 else ()
    )
    data_fields = (field for table in raw_tables for field in RAW_SCHEMAS[table])
    return StructType(
        [*discriminator_fields, *data_fields, *_build_schema(export_date=DateType())]
    )


ARCHIVE_SCHEMAS = {
    name: _build_archive_schema(raw_tables)
    for name, raw_tables in ARCHIVE_SOURCE_TABLES.items()
}

SCHEMAS = RAW_SCHEMAS | FEED_SCHEMAS | ARCHIVE_SCHEMAS
