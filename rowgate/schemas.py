"""Explicit schemas for the input feeds."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY_TYPE = DecimalType(18, 2)


def _build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    return StructType(
        [*(base or ()), *(StructField(name, dtype) for name, dtype in columns.items())]
    )


SALE_SCHEMA = _build_schema(
    sale_id=LongType(),
    customer_id=LongType(),
    product=StringType(),
    category=StringType(),
    quantity=IntegerType(),
    unit_price=MONEY_TYPE,
    total_amount=MONEY_TYPE,
    payment_method=StringType(),
    status=StringType(),
    sale_date=DateType(),
)
SALE_WITH_CHANNEL_SCHEMA = _build_schema(SALE_SCHEMA, channel=StringType())
SALE_COLUMNS = tuple(SALE_SCHEMA.names)

CUSTOMER_SCHEMA = _build_schema(
    customer_id=LongType(),
    name=StringType(),
    email=StringType(),
    city=StringType(),
    state=StringType(),
    updated_at=DateType(),
)
CUSTOMER_COLUMNS = tuple(CUSTOMER_SCHEMA.names)

RUN_LOG_SCHEMA = _build_schema(
    executed_at=TimestampNTZType(),
    input_rows=LongType(),
    trusted_rows=LongType(),
    quarantined_rows=LongType(),
    rejection_rate=DoubleType(),
    rejections_by_reason=MapType(StringType(), LongType()),
    status=StringType(),
    duration_seconds=DoubleType(),
)

TABLE_SCHEMAS = {
    "raw_sales": _build_schema(
        SALE_SCHEMA, source_file=StringType(), arrived_at=TimestampNTZType()
    ),
    "customer_versions": _build_schema(CUSTOMER_SCHEMA, arrived_at=TimestampNTZType()),
    "sale_corrections": _build_schema(
        SALE_SCHEMA, correction_id=LongType(), corrected_at=TimestampNTZType()
    ),
    "sales_csv": _build_schema(
        source_file=StringType(), line_no=LongType(), line=StringType()
    ),
    "customers_csv": _build_schema(
        source_file=StringType(), line_no=LongType(), line=StringType()
    ),
    "storage_events": _build_schema(
        event_id=StringType(),
        event_time=TimestampNTZType(),
        event_source=StringType(),
        detail_type=StringType(),
        detail=_build_schema(
            bucket=_build_schema(name=StringType()),
            object=_build_schema(key=StringType(), size=LongType()),
        ),
    ),
    "run_logs": _build_schema(
        log_key=StringType(), job_name=StringType(), body=StringType()
    ),
    "quality_rules": _build_schema(
        rule_id=LongType(),
        reason=StringType(),
        column_name=StringType(),
        kind=StringType(),
        bound=MONEY_TYPE,
        allowed=ArrayType(StringType()),
        stage=StringType(),
    ),
}
