"""Schemas for the store's source data and the lake's core tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Monetary precision grows with aggregation: price, session or order, daily total, report total.
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)
BALANCE = DecimalType(24, 2)
GRAND_TOTAL = DecimalType(32, 2)


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable columns."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


CLICK = schema_of(
    user_id=STRING,
    event_type=STRING,
    product_id=STRING,
    url=STRING,
    event_time=TIMESTAMP,
)
RECEIVED_CLICK = schema_of(CLICK, received_at=TIMESTAMP)
STORED_CLICK = schema_of(CLICK, ingest_date=DATE)
STREAM_RECORD = schema_of(
    record_id=LONG, partition_key=STRING, payload=STRING, received_at=TIMESTAMP
)
KEYED_RECORD = schema_of(partition_key=STRING, event_time=TIMESTAMP, payload=STRING)
HEARTBEAT = schema_of(beat_time=TIMESTAMP)

PRODUCT_FILE = schema_of(product_id=STRING, category=STRING, price=DOUBLE)
CATALOG_UPLOAD = schema_of(PRODUCT_FILE, uploaded_at=TIMESTAMP)
PRODUCT = schema_of(product_id=STRING, category=STRING, price=PRICE)

SESSION = schema_of(
    session_id=STRING,
    user_id=STRING,
    category=STRING,
    event_count=LONG,
    revenue=AMOUNT,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
)
QUARANTINED_SESSION = schema_of(SESSION, reason=STRING, quarantined_at=TIMESTAMP)
SESSION_STATE = schema_of(
    user_id=STRING,
    session_number=LONG,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    event_count=LONG,
    first_category=schema_of(event_time=TIMESTAMP, category=STRING),
    revenue=TOTAL,
    next_start=TIMESTAMP,
)

DAILY_REVENUE = schema_of(
    activity_date=DATE,
    category=STRING,
    sessions=LONG,
    users=LONG,
    revenue=TOTAL,
    converting_sessions=LONG,
    conversion_rate=DOUBLE,
)

ORDER = schema_of(
    order_id=LONG,
    user_id=STRING,
    product_id=STRING,
    status=STRING,
    amount=AMOUNT,
    refunded=AMOUNT,
    ordered_at=TIMESTAMP,
    change_seq=LONG,
    changed_at=TIMESTAMP,
)
ORDER_CHANGE = schema_of(ORDER, op=STRING, landed_at=TIMESTAMP)
STORED_ORDER = schema_of(ORDER, deleted=BOOLEAN)

ACCOUNT = schema_of(
    user_id=STRING,
    full_name=STRING,
    email=STRING,
    phone=STRING,
    address=STRING,
    channel=STRING,
    signed_up_at=TIMESTAMP,
)
