"""Schema definitions for the input datasets and the tables loaded from them."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampType()
BYTES = BinaryType()


def nullable_schema(**types: DataType) -> StructType:
    """Build a schema in which every column is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


CLICK = nullable_schema(
    timestamp=TEXT,
    event=TEXT,
    user_id=TEXT,
    site_id=TEXT,
    url=TEXT,
    on_site_seconds=INT,
    viewed_percent=INT,
)

MESSAGE = nullable_schema(
    msg_offset=LONG, received_at=TIME, msg_key=BYTES, msg_value=BYTES
)

TRIP = nullable_schema(
    trip_id=LONG,
    file_month=TEXT,
    vendorid=LONG,
    tpep_pickup_datetime=TIME,
    tpep_dropoff_datetime=TIME,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    ratecodeid=DOUBLE,
    store_and_fwd_flag=TEXT,
    pulocationid=LONG,
    dolocationid=LONG,
    payment_type=LONG,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
)

TRIP_CORRECTION = nullable_schema(
    correction_id=LONG,
    trip_id=LONG,
    issued_at=TIME,
    kind=TEXT,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    total_amount=DOUBLE,
)

ZONE = nullable_schema(locationid=LONG, borough=TEXT, zone_name=TEXT)

PERMIT = nullable_schema(
    borough=TEXT,
    category=TEXT,
    communityboard_s=TEXT,
    country=TEXT,
    enddatetime=TEXT,
    enteredon=TEXT,
    eventagency=TEXT,
    eventid=TEXT,
    eventtype=TEXT,
    parkingheld=TEXT,
    policeprecinct_s=TEXT,
    startdatetime=TEXT,
    subcategoryname=TEXT,
    zipcode_s=TEXT,
)

DOCUMENT = nullable_schema(document_id=LONG, fetched_at=TIME, body=TEXT)

RAW_LOG = nullable_schema(
    level=TEXT, event_time=TIME, message=TEXT, call_stack=ArrayType(TEXT)
)

SERVICE_LOG = nullable_schema(level=TEXT, event_time=TIME, message=TEXT)

LOG = StructType(
    [
        StructField("level", TEXT, nullable=False),
        StructField("event_time", TIME, nullable=False),
        StructField("message", TEXT, nullable=False),
        StructField("call_stack", ArrayType(TEXT, containsNull=False)),
    ]
)

USER_EVENT = nullable_schema(
    event_id=TEXT, username=TEXT, userid=INT, api_version=TEXT, command=TEXT
)

COMMIT = nullable_schema(
    snapshot_id=LONG,
    table_name=TEXT,
    parent_id=LONG,
    committed_at=TIME,
    operation=TEXT,
    summary=MapType(TEXT, TEXT),
)

COMMIT_FILE = nullable_schema(
    snapshot_id=LONG,
    file_path=TEXT,
    status=TEXT,
    partition_value=TEXT,
    record_count=LONG,
    file_bytes=LONG,
    min_time=TIME,
    max_time=TIME,
)

REF_MOVE = nullable_schema(
    move_id=LONG, table_name=TEXT, ref_name=TEXT, snapshot_id=LONG, moved_at=TIME
)

STORAGE_FILE = nullable_schema(
    entry_id=LONG, file_path=TEXT, file_bytes=LONG, modified_at=TIME
)

CHALLENGE = nullable_schema(
    challenge_id=LONG, user_id=TEXT, challenged_at=TIME, outcome=TEXT
)
