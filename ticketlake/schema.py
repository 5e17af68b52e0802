"""Ticket schemas for each pipeline stage, and constants for categorical values.

All timestamps are timezone-naive UTC, so results do not depend on the session time zone.
"""

from pyspark.sql import types
from pyspark.sql.types import DataType, StructField, StructType

TEXT = types.StringType()
INT = types.IntegerType()
LONG = types.LongType()
DOUBLE = types.DoubleType()
BOOLEAN = types.BooleanType()
DATE = types.DateType()
TIMESTAMP = types.TimestampNTZType()


def columns(*fields: StructField, **dtypes: DataType) -> StructType:
    """Build a schema from ``fields``, followed by the columns given as ``name=type``."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in dtypes.items())]
    )


# The fifteen ticket fields, in source system export order.
TICKET_SCHEMA = columns(
    ticket_id=TEXT,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    resolved_at=TIMESTAMP,
    severity=TEXT,
    status=TEXT,
    category=TEXT,
    channel=TEXT,
    market=TEXT,
    dealer_id=TEXT,
    customer_id=TEXT,
    vin_last6=TEXT,
    model_series=TEXT,
    model_year=INT,
    sla_breached=BOOLEAN,
)
TICKET_FIELDS = tuple(TICKET_SCHEMA.names)
TIMESTAMP_FIELDS = ("created_at", "updated_at", "resolved_at")


def build_ticket_schema(*field_names: str, **dtypes: DataType) -> StructType:
    """Build a schema from the named ticket fields, followed by any additional columns."""
    return columns(*(TICKET_SCHEMA[name] for name in field_names), **dtypes)


# Raw exports store timestamps as strings.
RAW_SCHEMA = columns(
    *(
        StructField(f.name, TEXT) if f.name in TIMESTAMP_FIELDS else f
        for f in TICKET_SCHEMA
    )
)

# Market comes last because it is the curated table's partition column.
CURATED_FIELDS = (*(name for name in TICKET_FIELDS if name != "market"), "market")
CURATED_SCHEMA = build_ticket_schema(*CURATED_FIELDS)

# The change feed delivers the full ticket record after every change.
DELIVERY_SCHEMA = columns(
    *columns(delivery_id=LONG, received_at=TIMESTAMP), *TICKET_SCHEMA
)

LANDED_LINE_SCHEMA = columns(
    file_name=TEXT, line_no=INT, landed_at=TIMESTAMP, raw_line=TEXT
)
SLA_TARGET_SCHEMA = columns(severity=TEXT, target_hours=INT)
FIELD_VALUE_SCHEMA = columns(field_name=TEXT, field_value=TEXT, expected_share=DOUBLE)

# Business hours per market. Times are minutes after local midnight; weekdays start at Monday = 1.
MARKET_CALENDAR_SCHEMA = columns(
    market=TEXT,
    time_zone=TEXT,
    opens_minute=INT,
    closes_minute=INT,
    working_days=types.ArrayType(INT),
    holidays=types.ArrayType(DATE),
)

# Severities from critical to low, and ticket lifecycle statuses.
SEVERITIES = ("P1", "P2", "P3", "P4")
CRITICAL = "P1"
OPEN = "Open"
IN_PROGRESS = "In Progress"
WAITING = "Waiting on Customer"
ACTIVE_STATUSES = (OPEN, IN_PROGRESS, WAITING)
FINISHED_STATUSES = ("Resolved", "Closed")

# Fields with an expected distribution, enumerated string fields, and all enumerated fields.
DISTRIBUTION_FIELDS = ("severity", "status", "category", "channel", "market")
LABEL_FIELDS = (*DISTRIBUTION_FIELDS, "model_series")
ENUMERATED_FIELDS = (*LABEL_FIELDS, "model_year")
