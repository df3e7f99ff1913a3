"""Mart table definitions, the single source of truth for parsers, DDL and quality checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
MONEY = DecimalType(8, 2)
MONEY_TOTAL = DecimalType(18, 2)
RATING = DecimalType(3, 1)

# Order statuses sent by producers, in lifecycle order.
PROCESSING = "Processing"
ON_THE_WAY = "On the way"
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
OPEN_STATUSES = (PROCESSING, ON_THE_WAY)
FINAL_STATUSES = (DELIVERED, CANCELLED)


@dataclass(frozen=True)
class Field:
    """A column definition: data type, maximum length for text, and JSON payload field name."""

    name: str
    data_type: DataType
    width: int | None = None
    json_name: str | None = None

    @property
    def ddl(self) -> str:
        sql_type = (
            f"varchar({self.width})" if self.width else self.data_type.simpleString()
        )
        return f"{self.name} {sql_type}"


@dataclass(frozen=True)
class Table:
    """A mart table. Its first column is its declared key; ``export`` names its CSV export."""

    name: str
    fields: tuple[Field, ...]
    export: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


CUSTOMERS = Table(
    "dim_customers",
    (
        Field("customer_id", ID),
        Field("customer_name", TEXT, width=255),
        Field("customer_email", TEXT, width=255),
        Field("customer_phone", TEXT, width=50),
        Field("customer_address", TEXT, width=500),
        Field("registration_date", DateType()),
    ),
    export="customer_csv",
)

RESTAURANTS = Table(
    "dim_restaurants",
    (
        Field("restaurant_id", ID),
        Field("restaurant_name", TEXT, width=255),
        Field("cuisine_type", TEXT, width=100),
        Field("restaurant_address", TEXT, width=500),
        Field("restaurant_rating", RATING),
    ),
    export="restaurant_csv",
)

RIDERS = Table(
    "dim_riders",
    (
        Field("rider_id", ID),
        Field("rider_name", TEXT, width=255),
        Field("rider_phone", TEXT, width=50),
        Field("rider_vehicle_type", TEXT, width=50),
        Field("vehicle_id", TEXT, width=50),
        Field("rider_rating", RATING),
    ),
    export="rider_csv",
)

ORDERS = Table(
    "fact_orders",
    (
        Field("order_id", ID, json_name="OrderID"),
        Field("customer_id", ID, json_name="CustomerID"),
        Field("restaurant_id", ID, json_name="RestaurantID"),
        Field("rider_id", ID, json_name="RiderID"),
        Field("order_date", TimestampNTZType(), json_name="OrderDate"),
        Field("delivery_time", IntegerType(), json_name="DeliveryTime"),
        Field("order_value", MONEY, json_name="OrderValue"),
        Field("delivery_fee", MONEY, json_name="DeliveryFee"),
        Field("tip_amount", MONEY, json_name="TipAmount"),
        Field("order_status", TEXT, width=50, json_name="OrderStatus"),
    ),
)

DIMENSIONS = (CUSTOMERS, RESTAURANTS, RIDERS)
MART_TABLES = (*DIMENSIONS, ORDERS)

# Orders held for abuse review, with the review outcome.
HELD_ORDER_SCHEMA = ORDERS.schema.add("review_outcome", TEXT)

DAILY_REPORT = Table(
    "daily_report",
    (
        Field("order_day", DateType()),
        Field("order_count", LongType()),
        Field("added_orders", LongType()),
        Field("orphan_orders", LongType()),
        Field("total_value", MONEY_TOTAL),
    ),
)

# A CSV export as one row per line; line numbers start at 1 in each file.
LINE_SCHEMA = StructType(
    [
        StructField("file_name", TEXT),
        StructField("line_no", LongType()),
        StructField("line_text", TEXT),
    ]
)
DATED_LINE_SCHEMA = StructType([*LINE_SCHEMA, StructField("export_date", DateType())])

# The envelope that every record source is projected to. Timestamps are timezone-naive UTC.
RECORD_SCHEMA = StructType(
    [
        StructField("shard_id", TEXT),
        StructField("sequence_number", LongType()),
        StructField("partition_key", TEXT),
        StructField("arrival_ts", TimestampNTZType()),
        StructField("payload", BinaryType()),
    ]
)
RECORD_COLUMNS = RECORD_SCHEMA.fieldNames()

# Sort key that orders records by arrival, without ties.
ARRIVAL_ORDER = ["arrival_ts", "shard_id", "sequence_number"]

# DDL fragments used to compose the schemas of derived tables.
RECORD_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in RECORD_SCHEMA
)
ORDER_DDL = ", ".join(
    f"{field.name} {field.data_type.simpleString()}" for field in ORDERS.fields
)
