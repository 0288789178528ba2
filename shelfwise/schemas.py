"""Schemas, declared widths and key definitions of the inventory data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 data fields of a delivered stock file, in file order.
FEED_FIELDS = [
    ("date", T.DateType()),
    ("store_id", T.StringType()),
    ("product_id", T.StringType()),
    ("category", T.StringType()),
    ("region", T.StringType()),
    ("inventory_level", T.IntegerType()),
    ("units_sold", T.IntegerType()),
    ("units_ordered", T.IntegerType()),
    ("demand_forecast", T.DoubleType()),
    ("price", T.DecimalType(10, 2)),
    ("discount", T.DecimalType(5, 2)),
    ("weather_condition", T.StringType()),
    ("holiday_promotion", T.BooleanType()),
    ("competitor_pricing", T.DecimalType(10, 2)),
    ("seasonality", T.StringType()),
]
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]

# Header line of a delivered stock file.
CSV_HEADER = (
    "Date,Store ID,Product ID,Category,Region,Inventory Level,Units Sold,Units Ordered,"
    "Demand Forecast,Price,Discount,Weather Condition,Holiday/Promotion,Competitor Pricing,Seasonality"
)

# Declared character widths of the text fields of the landing table.
DECLARED_WIDTHS = {
    "store_id": 10,
    "product_id": 20,
    "category": 100,
    "region": 100,
    "weather_condition": 50,
    "seasonality": 50,
}

def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A schema of nullable fields."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STRING, INT, LONG, DOUBLE, DATE = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType()
TIMESTAMP = T.TimestampType()
PRICE, DISCOUNT = T.DecimalType(10, 2), T.DecimalType(5, 2)
SERIES_FIELDS = (("store_id", STRING), ("region", STRING), ("product_id", STRING))

FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])

# Landed records: the 15 fields plus the file they came in and its arrival time.
STOCK_FEED_SCHEMA = T.StructType(
    FEED_SCHEMA.fields
    + [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)
STOCK_FEED_COLUMNS = [f.name for f in STOCK_FEED_SCHEMA.fields]

FEED_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("store_id", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("declared_rows", T.IntegerType(), True),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# A series is one product in one store and region; a store code may occur in
# several regions, so the region is part of every store key.
SERIES = ["store_id", "region", "product_id"]

PURCHASE_ORDERS_SCHEMA = struct(
    ("po_id", LONG),
    ("supplier_id", STRING),
    ("store_id", STRING),
    ("product_id", STRING),
    ("ordered_on", DATE),
    ("promised_on", DATE),
    ("units_ordered", INT),
)
GOODS_RECEIPTS_SCHEMA = struct(
    ("po_id", LONG), ("receipt_no", INT), ("received_on", DATE), ("units_received", INT), ("units_rejected", INT)
)
