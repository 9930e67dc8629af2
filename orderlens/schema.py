"""Schemas of the raw, feed and clean order-line tables and the clean table's contract."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 21 raw columns, in the export's column order.
RAW_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name", "sales", "quantity",
    "discount", "profit",
]

RAW_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("ship_date", T.StringType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.IntegerType()),
    T.StructField("region", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("profit", T.DoubleType()),
])

# Header names of the delivered CSV files, in the same order as RAW_COLUMNS.
CSV_HEADER = [
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
    "Customer Name", "Segment", "Country", "City", "State", "Postal Code", "Region",
    "Product ID", "Category", "Sub-Category", "Product Name", "Sales", "Quantity",
    "Discount", "Profit",
]

# The raw table as text, as it arrives in delivered files (row_id parsed, rest as text).
RAW_TEXT_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[1:]]
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# The merge key of the clean table: one clean row per distinct combination.
KEY_COLUMNS = [
    "order_id", "product_id", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "region", "category", "sub_category",
]

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(6, 4)
WORK_AMOUNT = T.DecimalType(22, 4)  # amounts are summed at 4 decimals; far wider than MONEY, so range rules judge them


@dataclass(frozen=True)
class ColumnRule:
    name: str
    dtype: T.DataType
    max_length: int | None = None
    sql_type: str | None = None

    @property
    def type_name(self) -> str:
        return self.sql_type or self.dtype.simpleString()


def _text(name: str, n: int, char: bool = False) -> ColumnRule:
    return ColumnRule(name, T.StringType(), n, f"{'char' if char else 'varchar'}({n})")


# The clean table's contract: column order, types, text length limits; no column is NULL.
CLEAN_CONTRACT = [
    ColumnRule("clean_id", T.LongType()),
    _text("order_id", 30),
    _text("product_id", 30),
    _text("product_name", 255),
    ColumnRule("order_date", T.DateType()),
    ColumnRule("ship_date", T.DateType()),
    _text("ship_mode", 30),
    _text("customer_id", 30),
    _text("customer_name", 100),
    _text("segment", 30),
    _text("country", 50),
    _text("city", 100),
    _text("state", 50),
    _text("postal_code", 5, char=True),
    _text("region", 50),
    _text("category", 50),
    _text("sub_category", 50),
    ColumnRule("sales", MONEY),
    ColumnRule("quantity", T.IntegerType()),
    ColumnRule("profit", MONEY),
    ColumnRule("discount", RATE),
]

CLEAN_COLUMNS = [r.name for r in CLEAN_CONTRACT]
CONTRACT_BY_NAME = {r.name: r for r in CLEAN_CONTRACT}


def clean_schema() -> T.StructType:
    """The clean schema; text limits are kept in field metadata (``max_length``)."""
    fields = []
    for rule in CLEAN_CONTRACT:
        meta = {"sql_type": rule.type_name}
        if rule.max_length is not None:
            meta["max_length"] = rule.max_length
        fields.append(T.StructField(rule.name, rule.dtype, nullable=False, metadata=meta))
    return T.StructType(fields)


FEED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("record", T.StringType()),
])
