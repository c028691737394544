"""Schemas of every table the engine reads or writes.

Column names of the sale line (``Sale_ID`` ... ``Sales``) are also the keys
of the live feed's JSON messages, which match them case-sensitively.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

PRICE = DecimalType(12, 2)
MONEY = DecimalType(18, 2)

# Header names of the raw point-of-sale exports, in file order.
EXPORT_HEADERS = (
    "Order ID",
    "Product",
    "Quantity Ordered",
    "Price Each",
    "Order Date",
    "Purchase Address",
)

# The same six export columns as stored in the exports table.
EXPORT_COLUMNS = (
    "order_id",
    "product",
    "quantity_ordered",
    "price_each",
    "order_date",
    "purchase_address",
)

# Keys of one sale message, in the order the producer writes them.
SALE_FIELDS = ("Sale_ID", "Product", "Quantity_Sold", "Each_Price", "Sale_Date", "Sales")

POS_EXPORTS = StructType(
    [StructField(c, StringType()) for c in EXPORT_COLUMNS] + [StructField("export_file", StringType())]
)

RAW_SALES_CSV = StructType([StructField(h, StringType()) for h in EXPORT_HEADERS])

SALE_HISTORY = StructType(
    [
        StructField("sale_id", LongType()),
        StructField("product", StringType()),
        StructField("quantity_sold", IntegerType()),
        StructField("each_price", DoubleType()),
        StructField("sale_date", TimestampNTZType()),
        StructField("sales", DoubleType()),
    ]
)

SALES = StructType(
    [
        StructField("Sale_ID", LongType()),
        StructField("Product", StringType()),
        StructField("Quantity_Sold", IntegerType()),
        StructField("Each_Price", PRICE),
        StructField("Sale_Date", TimestampType()),
        StructField("Sales", MONEY),
    ]
)

FACT = StructType(
    [
        StructField("Sale_ID", LongType()),
        StructField("Product", StringType()),
        StructField("Quantity_Sold", IntegerType()),
        StructField("Each_Price", PRICE),
        StructField("Sales", MONEY),
        StructField("Date", DateType()),
        StructField("Day", IntegerType()),
        StructField("Month", IntegerType()),
        StructField("Year", IntegerType()),
    ]
)

# Sums of sale lines per day and product.
DAILY_TOTALS = StructType(
    [
        StructField("Date", DateType()),
        StructField("Product", StringType()),
        StructField("Sales", MONEY),
        StructField("Quantity_Sold", LongType()),
    ]
)

UNITS = StructType([StructField("Product", StringType()), StructField("Total_Quantity_Sold", LongType())])

STOCK_LEVELS = StructType(
    [StructField("product", StringType()), StructField("stock_quantity", LongType())]
)

STOCK_MOVEMENTS = StructType(
    [
        StructField("movement_id", LongType()),
        StructField("product", StringType()),
        StructField("movement_date", DateType()),
        StructField("units", LongType()),
    ]
)

STOCK = StructType(
    [StructField("Product", StringType()), StructField("Stock_Quantity", LongType())]
)

POSITION = StructType(
    [
        StructField("Product", StringType()),
        StructField("Stock_Quantity", LongType()),
        StructField("Total_Quantity_Sold", LongType()),
    ]
)

MESSAGES = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

MESSAGE_REJECTS = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("Value", StringType()),
        StructField("Reason", StringType()),
    ]
)

EXPORT_REJECTS = StructType(
    [StructField(c, StringType()) for c in EXPORT_COLUMNS] + [StructField("Reason", StringType())]
)

