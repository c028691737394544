"""Retail sales and stock analytics on Apache Spark.

The package cleans raw point-of-sale exports, ingests live sale messages with
Structured Streaming, keeps a dated sales table and running stock positions,
and answers the shop's questions: sales by day, month and year, best-selling
products, low stock and what to refill each month.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark's own
functions, so the same code runs on batch and on streaming DataFrames.
"""

__version__ = "0.1.0"
