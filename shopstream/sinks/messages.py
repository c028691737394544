"""Publishing sale lines as messages on the sales topic.

Each sale line becomes one keyless message whose value is UTF-8 JSON text
(``shopstream.functions.messages.encode_sale_messages``). The whole set is
sent as one distributed write, with no per-message pacing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.functions.messages import encode_sale_messages


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Needs the ``spark-sql-kafka`` package on the classpath."""

    bootstrap_servers: str
    topic: str
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class FileTopic:
    """A folder of Parquet files with the broker's record columns.

    Records get the topic name, the writing task's partition number and an
    offset that rises within that partition, as a broker would assign;
    ``shopstream.sources.messages.FileSource`` reads them back as a feed.
    """

    folder: str
    topic: str = "sales"

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.MESSAGES).parquet(self.folder)


def publish_sales(sales: DataFrame, target: KafkaTopic | FileTopic) -> None:
    """Send one message per sale line, without a key."""
    encoded = encode_sale_messages(sales)
    if isinstance(target, KafkaTopic):
        (
            encoded.select(F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target.bootstrap_servers)
            .option("topic", target.topic)
            .options(**target.options)
            .save()
        )
        return
    records = encoded.select(
        F.lit(target.topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.col("value").cast("binary").alias("value"),
    )
    records.write.mode("append").parquet(target.folder)
