"""Topic sources.

Jobs consume topic records with the columns ``topic``, ``kafka_partition``,
``kafka_offset``, ``kafka_ts`` (broker time, i.e. arrival), ``msg_key`` and
``value`` (text). ``read_kafka`` reads them from a broker through Spark's
Kafka source; ``read_topic_replay`` reads the same records from a folder of
Parquet files (a recorded topic).
Offsets of both live in the streaming checkpoint, so a restarted job resumes
where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

TOPIC_SCHEMA = ("topic STRING, kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, "
                "msg_key STRING, value STRING")
VEHICLE_TOPIC_SCHEMA = ("topic STRING, kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, "
                        "value STRING")


def decode_kafka(raw: DataFrame) -> DataFrame:
    """Kafka source rows (binary key and value) to topic records."""
    return raw.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Stream a Kafka topic as topic records (needs Spark's Kafka connector on
    the classpath). Consumer progress is kept in the query checkpoint, not in a
    consumer group."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return decode_kafka(reader.load())


def read_topic_replay(spark: SparkSession, folder: str, schema: str = TOPIC_SCHEMA,
                      files_per_batch: int | None = None) -> DataFrame:
    """Stream recorded topic records from Parquet files in ``folder``. A
    micro-batch takes all new files, or at most the next ``files_per_batch`` by
    modification time."""
    return limited(spark.readStream.schema(schema), files_per_batch).parquet(folder)


def limited(reader: DataStreamReader, files_per_batch: int | None) -> DataStreamReader:
    """A file stream with at most so many files in a micro-batch, if given."""
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader
