"""Text, Parquet-topic and Avro sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.avro_codec import avro_blocks
from feedlake.sinks.named_objects import export_joined_files, is_mounted

# Spark's built-in Avro file format, addressed by class name so that it
# loads without the external package alias.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_text(df: DataFrame, column: str, folder: str, mode: str = "overwrite") -> None:
    """One line per row of ``column``, in no particular order."""
    df.select(F.col(column).alias("value")).write.mode(mode).option("lineSep", "\n").text(folder)


def write_topic(envelopes: DataFrame, folder: str) -> None:
    """Appends envelopes (message_id, publish_time, data) to a topic folder."""
    envelopes.select("message_id", "publish_time", "data").write.mode("append").parquet(folder)


def write_avro(df: DataFrame, folder: str, schema_json: str, records_per_file: int = 1,
               mode: str = "overwrite") -> None:
    """Uncompressed Avro containers with the given record schema, whose fields are numbers and texts.

    Hadoop starts two processes for each file that it writes to a mounted folder.
    Containers go there directly, after an empty one that tells the schema even if
    there are no rows.
    """
    if is_mounted(folder) and records_per_file > 0 and mode != "ignore":
        _write_avro(df.limit(0), folder, schema_json, records_per_file, mode)
        export_joined_files(avro_blocks(df, schema_json, records_per_file), folder)
    else:
        _write_avro(df, folder, schema_json, records_per_file, mode)


def _write_avro(df: DataFrame, folder: str, schema_json: str, records_per_file: int, mode: str) -> None:
    (df.write.format(AVRO_FORMAT).mode(mode)
       .option("avroSchema", schema_json)
       .option("compression", "uncompressed")
       .option("maxRecordsPerFile", int(records_per_file))
       .save(folder))


def read_avro(spark: SparkSession, folder: str, schema_json: str | None = None) -> DataFrame:
    """Avro files of ``folder`` as a table, optionally with a reader schema."""
    reader = spark.read.format(AVRO_FORMAT)
    if schema_json:
        reader = reader.option("avroSchema", schema_json)
    return reader.load(folder)
