"""Many small objects in a few large files per day, with an index of where each one lies."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.sinks.named_objects import export_joined_files, local_path

#: Objects that start within so many bytes of a day's data share a bundle; larger ones have their own.
BUNDLE_BYTES = 32 << 20
#: Parts of a day within which sizes are added up, so that a busy day isn't sorted in one task.
DAY_PARTS = 64
_READ_BYTES = 16 << 20


def plan_bundles(objects: DataFrame, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """``name``, ``content_type``, ``date``, ``bundle``, ``byte_offset``, ``size`` of every object.

    Bundles follow the UTC date of ``updated``.  Shared ones hold less than twice
    ``bundle_bytes``.  Null data counts as empty.
    """
    size = F.coalesce(F.octet_length("data"), F.lit(0)).cast("bigint")
    sized = (objects.select("name", "content_type", F.to_date("updated").alias("date"), size.alias("size"))
                    .withColumn("shared", F.when(F.col("size") <= bundle_bytes, F.col("size")).otherwise(0))
                    .withColumn("part", F.pmod(F.xxhash64("name"), F.lit(DAY_PARTS))))
    earlier = Window.unboundedPreceding, -1
    parts = (sized.groupBy("date", "part").agg(F.sum("shared").alias("total"))
                  .select(F.col("date").alias("day"), F.col("part").alias("day_part"), F.coalesce(F.sum("total").over(
                      Window.partitionBy("date").orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("before")))
    within = F.sum("shared").over(Window.partitionBy("date", "part").orderBy("name").rowsBetween(*earlier))
    placed = (sized.withColumn("within", F.coalesce(within, F.lit(0)))
                   .join(parts, F.col("date").eqNullSafe(F.col("day")) & (F.col("part") == F.col("day_part")))
                   .withColumn("start", F.col("before") + F.col("within")))
    number = F.lpad(F.floor(F.col("start") / bundle_bytes).cast("string"), 8, "0")
    file = F.when(F.col("size") > bundle_bytes, F.concat(F.lit("large-"), F.sha2("name", 256))).otherwise(
        F.concat(F.lit("shared-"), number))
    day = F.coalesce(F.col("date").cast("string"), F.lit("undated"))
    return (placed.withColumn("bundle", F.concat_ws("/", day, file))
                  .withColumn("byte_offset", F.col("start") - F.min("start").over(Window.partitionBy("bundle")))
                  .select("name", "content_type", "date", "bundle", "byte_offset", "size"))


def write_bundles(objects: DataFrame, index: DataFrame, root: str) -> None:
    """Writes the objects' data back to back into the files that ``index`` names below ``root``."""
    placed = objects.select("name", "data").join(index.select("name", "bundle", "byte_offset", "size"), "name")
    rows = (placed.repartition("bundle").sortWithinPartitions("bundle", "byte_offset", "size")
                  .select(F.col("bundle").alias("name"), F.coalesce("data", F.lit(b"")).alias("data")))
    export_joined_files(rows, root)


def _read_batches(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = list(zip(*(batch.column(c).to_pylist() for c in ("bundle", "byte_offset", "size"))))
        start, data, held = 0, [], 0
        for end, (bundle, offset, size) in enumerate(places, start=1):
            with open(os.path.join(root, bundle), "rb") as file:
                file.seek(offset)
                data.append(file.read(size))
            held += size
            if held >= _READ_BYTES or end == len(places):
                yield pa.RecordBatch.from_arrays([*batch.slice(start, end - start).columns, pa.array(data, pa.binary())],
                                                 [*batch.schema.names, "data"])
                start, data, held = end, [], 0


def read_bundled(index: DataFrame, root: str) -> DataFrame:
    """The rows of ``index`` with each object's ``data``; only its own bytes are read."""
    schema = ", ".join(f"{name} {kind}" for name, kind in index.dtypes)
    return index.mapInArrow(partial(_read_batches, root=local_path(root)), f"{schema}, data binary")
