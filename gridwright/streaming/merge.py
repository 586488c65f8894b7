"""Merge helpers shared by the streaming sinks: read touched partitions, materialize, overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridwright.session import shared_dir
from gridwright.sources.sinks import path_exists, replace_periods_write


def read_touched(spark: SparkSession, path: str, ddl: str, part: str, keys: DataFrame) -> DataFrame:
    """Stored rows of the partitions named in `keys` (an empty frame when nothing is stored yet).

    The semi join on the partition column lets dynamic partition pruning skip the
    partitions a micro-batch does not touch.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], ddl)
    stored = spark.read.schema(ddl).parquet(path)
    return stored.join(keys.select(part).distinct(), part, "left_semi")


def overwrite_partitions(merged: DataFrame, path: str, part: str) -> None:
    """Materialize `merged` (it reads the partitions it replaces), then overwrite those partitions.

    The reliable checkpoint writes the merged rows to the shared checkpoint folder and
    cuts their lineage to the target files before the target is overwritten.
    """
    shared_dir(merged.sparkSession)
    replace_periods_write(merged.checkpoint(eager=True), path, part)
