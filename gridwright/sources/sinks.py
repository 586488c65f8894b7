"""Writers of the warehouse: period-replacing fact loads, versioned and numbered versions of tables.

Fact tables are Parquet partitioned by period.  A batch load overwrites exactly the
periods present in the batch (dynamic partition overwrite); other periods are not
touched, an empty batch changes nothing and reloading the same batch gives the same
table.  A failed write leaves the previous partitions in place, because new files are
staged and only moved into place when the job commits.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def replace_periods_write(batch: DataFrame, path: str, period: str = "period") -> None:
    """Load a batch into a period-partitioned table, replacing only the periods it holds."""
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(period).parquet(path))


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Partitioned writes of up to `folders` values keep a file open for each, instead of sorting all rows of a task."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, folders)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_partitioned(spark: SparkSession, path: str, ddl: str, columns: list[str]) -> DataFrame:
    """Read a period-partitioned table with its declared schema (no partition type inference)."""
    return spark.read.schema(ddl).parquet(path).select(*columns)


def _versions(spark: SparkSession, base: str, prefix: str, marker: str | None = None) -> list[int]:
    """Numbers of the folders <prefix><n> under `base`, or of those that hold `marker`."""
    if not path_exists(spark, base):
        return []
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(base)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.listStatus(jvm_path) if s.isDirectory()]
    return [int(p.getName()[len(prefix):]) for p in found
            if p.getName().startswith(prefix) and p.getName()[len(prefix):].isdigit()
            and (marker is None or fs.exists(spark._jvm.org.apache.hadoop.fs.Path(p, marker)))]


def next_version(spark: SparkSession, base: str, prefix: str = "v=") -> int:
    """The next number for a version under `base`, unfinished ones counted."""
    return max(_versions(spark, base, prefix), default=0) + 1


def latest_version(spark: SparkSession, base: str, prefix: str = "v=", marker: str = "_SUCCESS") -> int | None:
    """Number of the newest version under `base` that holds `marker`, the file written last."""
    return max(_versions(spark, base, prefix, marker), default=None)


def next_version_path(spark: SparkSession, base: str) -> str:
    """Path of the next numbered version under `base` (v=1, v=2, ...)."""
    return f"{base}/v={next_version(spark, base)}"


def latest_version_path(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> str | None:
    """Path of the newest version under `base` that holds `marker`."""
    number = latest_version(spark, base, marker=marker)
    return None if number is None else f"{base}/v={number}"


def jdbc_append(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                batch_size: int = 500) -> None:
    """Append rows to a relational table in batches of `batch_size` (NULL stays NULL)."""
    props = dict(properties or {})
    df.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=props)


def jdbc_read(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a relational table, split into ranges of `partition_column` when given."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
