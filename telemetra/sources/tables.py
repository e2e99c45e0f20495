"""Path-addressed tables: batch and streaming reads, appends and overwrites.

Parquet is the default format; any format Spark can load by name (Delta
with its package installed, for example) is selected with ``fmt``.
Timestamps are written as microsecond ``TIMESTAMP_MICROS`` so that Parquet
row-group statistics can skip data on time filters.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from telemetra.functions.timeutil import utc_date


# Event tables (bronze, silver) are partitioned by the UTC date of their
# event time, so that time-range reads, retention and reprocessing touch only
# the days involved. Rows without an event time go to the NULL partition.
EVENT_DATE = "event_date"


def event_table(path: str, fmt: str = "parquet") -> "Table":
    """A bronze or silver table partitioned by ``event_date``."""
    return Table(path, fmt, (EVENT_DATE,))


def with_event_date(df: DataFrame) -> DataFrame:
    """``df`` with its ``event_date`` partition column."""
    return df.withColumn(EVENT_DATE, utc_date(df["event_time"]))


def by_event_date(df: DataFrame) -> DataFrame:
    """``with_event_date``, with each day's rows gathered into few files.

    Spark splits a day that is too large for one task.
    """
    return with_event_date(df).hint("rebalance", EVENT_DATE)


def read_events(spark: SparkSession, table: "Table", schema: T.StructType | str | None = None) -> DataFrame:
    """An event table without its partition columns."""
    return table.read(spark, schema).drop(EVENT_DATE, "run")


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Table:
    """A table at ``path`` in format ``fmt``, optionally partitioned."""

    path: str
    fmt: str = "parquet"
    partition_by: tuple[str, ...] = ()

    def read(self, spark: SparkSession, schema: T.StructType | str | None = None) -> DataFrame:
        reader = spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path)

    def read_stream(self, spark: SparkSession, schema: T.StructType | str | None = None, **options: str) -> DataFrame:
        """Tail the table: its current rows first, then each new append.

        File formats need the schema up front; it is never inferred.
        """
        reader = spark.readStream.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load(self.path)

    def _writer(self, df: DataFrame, mode: str):
        writer = df.write.format(self.fmt).mode(mode)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        return writer

    def append(self, df: DataFrame) -> None:
        self._writer(df, "append").save(self.path)

    def has_stream_log(self, spark: SparkSession) -> bool:
        """Whether a stream's file sink writes this table and keeps its log there."""
        log = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path, "_spark_metadata")
        return log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(log)

    def overwrite(self, df: DataFrame) -> None:
        """Replace every row and the schema.

        Refuses a table that a stream writes: without its log, later rows of the stream
        could not be read. Its metrics are corrected by ``plans.corrections`` instead.
        """
        if self.has_stream_log(df.sparkSession):
            raise ValueError(f"a stream writes {self.path}: correct it instead of overwriting it")
        writer = self._writer(df, "overwrite").option("partitionOverwriteMode", "static")
        if self.fmt == "delta":
            writer = writer.option("overwriteSchema", "true")
        writer.save(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Replace only the partitions that ``df`` has rows for."""
        if not self.partition_by:
            raise ValueError("replace_partitions needs a partitioned table")
        self._writer(df, "overwrite").option("partitionOverwriteMode", "dynamic").save(self.path)

    def read_if_present(self, spark: SparkSession, schema: T.StructType | str | None = None) -> DataFrame | None:
        """The table, or None when nothing has been written at ``path`` yet."""
        try:
            df = self.read(spark, schema)
            df.schema
            return df
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise


def swap_partitions(spark: SparkSession, table: Table, schema: T.StructType, values: Sequence[tuple], rows: DataFrame) -> None:
    """Replace partitions of a table with ``rows``, which may be read from it.

    ``values`` has a value for each partition column, for every partition to replace.
    ``rows`` belong to these partitions only; those left without any row are emptied. They
    are computed twice, so store them first when that is costly. New files take the place
    of the old ones when all are written.
    """
    filled = {tuple(r) for r in rows.select(*table.partition_by).distinct().collect()}
    table.replace_partitions(rows.select(*schema.fieldNames()))
    empty = [v for v in values if v not in filled]
    if empty:
        empty_partitions(spark, table, schema, empty)


def empty_partitions(spark: SparkSession, table: Table, schema: T.StructType, values: Sequence[tuple]) -> None:
    """Remove every row of the partitions ``values``, which have a value for each partition column."""
    name = f"telemetra_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema if f.name not in table.partition_by)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {table.fmt} PARTITIONED BY ({', '.join(table.partition_by)}) LOCATION '{table.path}'")
    try:
        for partition in values:
            named = zip(table.partition_by, partition, strict=True)
            where = ", ".join(f"{column} = NULL" if value is None else f"{column} = '{value}'" for column, value in named)
            spark.sql(f"INSERT OVERWRITE {name} PARTITION ({where}) SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
