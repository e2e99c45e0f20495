"""Reading source tables, and telling their rows and columns apart."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import materialize, workspace


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def numbered(rows: DataFrame, name: str = "row") -> DataFrame:
    """``rows`` stored with a number each, so that repeated ids and missing ones do no harm."""
    return materialize(rows.withColumn(name, F.monotonically_increasing_id()))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back.

    For loops of many rounds: a checkpoint hands on what the optimizer has inferred about
    its columns, which can double with every round.
    """
    path = workspace(df.sparkSession, "rounds")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Every query run inside removes its shuffle files when it ends.

    For jobs of many steps that store what they go on with: otherwise the shuffles of all
    steps stay on the executors' disks until the driver happens to collect garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
