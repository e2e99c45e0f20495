"""Connected components of rows that share groups, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.session import materialize


def components(members: DataFrame) -> DataFrame:
    """Smallest id reachable from each id over shared groups: (id, component).

    ``members`` has the columns ``id`` and ``group`` (one row per membership). Each
    pass gives every group its smallest label and every id the smallest label of its
    groups, then follows labels to their own label, which halves long chains. A group
    is only ever reduced by a mergeable minimum and joined to one small row, so a
    group that holds most rows is spread over tasks.
    """
    members = materialize(members.select("id", "group").dropna().distinct())
    labels = materialize(members.select("id").distinct().withColumn("component", F.col("id")))
    while True:
        smallest = materialize(
            members.join(labels, "id").groupBy("group").agg(F.min("component").alias("reached"))
        )
        nearer = materialize(members.join(smallest, "group").groupBy("id").agg(F.min("reached").alias("near")))
        parents = nearer.select(F.col("id").alias("near"), F.col("near").alias("further"))
        jumped = nearer.join(parents, "near", "left").select(
            "id", F.least("near", F.coalesce("further", "near")).alias("next")
        )
        moved = materialize(
            jumped.join(labels, "id").select("id", F.col("next").alias("component"), (F.col("next") < F.col("component")).alias("moved"))
        )
        labels = moved.select("id", "component")
        if not moved.filter("moved").limit(1).count():
            return labels
