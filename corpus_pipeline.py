"""From raw documents to token ids: the stages of corpus preparation, in order.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``run`` writes every
stage's result as Parquet under the shared checkpoint folder and hands the stored copy
to the next stage, so a lost executor never costs more than one stage.

Stages keep all columns of the documents, whatever their names, and take nulls in any of
them. Each row is a document of its own: it is kept, dropped and repeated by its own number,
also where it has no doc_id or shares one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import jaccard, mixing, pieces, quality, secrets
from telemetra.llm.tables import free_name, numbered, read
from telemetra.session import workspace


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without any labelled document all stay."""
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").cast("int").alias("label")).dropna()
    if not docs.select("doc_id").join(labels, "doc_id", "left_semi").limit(1).count():
        return docs
    model = quality.train(docs, labels)
    name = free_name(docs, "quality_score")
    return quality.score(docs, model, name).filter(F.col(name) >= quality.ACCEPTED).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the first one stored."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    classes = jaccard.jaccard_join(rows.select(F.col(row).alias("doc_id"), "text"))
    copies = classes.filter("doc_id != class_id").select(F.col("doc_id").alias(row))
    return rows.join(copies, row, "left_anti").select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    cleaned = secrets.redact(docs, secrets.train())
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    taken = mixing.mix(rows.select(F.col(row).alias("doc_id"), "text", "source")).filter("passes > 0")
    passes = taken.select(F.col("doc_id").alias(row), F.explode(F.sequence(F.lit(1), F.col("passes").cast("int"))))
    return rows.join(passes.select(row), row).select(*docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every text."""
    return pieces.encoded(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("secret scans", remove_secrets),
    ("source mixing", mix_sources),
    ("piece encoding", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read(spark, folder, "documents")
    base = workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
