"""The stages of corpus preparation on a small made-up corpus with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus import sentence

_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, passes string, quality_score string, taken_id string"


def test_stages_keep_clean_documents_once_and_their_columns(spark, tmp_path):
    pick = random.Random(12)
    good = [" ".join(sentence(pick, 60)) for _ in range(40)]
    junk = [" %% ".join(sentence(pick, 60)) for _ in range(40)]
    # A made-up credential, not a real one.
    good[30] = f'{good[30]} set token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" here'
    rows = [(i, t) for i, t in enumerate(good + junk)]
    rows += [(0, good[0]), (100, good[1]), (101, good[2] + " more"), (None, good[3]), (102, None), (103, "")]
    # Two texts share an id, and only the first one is a copy; one text without id is a copy, the other is not.
    alone, nameless = (" ".join(sentence(pick, 60)) for _ in range(2))
    rows += [(99, good[5] + " more"), (99, alone), (None, nameless)]
    made = [(i, t, None, "s" if i else None, 1, "a", None, "b") for i, t in rows]
    docs = spark.createDataFrame(made, _SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    accepted = corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path)).cache()
    ids = [r["doc_id"] for r in accepted.collect()]
    assert set(range(40)) <= set(ids) and not set(range(40, 80)) & set(ids) and ids.count(0) == 2
    single = corpus_pipeline.keep_one_of_each_group(spark, accepted, str(tmp_path)).cache()
    kept = [r["doc_id"] for r in single.collect()]
    texts = [r["text"] for r in single.filter("length(text) > 0").collect()]
    assert len(texts) == len(set(texts)) == 42 and {*good, alone, nameless} == set(texts)
    cleaned = corpus_pipeline.remove_secrets(spark, single, str(tmp_path)).cache()
    assert cleaned.count() == len(kept)
    assert cleaned.filter("doc_id = 30 AND text LIKE '%[secret]%' AND n_chars = length(text)").count() == 1
    mixed = corpus_pipeline.mix_sources(spark, cleaned, str(tmp_path))
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id").count().filter("count > 3").count() == 0

    done = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert len(done) == mixed.count() and done["lossless"].all() and (done["passes"] == "a").all()


def test_without_labels_all_documents_stay(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    spark.createDataFrame([(7, 1, 0), (1, None, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path)).count() == 2


def test_documents_without_id_are_mixed_each_on_its_own(spark):
    sizes = {"a": 3, "b": 200, None: 40}
    docs = spark.createDataFrame([(None, f"{source}{n} w w", source) for source, count in sizes.items() for n in range(count)], "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").groupBy("source", "text").count().toPandas()
    assert mixed["count"].max() <= 3 and abs(mixed["count"].sum() - sum(sizes.values())) <= len(sizes)
