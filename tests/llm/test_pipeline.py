import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == before


def test_repeated_and_missing_ids_lose_and_add_no_document(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    # Made up for the test: every document twice with its id and once without.
    odd = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType)))
    stages = dict(corpus_pipeline.STAGES)

    def copies(rows):
        return {r["text"]: r["count"] for r in rows.groupBy("text").count().collect()}

    for name in ("language", "quality"):
        kept = copies(stages[name](spark, odd, root))
        assert kept and kept.items() <= copies(odd).items()
    assert stages["near_duplicates"](spark, odd, root).count() == stages["near_duplicates"](spark, docs, root).count()
    assert stages["repeated_passages"](spark, odd, root).count() == odd.count()


def test_the_language_stage_drops_documents_of_other_languages(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("row_id", F.lit("own"))
    kept = dict(corpus_pipeline.STAGES)["language"](spark, docs, root)
    assert kept.columns == docs.columns and kept.where("row_id = 'own'").count() == kept.count()
    counts = {row["lang"]: row["count"] for row in kept.groupBy("lang").count().collect()}
    before = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    assert counts["en"] > 0.98 * before["en"]
    assert sum(n for lang, n in counts.items() if lang != "en") <= 0.02 * sum(before.values())
