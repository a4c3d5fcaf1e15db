"""All pipeline stages over small documents."""

import corpus_pipeline
from tests.llm.test_corpus import made_up_texts

from tideflow.llm.frames import stored


def run(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_stages_take_effect(spark, corpus, tmp_path):
    """Insults go, a shared line stays once, one of each group of copies stays."""
    insults = [(2000 + i, text, "en", "src1", len(text), "id", "size", "count", toxic) for i, text, toxic in made_up_texts(400)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, id string, size string, count string, toxic int"
    scored = spark.createDataFrame(insults, schema)
    labels = scored.select("doc_id", scored.toxic.cast("int").alias("quality"), "toxic").where("doc_id < 2300")
    docs = corpus.unionByName(scored.drop("toxic"))
    docs = docs.unionByName(docs.where("doc_id = 2001").selectExpr("doc_id + 1000 AS doc_id", *docs.columns[1:]))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stored(stage(spark, docs, str(tmp_path)), "kept")
    kept = {r.doc_id for r in docs.collect()}
    clean = {i for i, *_, toxic in insults if not toxic}
    assert not kept & {i for i, *_, toxic in insults if toxic}
    # Of three copies the lines stay in the last one; the others are left empty, as are more documents.
    assert clean - {2001} <= kept and len(kept & {2001, 3001}) == 1 and 6 in kept
    for _, stage in corpus_pipeline.STAGES[3:]:
        docs = stage(spark, docs, str(tmp_path))
    packed = {r.doc_id for r in docs.collect()}
    assert packed <= kept and len(packed) > 50  # sources above their target give up documents


def test_stages_keep_columns(spark, corpus, tmp_path):
    scored = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 40, 2)], "doc_id long, toxic int")
    scored.withColumn("quality", scored.toxic).write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, corpus, str(tmp_path)).columns == corpus.columns


def test_no_documents(spark, empty, tmp_path):
    assert run(spark, tmp_path, empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")) == []
