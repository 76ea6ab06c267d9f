"""The corpus pipeline and the decisions of its stages, on small corpora with planted documents."""

import pytest
from pyspark.sql import functions as F

from opsanalytics.llm import contamination, language, personal_data

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_spans_are_proposed_and_judged(spark):
    # All names and numbers are made up for the test.
    texts = {"call our office by phone: 030 1234 5678 today": "phone:26:39", "see 02 2026 10 11 12 in the log": "",
             "order 0123 4567 89 was sent": "", "please send an e-mail to jane.doe (at) web (dot) com": "email:25:52",
             "meet jane (at) the (dot) on the map": "", "or dial +49 30 1234567, order 0123 4567 89": "phone:8:22"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit("clash"))
    docs = docs.unionByName(docs.limit(2))
    got = sorted((r.doc_id, r.spans) for r in personal_data.personal_data_report(docs).collect())
    assert got == sorted([*enumerate(texts.values()), (0, texts[list(texts)[0]]), (1, "")])
    assert personal_data.personal_data_report(docs.limit(0)).count() == 0


def test_rare_and_regional_languages_stay(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").filter("n_chars > 200")
    rare = docs.filter("lang = 'es'").orderBy("doc_id").limit(4)
    regional = F.when(F.col("lang") == "en", F.when(F.col("doc_id") % 2 == 0, "en-GB").otherwise("EN_us")).otherwise(F.col("lang"))
    mixed = docs.filter("lang != 'es'").withColumn("lang", regional).unionByName(rare)
    assert language.keep_identified(mixed).count() == mixed.count()
    found = {r.doc_id: r.language for r in language.document_languages(mixed).collect()}
    assert {r.doc_id: found[r.doc_id] for r in rare.collect()} == {r.doc_id: "es" for r in rare.collect()}
    assert set(found.values()) <= {"de", "en", "es", "fr"}


def test_passages_are_removed_once_from_repeated_rows(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Start {passage} end"), (1, f"Start {passage} end"), (None, passage)], "doc_id long, text string")
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    got = [tuple(r) for r in contamination.remove_passages(docs, items).collect()]
    assert sorted(got, key=str) == [(1, "Start           end"), (1, "Start           end"), (None, passage)]


def test_pipeline_drops_planted_documents_and_keeps_clean_ones(spark, sf, tmp_path):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    passage = spark.read.parquet(f"{sf}/benchmark.parquet").filter("length(text) > 200").orderBy("item_id").first().text
    # Made-up documents: two copies, a benchmark passage, letters without sense, a phone number, and dates that look like one.
    story = "The harbour master counted every boat before the storm and wrote the names of their owners into a long green book. " * 3
    planted = [(-1, story), (-2, story), (-3, "Read this first. " + passage), (-4, "xq zvk wjq pfx kqz vvx jqh zxw qkj " * 12),
               (-5, "Please call Ana on +49 30 1234567 when the ferry from the northern island has reached the town in the evening."),
               (-6, "The log of the old lighthouse says that at 02 2026 10 11 12 the lamp was lit again by the keeper and her son."), (-7, None)]
    rows = spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in planted], docs.schema)
    docs.unionByName(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{sf}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept, stages = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        kept.write.parquet(str(tmp_path / name))
        kept = spark.read.parquet(str(tmp_path / name))
        stages[name] = {r.doc_id: r.text for r in kept.collect() if r.doc_id < 0}
        assert kept.columns == docs.columns
    assert -4 not in stages["language"] and {-1, -2, -3, -5, -6} <= stages["language"].keys()
    assert len({-1, -2} & stages["near_duplicates"].keys()) == 1 and {-3, -5, -6} <= stages["near_duplicates"].keys()
    assert -3 not in stages["benchmark"] and {-5, -6} <= stages["benchmark"].keys()
    assert "+49" not in stages["personal_data"][-5] and stages["personal_data"][-6] == dict(planted)[-6]
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.count() == kept.count() and {r.doc_id for r in tokens.select("doc_id").collect()} >= {-5, -6}
    assert tokens.filter("doc_id = -6").first().n_tokens > 0
