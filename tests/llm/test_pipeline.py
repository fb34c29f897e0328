"""The whole pipeline on made-up documents, each with one known fault."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.cases import edited, prose

PASSAGE = prose(900, 70)
QUESTION = "Maria buys 12 apples and gives 5 apples to Peter. How many apples does Maria have left after 3 days?"


def documents():
    rows = [(n, prose(n, 120)) for n in range(30)]
    rows += [(100 + n, edited(prose(7, 120), n, 2)) for n in range(5)]
    rows += [(200 + n, f"{prose(300 + n, 50)} {PASSAGE} {prose(400 + n, 50)}") for n in range(4)]
    rows += [(500, f"{prose(500, 60)} {QUESTION}"), (501, None), (502, "123 --- 456"), (503, "文字" * 50)]
    return [(k, t, "en" if k < 503 else None, "src", len(t or "")) for k, t in rows]


def test_each_stage_takes_out_its_faults(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(documents(), schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {k for k, *_ in documents()}
    gone = [{501, 502, 503}, {100, 101, 102, 103, 104}, set(), {500}, set()]
    for (_, stage), out in zip(corpus_pipeline.STAGES, gone, strict=True):
        columns = docs.columns
        docs = stage(spark, docs, scratch).cache()
        kept -= out
        assert {r.doc_id for r in docs.select("doc_id").collect()} == kept
        if stage is not corpus_pipeline.encode_texts:
            assert docs.columns == columns
        if stage is corpus_pipeline.cut_repeated_passages:
            texts = {r.doc_id: r.text for r in docs.collect()}
            assert all(PASSAGE[20:-20] not in t for t in texts.values())
            assert all(texts[n] == prose(n, 120) for n in range(30))
    assert docs.columns == ["doc_id", "lang", "source", "ids"]


def test_texts_too_short_to_tell_a_language_stay(spark, scratch):
    rows = [*documents(), (600, "Re.", "en", "src", 3), (601, "A.", None, "src", 2), (602, "1.", "en", "src", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.identify_languages(spark, docs, scratch).where("doc_id >= 500").collect()}
    assert kept == {500: "en", 600: "en", 601: None}


def test_extra_columns_with_names_that_stages_use(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = spark.createDataFrame(documents(), schema)
    extra = {c: F.lit(f"own {c}") for c in ("score", "lang_pred", "id", "unit", "row", "component_id", "band", "item_id")}
    docs = rows.withColumns(extra)
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).cache()
        assert docs.columns == [*rows.columns, *extra]
        assert {tuple(r) for r in docs.select(*extra).distinct().collect()} == {tuple(f"own {c}" for c in extra)}
    assert corpus_pipeline.encode_texts(spark, docs, scratch).count() == docs.count() > 0


def test_empty_tables(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
