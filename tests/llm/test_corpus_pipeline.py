"""The pipeline from documents to sequences."""

from pyspark.sql import functions as F

import corpus_pipeline
from sheaf.llm.quality_rules import judge_documents


def test_stages(spark, data_root, tokenizer_file):
    folder = f"{data_root}/sf0.01"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), name.replace(" ", "_"))
        assert docs.columns == first.columns
        counts.append(docs.count())
    kept = judge_documents(first).where("kept").count()
    assert counts[0] == counts[1] == kept > counts[2] > counts[3] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == counts[3]
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] == 2048


def test_run_on_odd_rows(spark, data_root, tokenizer_file):
    assert corpus_pipeline.run(spark, f"{data_root}/odd").count() > 0


#: Names that the operators use for columns of their own.
CLASHING = "n_words string, item_ids string, n_lines string, kept_text string, keep string, component_id string, kept boolean, _row string"


def test_clashing_columns_and_odd_ids(spark, data_root, tokenizer_file):
    folder = f"{data_root}/sf0.001"
    usual = [r for r in spark.read.parquet(f"{folder}/documents.parquet").collect() if r.text and r.lang == "en"][:60]
    rows = [(r.doc_id, r.text, r.lang, r.n_chars, *"abcdef", True, "g") for r in usual]
    good, bad = rows[0][1], "bad " * 200
    extra = [(None, good + " without an id", "en", 1), (7000, bad, "en", 1), (7000, good[::-1], "en", 1), (7001, None, None, None), (7002, "", "en", 0)]
    twin = (7003, " ".join(f"twin{i} the of and" for i in range(60)), "en", 3)
    rows += [(*r, *"abcdef", True, "g") for r in [*extra, twin, twin]]
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, n_chars bigint, {CLASHING}")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema.names == docs.schema.names
        found = out.collect()
        assert found and all(tuple(r)[4:] == (*"abcdef", True, "g") for r in found), name
        texts = [r.text for r in found]
        if name == "quality rules":
            assert bad not in texts and None not in texts and "" not in texts
        if name == "near duplicates":
            assert texts.count(twin[1]) == 1 and {bad, good[::-1], None, ""} <= set(texts)
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), folder).count() == 0
