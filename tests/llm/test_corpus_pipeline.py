"""The corpus pipeline on odd tables: empty, with null and blank texts, and with clashing names."""

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def written(spark, folder, documents):
    tables = {
        "documents": documents,
        "labels": spark.createDataFrame([(1, 1, 0), (2, 0, 1)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, "one two three four five six seven"), (2, None)], "item_id long, text string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_no_documents_give_none(spark, tmp_path):
    result = corpus_pipeline.run(spark, written(spark, tmp_path, spark.createDataFrame([], DOCUMENTS)))
    assert result.collect() == [] and result.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]


def test_odd_documents_and_column_names(spark, tmp_path):
    texts = [None, "", " ", "the river runs past the old mill and the bridge", "we say one two three four five six seven here", "write to made.up@mail.example now please"]
    rows = [(i, t, None if i == 3 else "en", None if i == 4 else "web", 0) for i, t in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[3]], DOCUMENTS)
    odd = documents.selectExpr("*", "'x' AS `a.b`", "1 AS part", "2 AS row", "3 AS bits", "4 AS `row_key`", "5 AS `taken`", "6 AS body")
    result = corpus_pipeline.run(spark, written(spark, tmp_path, odd))
    kept = {r["doc_id"]: r for r in result.collect()}
    assert "a.b" in result.columns and all(r["a.b"] == "x" and r["row"] == 2 for r in kept.values())
    assert set(kept) <= {0, 3, 5} and 3 in kept
    assert kept[3]["text"] == texts[3]
    if 5 in kept:
        assert kept[5]["text"] == "write to [email] now please"
