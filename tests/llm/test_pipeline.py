"""The corpus pipeline on a small folder of tables with nulls and repeated rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_one_of_each_group(spark, tmp_path):
    text = "\n".join(" ".join(f"word{i}x{j}" for j in range(12)) for i in range(10))
    other = "\n".join(" ".join(f"other{i}y{j}" for j in range(12)) for i in range(10))
    item = " ".join(f"item{i}" for i in range(30))
    rows = [(1, text, "en", 1), (2, text, "en", 1), (3, other, None, 1), (4, other + "\n" + item, "en", 1), (5, None, "en", 1), (6, "few words", "en", 1),
            (None, other.upper(), "de", None), (7, item + " " + other.replace("y", "z"), "en", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, spans int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {1, 3} <= ids and not ids & {5, 6, 7}
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in encoded} == ids and {r.doc_id: r.decoded for r in encoded}[1] == text
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
