"""The corpus pipeline on rows that repeat, share or lack a doc_id."""

import random

import corpus_pipeline


def test_rows_are_judged_by_themselves(spark, tmp_path):
    rng = random.Random(4)

    def text():
        return " ".join("".join(rng.choices("aeiostlnr", k=5)) for _ in range(60))

    repeated, leaked, clean, copied, unnamed, item = (text() for _ in range(6))
    leaked = f"{leaked} {item}"
    others = [(i, text()) for i in range(100, 140)]
    rows = [(1, repeated), (1, repeated), (1, repeated), (2, leaked), (2, clean), (3, copied), (4, copied), (4, unnamed),
            (None, text()), (None, text()), *others]
    docs = spark.createDataFrame([(i, t, "x", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == [*docs.columns, "shard", "slot"]
    want = [(1, repeated), (2, clean), (3, copied), (4, unnamed), rows[8], rows[9], *others]
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(want, key=str)
