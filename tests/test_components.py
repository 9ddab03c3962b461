from wikisift.operators.components import component_labels
from wikisift.sources import lake


def test_long_path_takes_few_rounds(spark, monkeypatch):
    n = 64  # a path through 1, n, n - 1, ..., 2 is the slowest for plain label spreading
    path = [1, *range(n, 1, -1)]
    edges = spark.createDataFrame([*zip(path, path[1:]), (100, 101), (200, 200), (None, 5)], "a long, b long")
    rounds = []
    checkpoint = type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda df, *a: rounds.append(1) or checkpoint(df, *a))
    got = dict(map(tuple, component_labels(edges).collect()))
    assert got == {**dict.fromkeys(path, 1), 100: 100, 101: 100, 200: 200}
    assert len(rounds) < 20


def test_no_edges(spark):
    assert component_labels(spark.createDataFrame([], "a long, b long")).count() == 0


def test_leftover_staging_folder_is_not_read(spark, tmp_path):
    root = str(tmp_path / "t")
    lake.write_table(spark.range(3), f"{root}/batch_id=2")
    lake.write_table(spark.range(5), f"{root}/batch_id=10")
    spark.range(7).write.parquet(f"{root}/_staging-abc")  # as a stopped job leaves it
    rows = spark.read.parquet(root)
    assert rows.count() == 8 and dict(rows.dtypes)["batch_id"] == "int"
