"""Partition helpers: spreading small scans and writing intermediate tables."""

from censolake.functions.partitions import materialize, spread


def test_spread_only_widens_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(0, 100, 1, cores * 2)
    assert spread(wide).rdd.getNumPartitions() == cores * 2
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(100))


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(50).selectExpr("id", "id * 2 AS twice")
    out = materialize(df, "test_table")
    assert sorted(tuple(r) for r in out.collect()) == [(i, 2 * i) for i in range(50)]
    assert "FileScan parquet" in out._jdf.queryExecution().executedPlan().toString()
