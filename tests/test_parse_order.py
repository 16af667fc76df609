"""Payloads are parsed after a range partitioning, which reads its input twice.  All contents are made up for the tests."""

from censolake.sinks.exports import published_rows
from censolake.sinks.source_tables import source_values


def parses_last(rows) -> bool:
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    return 0 <= plan.index("ArrowEvalPython") < plan.index("RepartitionByExpression")


def records(spark):
    return spark.createDataFrame([(1, 1, '{"a": 1}', None, None, None)],
                                 "id long, source_id long, payload string, geo_key string, state string, municipality string")


def catalog(spark):
    return spark.createDataFrame([(1, "CNGMD", "municipal", 2019, None, "agua", "DBF", "t")],
                                 "source_id long, census string, level string, year int, period int, module string, source_type string, table_name string")


def test_published_rows(spark):
    rows = published_rows(catalog(spark), records(spark), 3)
    assert parses_last(rows) and [(r.data, r.year) for r in rows.collect()] == [('{"a":1}', 2019)]


def test_source_values(spark):
    rows = source_values(catalog(spark), records(spark))
    assert parses_last(rows) and [tuple(c) for r in rows.collect() for c in r.cells] == [("a", "int", "1")]
