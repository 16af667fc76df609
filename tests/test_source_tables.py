"""Typed tables per source.  All records are made up for the tests."""

import json

from censolake.plans import dataset_jobs
from censolake.sinks.source_tables import publish_source_tables
from censolake.sources.tables import catalog_and_records

CATALOG = "source_id long, table_name string"
RECORDS = "id long, source_id long, payload string"


def published(spark, out):
    """Rows of every source as dicts by member name."""
    found = {}
    for r in spark.read.parquet(f"{out}/columns").collect():
        table = spark.read.parquet(r.folder)
        for row in table.collect():
            found.setdefault(r.source_id, {}).setdefault(row.id, {})[r.name] = row[r.column]
    return found


def test_types_codes_and_names(spark, tmp_path):
    payloads = [
        (1, 1, '{"total": 1, "Total": "01", "id": true, "x": 1.5, "mixed": 1, "code": " N/D ", "a b.(c)": null, "": 2}'),
        (2, 1, '{"total": " *** ", "Total": "NS", "id": false, "x": 2, "mixed": "a", "list": [1, 2], "total": 7}'),
        (3, 1, '{"big": 9223372036854775808, "id": null, "total": "NS"}'), (4, 1, '[1]'), (5, 1, '{"broken'),
        (6, 2, '{"total": 3, "total": "N/D"}'), (7, 3, '{"total": 3}'), (8, 3, '{}'), (9, 99, '{"orphan": 1}'),
    ]
    catalog, records = spark.createDataFrame([(i, "t") for i in (1, 2, 3, 4, 4)], CATALOG), spark.createDataFrame(payloads, RECORDS)
    for _ in range(2):
        out = publish_source_tables(catalog, records, str(tmp_path))
        assert {(r.source_id, r.name): (r.type, r.filled, r.missing) for r in out.collect()} == {
            (1, "total"): ("bigint", 2, 1), (1, "Total"): ("string", 1, 1), (1, "id"): ("boolean", 2, 0), (1, "x"): ("double", 2, 0),
            (1, "mixed"): ("string", 2, 0), (1, "code"): ("string", 0, 1), (1, "a b.(c)"): ("string", 0, 0), (1, ""): ("bigint", 1, 0),
            (1, "list"): ("string", 1, 0), (1, "big"): ("double", 1, 0), (2, "total"): ("string", 0, 1), (3, "total"): ("bigint", 1, 0)}
        tables = published(spark, tmp_path)
        assert {k: v for k, v in tables[1][1].items() if v is not None} == {
            "total": 1, "Total": "01", "id": True, "x": 1.5, "mixed": "1", "": 2}
        assert {k: v for k, v in tables[1][2].items() if v is not None} == {"total": 7, "id": False, "x": 2.0, "mixed": "a", "list": "[1,2]"}
        assert {k: v for k, v in tables[1][3].items() if v is not None} == {"big": 2.0**63}
        assert tables[2] == {6: {"total": None}} and tables[3] == {7: {"total": 3}, 8: {"total": None}}
        # A later publication leaves nothing of this one.
        assert publish_source_tables(catalog.filter("source_id = 3"), records, str(tmp_path)).count() == 1
        assert published(spark, tmp_path) == {3: {7: {"total": 3}, 8: {"total": None}}}
    assert publish_source_tables(catalog, records.limit(0), str(tmp_path)).count() == 0


def test_stored_sources(spark, sf0001):
    out = {(r.source_id, r.name): r for r in dataset_jobs.publish_source_tables(spark, sf0001).collect()}
    catalog, records = catalog_and_records(spark, sf0001)
    known, kinds, missing = {r.source_id for r in catalog.collect()}, {}, {}
    for r in records.collect():
        try:
            found = json.loads(r.payload)
        except ValueError:
            continue
        for name, value in found.items() if r.source_id in known else ():
            code = isinstance(value, str) and value.strip() in ("***", "N/D", "NS")
            missing[r.source_id, name] = missing.get((r.source_id, name), 0) + code
            kinds.setdefault((r.source_id, name), []).extend([] if code or value is None else [type(value)])
    names = {(bool,): "boolean", (int,): "bigint", (float,): "double", (float, int): "double"}
    assert {k: (r.type, r.filled, r.missing) for k, r in out.items()} == {
        k: (names.get(tuple(sorted(set(v), key=lambda t: t.__name__)), "string"), len(v), missing[k]) for k, v in kinds.items()}
