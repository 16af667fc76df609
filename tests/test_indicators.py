"""Indicator series and filled-in geography.  All records are made up for the tests."""

import json
from censolake.plans import dataset_jobs, file_jobs
from censolake.sources.tables import catalog_and_records

CATALOG = "source_id long, census string, module string, year int, table_name string, level string, period int, source_type string, origin_file string, " \
          "record_count long, field_count int, ingested_at timestamp"
RECORDS = "id long, source_id long, payload string, geo_key string, state string, municipality string"


def source(i, year, name, census="CNGE"):
    return (i, census, "agua", year, name, "", None, "DBF", name, 0, 0, None)


def test_stored_records_keep_their_geography(spark, sf0001):
    before = {r.id: r for r in catalog_and_records(spark, sf0001)[1].collect()}
    after = dataset_jobs.backfill_geography(spark, sf0001).collect()
    assert {r.id for r in after} == set(before)
    for r in after:
        stored = before[r.id]
        assert all(old in (None, new) for old, new in ((stored.geo_key, r.geo_key), (stored.state, r.state), (stored.municipality, r.municipality)))
        assert r.changed == ((stored.geo_key, stored.state, stored.municipality) != (r.geo_key, r.state, r.municipality))


def test_code_columns_stay_text(spark, sf0001):
    plain = {(r.path, r.member, r.row_no): {f.name: (f.kind, f.text) for f in r.fields} for r in file_jobs.read_legacy_csv(spark, sf0001).collect()}
    for columns in (None, [" FOLIO ", "clave"]):
        kept = {(r.path, r.member, r.row_no): r for r in file_jobs.ingest_csv_keep_codes(spark, sf0001, columns).collect()}
        assert set(kept) == set(plain)
        cells = [(name, value, plain[key][name]) for key, r in kept.items() for name, value in json.loads(r.payload).items()]
        is_code = lambda name: name in ("folio", "clave") if columns else name == "clave" or any(
            part in name for part in ("clave_geo", "cvegeo", "ub_geo"))
        assert all(value is None or isinstance(value, str) for name, value, _ in cells if is_code(name.strip().lower()))
        for name, value, (kind, text) in cells:
            if not is_code(name.strip().lower()):
                assert (value is None) == (kind == "null") and (kind != "int" or value == int(text)) and (kind != "string" or value == text)
    assert any(r.geo_key and r.geo_key.startswith("0") for r in file_jobs.ingest_csv_keep_codes(spark, sf0001).collect())
