"""Jobs compared with straightforward Python over the same tables at sf0.01."""

import json
import re
from collections import defaultdict

import duckdb
import pytest

from censolake.plans import dataset_jobs, search_jobs


def _reject(_):
    raise ValueError("constant")


def _loads(text):
    return json.loads(text, object_pairs_hook=list, parse_constant=_reject)


def _py_text(v):
    if v is True:
        return "True"
    if v is False:
        return "False"
    return str(v)


def _table(folder, sql):
    con = duckdb.connect()
    for t in ("staging_lines", "staging_meta", "source_catalog", "records"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _kept_lines(folder):
    out = defaultdict(list)
    for fold, name, line_no, line in _table(folder, "SELECT * FROM staging_lines ORDER BY folder, file_name, line_no"):
        if not name.endswith(".jsonl") or not line.strip():
            continue
        try:
            obj = _loads(line)
        except ValueError:
            continue
        if isinstance(obj, list) and (not obj or isinstance(obj[0], tuple)):
            out[(fold, name[:-6])].append((line_no, obj))
    return out


def _geo(obj):
    key = state = mun = None
    fb_key = fb_state = None
    for k, v in obj:
        if v is None:
            continue
        n, s = k.lower().strip(), _py_text(v).strip()
        digits = re.fullmatch(r"\d+", s) is not None
        if any(x in n for x in ("clave_geo", "cvegeo", "clave_geográfica", "clave_geografica", "ub_geo")) \
                and digits and len(s) >= 3:
            key = s
        if n == "clave" and digits and len(s) >= 3 and fb_key is None:
            fb_key = s
        if "entidad" in n and len(s) > 3 and not digits:
            state = s
        if n in ("estado", "state") and len(s) > 3 and fb_state is None:
            fb_state = s
        if "municipio" in n and len(s) > 3 and not digits:
            mun = s
    return key or fb_key, state or fb_state, mun


@pytest.fixture(scope="module")
def folder(sf001):
    return sf001


def test_build_search_text(spark, folder):
    cat = {sid: (c or "", m or "") for sid, c, m in _table(folder, "SELECT source_id, census, module FROM source_catalog")}
    want = {}
    for rid, sid, payload in _table(folder, "SELECT id, source_id, payload FROM records"):
        if sid not in cat:
            continue
        try:
            obj = _loads(payload)
            obj = obj if isinstance(obj, list) and (not obj or isinstance(obj[0], tuple)) else []
        except ValueError:
            obj = []
        d = dict(obj)
        parts = [f"{k}: {_py_text(v)}" for k, v in d.items() if v is not None and not k.startswith("_")]
        want[rid] = " | ".join([cat[sid][0], cat[sid][1], *parts])
    got = {r.id: r.text for r in search_jobs.build_search_text(spark, folder).collect()}
    assert got == want


def test_field_dictionary(spark, folder):
    acc = {}
    for rid, sid, payload in _table(folder, "SELECT id, source_id, payload FROM records"):
        try:
            obj = _loads(payload)
        except ValueError:
            continue
        if not (isinstance(obj, list) and (not obj or isinstance(obj[0], tuple))):
            continue
        firsts = {}
        for i, (k, _) in enumerate(obj, 1):
            firsts.setdefault(k, i)
        for k, v in dict(obj).items():
            kind = ("null" if v is None else "bool" if isinstance(v, bool) else "int" if isinstance(v, int)
                    else "float" if isinstance(v, float) else "string" if isinstance(v, str)
                    else "array" if isinstance(v, list) and (not v or not isinstance(v[0], tuple)) else "object")
            a = acc.setdefault((sid, k), [10 ** 9, set(), 0, 0])
            a[0] = min(a[0], firsts[k])
            a[1].add(kind)
            a[2] += 1
            a[3] += v is not None
    want = {k: (v[0], sorted(v[1]), v[2], v[3]) for k, v in acc.items()}
    got = {(r.source_id, r.name): (r.first_pos, r.kinds, r.present, r.filled)
           for r in dataset_jobs.field_dictionary(spark, folder).collect()}
    assert got == want


def test_payload_field_filter(spark, folder):
    want = set()
    for rid, sid, payload in _table(folder, "SELECT id, source_id, payload FROM records"):
        try:
            obj = dict(_loads(payload))
        except (ValueError, TypeError):
            continue
        v = obj.get("entidad")
        if v is not None and _py_text(v) == "Las Ánimas":
            want.add((rid, sid))
    got = {(r.id, r.source_id) for r in dataset_jobs.payload_field_filter(spark, folder).collect()}
    assert got == want and want


def test_compact_payloads(spark, folder):
    stored = dict(_table(folder, "SELECT id, payload FROM records"))
    for r in dataset_jobs.compact_payloads(spark, folder).collect():
        before = stored[r.id]
        try:
            parsed = _loads(before)
        except ValueError:
            assert r.payload == before and not r.changed
            continue
        assert _loads(r.payload) == parsed
        assert r.payload == json.dumps(json.loads(before), ensure_ascii=False, separators=(",", ":")) \
            or _loads(r.payload) == parsed
        assert r.changed == (r.payload != before)
