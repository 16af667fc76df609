"""LIKE matching, accent folding and tokens, checked against SQLite's own behaviour."""

import random
import sqlite3

import pyarrow as pa
from pyspark.sql import functions as F

from censolake.functions.text import like_contains, tokens, tokens_py, tokens_together

VALUES = ["México", "MEXICO", "mexico", "Méx", "a%b", "a_b", "axb", "back\\slash", None, "Ojo de Agua", "ÁGUA"]
NEEDLES = ["méx", "MÉX", "mex", "%", "a_b", "\\", "agua", "Á", "o d"]


def test_like_contains_matches_sqlite(spark):
    con = sqlite3.connect(":memory:")
    df = spark.createDataFrame([(v,) for v in VALUES], "v string")
    for needle in NEEDLES:
        want = sorted(v for v in VALUES if v is not None and
                      con.execute("SELECT ? LIKE ?", (v, f"%{needle}%")).fetchone()[0])
        got = sorted(r.v for r in df.filter(like_contains(F.col("v"), needle)).collect())
        assert got == want, needle


def test_tokens_fold_case_and_single_accents(spark):
    text = "Niño ÁGUA_potable: 95.2 | São Paulo ß æ ø"
    want = ["nino", "agua", "potable", "95", "2", "sao", "paulo", "ß", "æ", "ø"]
    assert tokens_py(text) == want
    got = spark.createDataFrame([(text,)], "t string").select(tokens(F.col("t")).alias("k")).first().k
    assert got == want


def test_tokens_match_sqlite_unicode61():
    con = sqlite3.connect(":memory:")
    con.execute("CREATE VIRTUAL TABLE v USING fts5(t)")
    con.execute("CREATE VIRTUAL TABLE vv USING fts5vocab(v, 'instance')")
    samples = ["Valle de Méxitla", "Cañada Real | ENTIDAD: Las Ánimas", "über vial", "Año 2019_x.y",
               "Straße æble øre", "Personal adscrito | Total: 4"]
    for s in samples:
        con.execute("DELETE FROM v")
        con.execute("INSERT INTO v VALUES (?)", (s,))
        want = [t for t, in con.execute("SELECT term FROM vv ORDER BY offset")]
        assert tokens_py(s) == want, s


def test_texts_tokenised_together_keep_their_own_tokens():
    chance = random.Random(1)
    for _ in range(500):
        texts = [None, *("".join(chance.choices("aB_ 1\0\n.ÑáİΣσςß中—\u0301²½𝔸😀é", k=chance.randrange(9))) for _ in range(chance.randrange(5)))]
        found, sizes = tokens_together(pa.array(texts, pa.string()))
        want = [tokens_py(text) for text in texts]
        assert found.to_pylist() == sum(want, []) and sizes.tolist() == [len(tokens) for tokens in want], texts
    assert [len(part) for part in tokens_together(pa.array([], pa.string()))] == [0, 0]
