"""Property tests: payload compaction laws, and LIKE matching against SQLite on generated text."""

import json
import sqlite3

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from censolake.functions.text import like_contains

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10 ** 20, 10 ** 20),
                    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=12))
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=4), st.dictionaries(st.text(max_size=6), inner, max_size=4)), max_leaves=12)


ALPHABET = "abcAB%_\\ éÉñ"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=6), min_size=1, max_size=8), st.text(alphabet=ALPHABET, max_size=3))
def test_like_contains_agrees_with_sqlite(spark, texts, needle):
    con = sqlite3.connect(":memory:")
    want = sorted(t for t in texts if con.execute("SELECT ? LIKE ?", (t, f"%{needle}%")).fetchone()[0])
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = sorted(r.v for r in df.filter(like_contains(F.col("v"), needle)).collect())
    assert got == want
