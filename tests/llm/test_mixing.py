import random
import re

import pytest
from pyspark.sql import functions as F

from censolake.llm.mixing import mix_sources, source_targets


def targets(sizes, weights=(1, 2, 3)):
    """Share the total by weight and hand on what exceeds three times a source until nothing does."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + ([None] if None in sizes else [])
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    out, left, open_ = {}, sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    return out


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(2)
    for n in (1, 2, 5, 40):
        sizes = {f"s{i}é": rng.choice([0, 1, 5, 100, 10_000]) for i in range(n)} | {None: 7}
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r.source: r.target for r in rows} == pytest.approx(targets(sizes))


@pytest.mark.parametrize("together", [20_000, 5])
def test_sources_reach_their_targets(spark, together):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "c", None, "Ω"]), " ".join(["x"] * rng.randint(0, 60)), 1) for i in range(400)]
    rows += [(1000, "a", None, 1), (1001, "empty", " \n", 1), (5, rows[5][1], rows[5][2], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    out = mix_sources(docs, ordered_together=together).collect()
    assert len(out) == len(rows)
    assert sorted(out) == sorted(mix_sources(docs.repartition(7), ordered_together=together).collect())
    sizes = {}
    for _, source, text, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    expected = targets(sizes)
    for source in sizes:
        own = [r for r in out if r.source == source]
        assert own[0].source_size == sizes[source] and own[0].target == pytest.approx(expected[source])
        assert abs(sum(r.taken for r in own) - expected[source]) <= 1
    assert all(0 <= r.taken <= 3 * r.size for r in out)


def test_good_documents_come_first(spark):
    rows = [(i, "b", "word " * 10 if i % 2 else "$$$$ " * 10) for i in range(2000)] + [(9000, "a", "w " * 100)]
    out = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), weights=(1000, 1, 1))
    taken = {r[0]: r[1] for r in mix_sources(spark.createDataFrame(rows + [(i, "a", "w " * 10) for i in range(9001, 10000)],
             "doc_id long, source string, text string"), weights=(2, 1, 1)).filter("source = 'b'")
             .groupBy(F.col("doc_id") % 2).agg(F.sum("taken")).collect()}
    assert taken[1] > 2 * taken[0] and out.count() == 2001


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
