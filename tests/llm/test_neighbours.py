import os

import numpy as np

from censolake.llm.neighbours import hilbert_keys, nearest_neighbours


def brute_force(vectors, k, step):
    """Nearest ids per query by comparing it with every usable vector."""
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids], dtype=np.float64)
    out = {}
    for i, y in zip(ids, x):
        if i % step == 0:
            distance = np.sqrt(((x - y) ** 2).sum(axis=1))
            order = [j for j in np.lexsort((ids, distance)) if ids[j] != i][:k]
            out[int(i)] = [(int(ids[j]), round(float(distance[j]), 9)) for j in order]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
        assert r.rank == len(out[r.query_id])
    return out


def test_neighbouring_keys_are_neighbouring_cells():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(5)
    vectors = {int(i): rng.normal(size=6).round(1).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(1000, 1040)}
    odd = [(2000, None), (2010, [0.0] * 6), (2020, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2030, [float("nan")] * 6), (2040, [1.0]),
           (2050, [float("inf")] + [1.0] * 5)]
    table = spark.createDataFrame([(i, v, 1) for i, v in [*vectors.items(), *odd, (0, vectors[0])]], "vec_id long, embedding array<double>, ids int")
    assert found(nearest_neighbours(table, "id % 10 = 0")) == brute_force(vectors, 10, 10)
    few = table.filter("vec_id in (0, 5, 10)")
    assert {q: len(x) for q, x in found(nearest_neighbours(few, "id % 10 = 0")).items()} == {0: 2, 10: 2}
    assert nearest_neighbours(table.limit(0), "id % 10 = 0").count() == 0


def test_recall_on_stored_vectors(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    vectors = {r.vec_id: r.embedding for r in table.collect() if r.embedding}
    out = found(nearest_neighbours(table, "id % 100 = 0", stretch=128))
    expected = brute_force(vectors, 10, 100)
    hits = [len({i for i, _ in out[q]} & {i for i, _ in expected[q]}) for q in expected]
    assert sum(hits) >= 0.9 * sum(len(x) for x in expected.values())


def test_neighbours_outside_the_own_stretches_are_found(spark):
    rng = np.random.default_rng(8)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(3000, 12)))}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    assert found(nearest_neighbours(table, "id % 50 = 0", orderings=1, stretch=16)) == brute_force(vectors, 10, 50)
