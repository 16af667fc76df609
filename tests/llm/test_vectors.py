"""Inner products and whitening compared with plain numpy over all rows."""

import os

import numpy as np

from censolake.llm import jobs
from censolake.llm.inner_products import largest_products
from censolake.llm.vectors import fixed_point
from censolake.llm.whitening import whiten

ODD = [(2000, None), (2010, []), (2020, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2030, [float("nan")] * 6), (2040, [1.0]), (2050, [float("inf")] + [1.0] * 5),
       (None, [1.0] * 6)]


def table_of(spark, vectors):
    return spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<double>, x int")


def products(vectors, k, step):
    ids, x = np.array(list(vectors)), np.array(list(vectors.values()))
    out = {}
    for i, y in zip(ids, x):
        if i % step == 0:
            score = x @ y
            out[int(i)] = [(int(ids[j]), int(score[j])) for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_components_become_whole_steps(spark):
    table = table_of(spark, [(1, [0.5, -0.01, 0.0, 1.0, 0.249, -1.0]), (2, [0.0] * 6), *ODD])
    assert sorted((r.id, r.x) for r in fixed_point(table, 4).collect()) == [(1, [2, -1, 0, 4, 0, -4]), (2, [0] * 6)]


def test_largest_products(spark):
    rng = np.random.default_rng(2)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(2500, 6)) * rng.uniform(0.2, 2, size=(2500, 1)))}
    vectors |= {i: vectors[7] for i in range(3000, 3100)} | {4000: [0.0] * 6}
    table = table_of(spark, [*vectors.items(), *ODD, (0, vectors[0])])
    whole = {i: np.floor(8 * np.array(v)).astype(int) for i, v in vectors.items()}
    assert found(largest_products(fixed_point(table, 8), "id % 20 = 0", 12)) == products(whole, 12, 20)
    few = fixed_point(table.filter("vec_id in (0, 5, 20)"), 8)
    assert {q: len(x) for q, x in found(largest_products(few, "id % 20 = 0")).items()} == {0: 2, 20: 2}
    assert largest_products(few, "id < 0").count() == largest_products(few.limit(0), "id = 0").count() == 0


def test_stored_vectors(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = spark.read.parquet(folder + "/embeddings.parquet").collect()
    vectors = {r.vec_id: np.floor(64 * np.array(r.embedding)).astype(int) for r in rows if r.embedding and None not in r.embedding}
    assert found(jobs.largest_inner_products(spark, folder)) == products(vectors, 20, 20)


def whitened(x, weights, k):
    n, mean = weights.sum(), weights @ x / weights.sum()
    covariance = (x - mean).T @ ((x - mean) * weights[:, None]) / n
    variance, axes = np.linalg.eigh(covariance)
    return (x - mean) @ axes[:, ::-1][:, :k] / np.sqrt(variance[::-1][:k]), variance[::-1][:k] / variance.sum()


def test_whitening(spark):
    rng = np.random.default_rng(4)
    vectors = {i: (v * [9, 5, 3, 2, 1, 0.5]).tolist() for i, v in enumerate(rng.normal(size=(400, 6)))} | {i: [1.0] * 6 for i in range(1000, 1200)}
    table = fixed_point(table_of(spark, [*vectors.items(), *ODD, (0, vectors[0])]), 256)
    every = np.array([np.floor(256 * np.array(v)).astype(int) for v in [*vectors.values(), vectors[0]]])
    x, place, copies = np.unique(every, axis=0, return_inverse=True, return_counts=True)
    for weigh in (False, True):
        rows = whiten(table, 3, weigh).collect()
        weights = copies if weigh else np.ones_like(copies)
        n, sums = int(weights.sum()), weights @ x
        expected, explained = whitened(x, weights, 3)
        assert len(rows) == 3 * len(every)
        numbers = dict(zip(vectors, place))
        for r in rows:
            own = numbers[r.vec_id]
            assert (r.n, int(r.deviation)) == (n, int(((n * x[own] - sums) ** 2).sum()))
            assert abs(abs(r.whitened) - abs(expected[own, r.component - 1])) < 1e-9
            assert abs(r.explained - explained[r.component - 1]) < 1e-12 and r.identity_error < 1e-9


def test_whitening_of_few_vectors(spark):
    line = fixed_point(table_of(spark, [(1, [0.0, 1.0]), (2, [1.0, 3.0]), (3, [1.0, 3.0])]), 1)
    assert sorted((r.vec_id, r.component, r.n, int(r.deviation), round(abs(r.whitened), 9), round(r.explained, 9)) for r in whiten(line).collect()) == [
        (i, 1, 2, 5, 1.0, 1.0) for i in (1, 2, 3)]
    assert whiten(line.filter("id > 1")).count() == whiten(line.limit(0)).count() == 0


def test_sums_beyond_64_bits(spark):
    far = fixed_point(table_of(spark, [(1, [3e9, 0.0]), (2, [-3e9, 1.0])]), 1)
    assert {int(r.deviation) for r in whiten(far).collect()} == {36 * 10**18 + 1}
