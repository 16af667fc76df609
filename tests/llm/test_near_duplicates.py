import random
import re

from censolake.llm.components import connected_components
from censolake.llm.near_duplicates import near_duplicates


def shingles(text, size):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    part = {i: i for i in sets}

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]):
                a, b = sorted((root(x), root(y)))
                part[b] = a
    return {i: (len(sets[i]), root(i)) for i in ids}


def sample(seed, size):
    """Invented texts: bases with edited copies, chains of small edits, a shared passage, and very short texts."""
    rng = random.Random(seed)
    word = lambda: f"W{rng.randint(0, 3000)}"
    common = " ".join(word() for _ in range(30))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 6, 25, 80, 300]))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy).swapcase() if rng.random() < 0.3 else " ".join(copy))
            if rng.random() < 0.5:
                base = copy
        texts.append(common + " " + " ".join(base[:20]))
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)] + [(1, None), (2, ""), (4, " \n"), (5, "one"), (7, "ONE"), (8, "two")]


def test_equals_brute_force(spark):
    for seed, size in ((1, 4), (2, 5)):
        rows = sample(seed, size)
        docs = spark.createDataFrame([(t, i, "k", 0) for i, t in rows], "text string, doc_id long, key string, part int")
        out = {r.doc_id: r for r in near_duplicates(docs, size).collect()}
        expected = brute_force(rows, size, 80)
        assert {i: (r.n_shingles, r.component_id) for i, r in out.items()} == expected
        assert all(r.kept == (i == r.component_id) for i, r in out.items())


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(4, "a b c d e f"), (4, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()) == [(3, 3), (4, 3), (4, 3)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (130, 129), (7, 6)]
    out = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert out == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 131)}, 6: 6, 7: 6}
