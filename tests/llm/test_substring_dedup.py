import random
import re

import pytest

from censolake.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    """Kept words per document by comparing every window with every earlier document."""
    words = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][p:p + window]), i)
    kept = {}
    for i, w in words.items():
        gone = set()
        for p in range(len(w) - window + 1):
            if first[tuple(w[p:p + window])] < i:
                gone |= set(range(p, p + window))
        kept[i] = [x for k, x in enumerate(w) if k not in gone]
    return kept


def sample(seed):
    """Invented texts that share passages, hold runs of one word, and mix white space."""
    rng = random.Random(seed)
    vocabulary = ["a", "bé", "c d", "e", "word", "x"] + [f"w{i}" for i in range(40)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(5, 60))] for _ in range(6)] + [["a"] * 30]
    rows = []
    for i in range(60):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages)[rng.randint(0, 4):] if rng.random() < 0.6 else \
                [rng.choice(vocabulary) for _ in range(rng.randint(1, 20))]
        rows.append((i * 7 % 61, "".join(w + rng.choice([" ", "\n", "\t ", "  "]) for w in words)))
    return rows + [(100, None), (101, ""), (102, "  \n"), (103, "one two"), (104, rows[3][1]), (105, rows[3][1])]


@pytest.mark.parametrize("max_sent", [1_000_000, 0])
def test_equals_brute_force(spark, max_sent):
    rows = sample(1)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n_words int, hash string")
    out = {r.doc_id: r for r in remove_repeats(docs, 13, max_sent=max_sent).collect()}
    expected = brute_force(rows, 13)
    assert len(out) == len(rows)
    assert any(r.n_removed for r in out.values())
    for i, text in rows:
        assert WORD.findall(out[i].text or "") == expected[i]
        assert out[i].n_words == len(WORD.findall(text or ""))
        assert out[i].n_removed == out[i].n_words - len(expected[i])
    assert out[100].text is None and out[102].text == "  \n"


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows_keep_each_other(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    out = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect())
    assert out == [(0, 0), (1, 0), (1, 0), (2, 20)]
