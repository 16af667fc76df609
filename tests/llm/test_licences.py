import re

from censolake.llm.licences import TEMPLATES, find_licences


def pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i:i + 2]) for i in range(max(len(words) - 1, 1))}


def test_equals_brute_force(spark):
    mit, gpl = TEMPLATES[3][1], TEMPLATES[7][1]
    texts = [(1, "Some prose.\nReleased under the MIT license\nmore"), (2, mit), (3, "Intro\n\n" + mit.replace(", ", ",\n") + "\n\nend"),
             (4, gpl.upper().replace("PROGRAM", "library")), (5, None), (6, ""), (7, "\n \n"), (8, "license"),
             (9, "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0."), (10, "Licensed to be wed in version two"), (8, "x y z")]
    out = find_licences(spark.createDataFrame([(i, t, 0, "n") for i, t in texts], "doc_id long, text string, n int, licence string"))
    expected = {}
    for i, text in texts:
        for passage in (text or "").split("\n") + [p for p in re.split(r"\n\s*\n", text or "") if "\n" in p]:
            for name, template in TEMPLATES:
                a, b = pairs(passage), pairs(template)
                dice = 2 * len(a & b) / (len(a) + len(b))
                if passage.strip() and dice >= 0.8:
                    expected[i, name] = max(dice, expected.get((i, name), 0))
    assert {(r.doc_id, r.licence): round(r.dice, 9) for r in out.collect()} == {k: round(v, 9) for k, v in expected.items()}
    assert {k[0] for k in expected} >= {1, 2, 3, 4, 9}


def test_notices_inside_longer_passages(spark):
    mit = TEMPLATES[3][1].replace("software and ", "software and\n# ").replace("including ", "including\n# ")
    texts = [(1, "This small tool was written in spring. Released under the MIT License. Ask us for help at any time."),
             (2, f"# Copyright (c) the authors\n#\n# {mit}\n#\n# The above notice shall be included in all copies.\nimport os"),
             (3, "We like it. Licensed under CC BY 4.0. So is the next: licensed under CC BY 4.0, as we said."), (4, "under the sea, a license")]
    out = {(r.doc_id, r.licence): (r.dice, r.passages) for r in find_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert out == {(1, "MIT"): (1.0, 1), (2, "MIT"): (1.0, 1), (3, "CC-BY-4.0"): (1.0, 2)}


def test_empty_inputs(spark):
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert find_licences(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), []).count() == 0


def test_templates_of_one_word_and_of_none(spark):
    texts = spark.createDataFrame([(1, "Copyright\nUNLICENSE"), (2, "unlicense this"), (3, "see below\n---\nend"), (4, "plain")], "doc_id long, text string")
    out = find_licences(texts, [("Unlicense", "Unlicense."), ("rule", "***")])
    assert {(r.doc_id, r.licence, r.dice, r.passages) for r in out.collect()} == {(1, "Unlicense", 1.0, 1), (3, "rule", 1.0, 1)}


def test_only_texts_with_a_telling_bigram_are_taken_apart(spark):
    found = find_licences(spark.createDataFrame([(1, "a b")], "doc_id long, text string").repartition(2))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2  # once for lines and paragraphs, once for runs of words inside them
