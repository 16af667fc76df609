"""Finding licence notices by comparing passages with licence templates.

Both are normalised to lower-case words.  The measure is the Dice coefficient over sets of word bigrams.  Two sets
can only reach it if their sizes are close, so a passage meets the templates of fitting size through an
equi-join on the number of bigrams.  Only texts with one of the bigrams of which every notice holds at least one are
taken apart, and notices inside longer passages are found around them.  Everything is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_DICE = 0.8
OTHER = r"[^\p{L}\p{N}]"

# Short licence notices and the standard paragraphs of common licences, as published.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]


def words_of(text: Column) -> Column:
    """The lower-case words of a text."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), OTHER + "+", " ")), " ")


def word_pairs(words: Column) -> Column:
    """Neighbouring words in order; a single word counts as a pair with nothing."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(1))),
                      F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                      lambda a, b: F.concat_ws(" ", a, b))


def bigrams(text: Column) -> Column:
    """The set of neighbouring word pairs of a normalised text."""
    return F.array_distinct(word_pairs(words_of(text)))


def telling_bigrams(template: list[str], least: float) -> set[str]:
    """So many of a template's distinct bigrams that every passage with Dice >= ``least`` holds one of them.

    Such a passage shares at least d / (2 - d) of the template's bigrams, so it holds one of any larger rest.  The
    longest bigrams, which are rare in other texts, serve as that rest.
    """
    shared = math.ceil(least / (2 - least) * len(template) - 1e-9)
    return set(sorted(template, key=len, reverse=True)[:len(template) - shared + 1])


def holds_any(text: Column, pairs: set[str]) -> Column:
    """Whether a text holds one of the bigrams, whatever stands between the words."""
    found = "|".join(pair.replace(" ", OTHER + "+") for pair in sorted(pairs))
    return F.lower(text).rlike(rf"(?:^|{OTHER})(?:{found})(?:{OTHER}|$)")


def notices_inside(docs: DataFrame, templates: list[tuple[str, list[str], list[str]]], least: float) -> DataFrame | None:
    """doc_id, licence, dice and n, the number of separate runs of words as long as a template that reach ``least``.

    Templates are given as licence, words and distinct bigrams.  Their telling bigrams say where a run begins.
    """
    spark, marks = docs.sparkSession, []
    for licence, words, t in templates:
        telling = telling_bigrams(t, least)
        pairs = [" ".join(pair) for pair in zip(words, words[1:])]
        marks += [(pair, licence, t, place, len(words)) for place, pair in enumerate(pairs) if pair in telling]
    if not marks:
        return None
    found = sorted({mark[0] for mark in marks})
    known = spark.createDataFrame(marks, "pair string, licence string, t array<string>, place int, length int")
    places = F.filter(F.transform(word_pairs(F.col("words")), lambda pair, i: F.struct(i.alias("at"), pair.alias("pair"))),
                      lambda x: x["pair"].isin(found))
    start = F.greatest(F.col("hit.at") + 1 - F.col("place"), F.lit(1))
    shared = F.size(F.array_intersect("p", "t"))
    runs = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
            .select("doc_id", "row", "words", F.explode(places).alias("hit")).withColumn("pair", F.col("hit.pair"))
            .join(F.broadcast(known), "pair")  # a few hundred bigrams
            .select("doc_id", "row", "licence", "t", start.alias("start"), (start + F.col("length")).alias("end"),
                    F.array_distinct(word_pairs(F.slice("words", start, F.col("length")))).alias("p"))
            .withColumn("dice", 2 * shared / (F.size("p") + F.size("t"))).filter(F.col("dice") >= least))
    separate = F.aggregate(F.array_sort(F.collect_set(F.struct("start", "end"))), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                           lambda done, run: F.when(run["start"] >= done["end"], F.struct((done["n"] + 1).alias("n"), run["end"].alias("end")))
                           .otherwise(done))
    return runs.groupBy("doc_id", "row", "licence").agg(F.max("dice").alias("dice"), separate["n"].cast("long").alias("n")).drop("row")


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_DICE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, licence, dice (of the best passage) and passages, one row per document and licence found.

    Passages are the lines of a text, its paragraphs, which end at lines without more than comment marks, and runs of
    words inside them.  A run that is also a line or paragraph counts once.  Null and empty texts and an empty list of
    templates give no rows; repeated rows count together.  Other columns are ignored.
    """
    spark = docs.sparkSession
    given = spark.createDataFrame(templates, "licence string, template string").select(
        "licence", words_of(F.col("template")).alias("words"), bigrams(F.col("template")).alias("t"))
    told = [tuple(row) for row in given.collect()]
    telling = set().union(*(telling_bigrams(t, least) for _, _, t in told))
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter(
        holds_any(F.col("text"), telling) if telling else F.lit(False))
    # |A & B| <= min(|A|, |B|), so Dice >= d needs sizes within a factor of (2 - d) / d.
    factor = (2 - least) / least
    size = F.size("t")
    sizes = F.sequence(F.ceil(size / factor - 1e-9).cast("int"), F.floor(size * factor + 1e-9).cast("int"))
    known = given.select("licence", "t", F.explode(sizes).alias("n"))
    text = F.col("text")
    paragraphs = F.filter(F.split(text, r"\n[\s#/*;%!-]*\n"), lambda p: p.contains("\n"))
    passages = docs.select("doc_id", F.explode(F.concat(F.split(text, "\n"), paragraphs)).alias("passage"))
    shared = F.size(F.array_intersect("p", "t"))
    whole = (passages.filter(F.length(F.trim("passage")) > 0)
             .select("doc_id", bigrams(F.col("passage")).alias("p")).withColumn("n", F.size("p"))
             .join(F.broadcast(known), "n")
             .select("doc_id", "licence", (2 * shared / (F.size("p") + F.size("t"))).alias("dice")).filter(F.col("dice") >= least)
             .groupBy("doc_id", "licence").agg(F.max("dice").alias("dice"), F.count("*").alias("n")))
    inside = notices_inside(docs, told, least)
    found = whole.withColumn("whole", F.lit(True))
    if inside is not None:
        found = found.unionByName(inside.withColumn("whole", F.lit(False)))
    count = lambda kind: F.coalesce(F.sum(F.when(kind, F.col("n"))), F.lit(0))
    return found.groupBy("doc_id", "licence").agg(F.max("dice").alias("dice"),
                                                  F.greatest(count(F.col("whole")), count(~F.col("whole"))).alias("passages"))
