"""Repairing conversations whose turns are missing, empty, repeated, cut off or out of order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censolake.functions.partitions import python_tasks
from censolake.llm import edit_paths as edits
from censolake.llm.common import arrow_map, lists, row_numbers, stored

SPACES = " \t\n\x0b\x0c\r"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "places array<long>, roles array<int>")


def _marked(ordered: DataFrame) -> DataFrame:
    """conv_id, turn, place, copies and code (role and fault) of every turn, without its text."""
    seen = ordered.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("first"))
    role = F.coalesce(*(F.when(F.startswith("role", F.lit(letter)), kind) for letter, kind in
                        (("s", edits.SYSTEM), ("u", edits.USER), ("a", edits.ASSISTANT))), F.lit(edits.OTHER))
    fault = (F.when(F.col("last") == "", edits.BLANK).when(F.col("place") > F.col("first"), edits.DUPLICATE)
             .when(~F.col("last").isin(*".!?"), edits.TRUNCATED).otherwise(edits.FINE))
    return ordered.drop("text").join(seen, ["conv_id", "role", "digest"]).select(
        "conv_id", "turn", "place", "copies", (role + 4 * fault).cast("int").alias("code"))


def _plan(batch: pa.RecordBatch) -> dict:
    """Counts, audit and repaired turns of whole conversations.

    Repaired turns are the places of the turns they come from (-1: new) and their new roles (0: as before, 1: user, 2: assistant).
    """
    turns = batch.column("turns")
    found, rows = turns.flatten(), np.concatenate(([0], np.cumsum(turns.value_lengths().to_numpy())))
    place, copies, code = (found.field(name).to_numpy() for name in ("place", "copies", "code"))
    # Copies beyond the first repeat it, if it isn't blank.
    source = np.repeat(np.arange(len(place)), copies)
    again = np.append(False, source[1:] == source[:-1])[:len(source)]
    starts = np.concatenate(([0], np.cumsum(copies)))[rows]
    role, fault = code[source] % 4, code[source] // 4
    fault = np.where(again & (fault != edits.BLANK), edits.DUPLICATE, fault)
    owner, n = row_numbers(starts), len(starts) - 1
    count = lambda mask, of=owner: np.bincount(of[mask], minlength=n)
    legal = np.isin(role[:-1] * 4 + role[1:], [edits.SYSTEM * 4 + edits.USER, edits.USER * 4 + edits.ASSISTANT, edits.ASSISTANT * 4 + edits.USER])

    cost, edit, ends = edits.least_audits(role, fault, starts)
    letters = edits.LETTERS[edit].tobytes().decode("ascii")
    of = row_numbers(ends)
    turn = np.cumsum(edit != edits.INSERT) - 1  # an insertion repeats the number before it, which isn't used
    stays = edit != edits.DELETE
    of, edit, turn = of[stays], edit[stays], turn[stays]
    begins = np.searchsorted(of, np.arange(n + 1))
    number = np.arange(len(of)) - begins[of]
    with_system = np.zeros(n, dtype=np.int64)
    opening = (number == 0) & (edit == edits.KEEP)
    with_system[of[opening]] = role[turn[opening]] == edits.SYSTEM
    new_role = np.where(edit == edits.KEEP, 0, 1 + (number - with_system[of]) % 2)
    new_place = np.where(edit == edits.INSERT, -1, place[source[turn]] if len(source) else -1)
    return {"conv_id": batch.column("conv_id"), "gaps": batch.column("gaps"),
            **{name: count(fault == kind) for name, kind in (("blank", edits.BLANK), ("duplicate", edits.DUPLICATE), ("truncated", edits.TRUNCATED))},
            "illegal": count((owner[1:] == owner[:-1]) & ~legal, owner[1:]), "cost": cost,
            "audit": [letters[a:b] for a, b in zip(ends[:-1], ends[1:])],
            "places": lists(new_place, begins), "roles": lists(new_role.astype(np.int32), begins)}


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the repaired turns: conv_id, number (from 0), role and text.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.  Turns count in the order of ``turn`` (nulls first), role
    and text; a null role or text is one space, and rows without conv_id are left out.  Faults of a turn, of which the first counts:
    blank text, role and text as in an earlier turn (duplicate), and text that doesn't end with a full stop, exclamation or question
    mark (truncated).  Repaired conversations have an optional system turn and then pairs of a user and an assistant turn, or nothing.

    The report has conv_id, gaps (turn numbers missing between the smallest and the largest), blank, duplicate, truncated,
    illegal (neighbours other than system-user, user-assistant and assistant-user), cost and audit: one letter per edit, Keep, Rename the
    role, Delete (always for blank and duplicate turns) or Insert an empty turn.  Keeping is free, renaming and inserting cost 2, deleting
    3, and a truncated turn that stays 1 more.  Of the cheapest repairs the one whose audit sorts first is taken.

    An audit is one string, so the turns of a conversation meet in one task, but as a few numbers each, without their texts.
    """
    whole = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))).filter("conv_id is not null")
    order = ["conv_id", "turn", "role", "text"]
    ordered = stored(whole.groupBy(*order).agg(F.count("*").alias("copies"))
                     .repartitionByRange(python_tasks(turns.sparkSession), *order).sortWithinPartitions(*order)
                     .withColumns({"place": F.monotonically_increasing_id(), "digest": F.sha2("text", 256),
                                   "last": F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)}), "ordered_turns")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    chats = _marked(ordered).groupBy("conv_id").agg(
        gaps.alias("gaps"), F.array_sort(F.collect_list(F.struct("place", "copies", "code"))).alias("turns"))
    solved = stored(arrow_map(chats, _plan, REPORT), "repair_plans")

    planned = solved.select("conv_id", F.posexplode(F.arrays_zip("places", "roles")).alias("number", "edit")).select(
        "conv_id", "number", F.col("edit.places").alias("place"),
        F.when(F.col("edit.roles") == 1, "user").when(F.col("edit.roles") == 2, "assistant").alias("new_role"))
    kept = planned.join(ordered.select("place", "role", "text"), "place").withColumn("role", F.coalesce("new_role", "role"))
    added = planned.filter("place < 0").withColumns({"role": F.col("new_role"), "text": F.lit("")})
    columns = ["conv_id", "number", "role", "text"]
    return solved.drop("places", "roles"), kept.select(*columns).union(added.select(*columns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its ``role:text`` lines in order of ``number``; texts stream by, however long a conversation is."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        row = lambda: pa.RecordBatch.from_pydict({"conv_id": [current], "sha256": [state.hexdigest()]})
        for batch in batches:
            for name, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
                if state is not None and name == current:
                    state.update(b"\n")
                else:
                    if state is not None:
                        yield row()
                    current, state = name, hashlib.sha256()
                state.update(line.as_buffer())
        if state is not None:
            yield row()

    lines = turns.select("conv_id", "number", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition(python_tasks(turns.sparkSession), "conv_id").sortWithinPartitions("conv_id", "number")
            .select("conv_id", "line").mapInArrow(digest, "conv_id long, sha256 string"))
