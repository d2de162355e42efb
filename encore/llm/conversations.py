"""Repairing the structure of conversations: who speaks when, and turns that are blank, doubled or cut off.

The turns of a conversation are read in order twice. First only short marks
of them, from which the cheapest repair follows; then their texts, to which it
is applied. Texts are passed on as they come, so a long conversation costs
time but no memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.auction_path import MUST_GO, cheapest_edits
from encore.llm.text_maps import bound_batches

SPACE = r"\x20\x09-\x0D"
#: The fields of a repair besides conv_id.
REPAIR = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
SPEAKERS = ("user", "assistant")
LEGAL = {"su", "ua", "au"}


def _turns(rows: DataFrame) -> DataFrame:
    """``rows`` with nulls in role and text as one space, and the ``mark`` that tells equal turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).withColumn(
        "mark", F.md5(F.concat("role", F.lit("\n"), "text")))


def _is_blank(text: Column) -> Column:
    return ~F.rlike(text, F.lit(f"[^{SPACE}]"))


def _is_cut_off(text: Column) -> Column:
    return ~F.rlike(text, F.lit(rf"[.!?][{SPACE}]*\z"))


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its marks in order."""

    def repair(conv: object) -> tuple:
        roles = [initial if initial in ("s", "u", "a") else "x" for initial in initials]
        codes = "".join(MUST_GO if f in ("b", "d") else r.upper() if f == "t" else r for r, f in zip(roles, faults))
        illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
        known = [t for t in turns if t is not None]
        gaps = known[-1] - known[0] + 1 - len(known) if known else 0
        return (conv, gaps, *[faults.count(f) for f in "bdt"], illegal, *cheapest_edits(codes))

    conv, started = None, False
    initials, faults, turns, seen = [], [], [], set()
    for batch in batches:
        done = []
        for of, turn, initial, fault, mark in zip(*batch.to_pydict().values()):
            if started and of != conv:
                done.append(repair(conv))
                initials, faults, turns, seen = [], [], [], set()
            conv, started = of, True
            initials.append(initial)
            faults.append("d" if fault != "b" and mark in seen else fault)
            seen.add(mark)
            if not turns or turns[-1] != turn:
                turns.append(turn)
        yield _batch(done, batch.schema.field(0).type)
    if started:
        yield _batch([repair(conv)], batch.schema.field(0).type)


def _batch(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    names = ["conv_id", *[f.split()[0] for f in REPAIR.split(", ")]]
    types = [conv_type, *[pa.int64()] * 6, pa.string()]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def plan_repairs(rows: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of every conversation in ``rows`` (conv_id, turn, role, text).

    Turns are taken in order of ``turn``, nulls first; equal numbers by a hash
    of role and text. Nulls in role and text count as one space. Returns one
    row per conv_id: ``gaps`` (numbers missing between its turns), its turns by
    first fault (``blank``, ``duplicate`` of an earlier one, ``truncated``: no
    sentence end), ``illegal`` (neighbours whose roles can't follow each
    other), and the ``cost`` and letters (``audit``) of the repair, see
    ``cheapest_edits``. Blank and duplicate turns are always deleted. An empty
    table gives no rows.
    """
    turns = _turns(rows)
    fault = F.when(_is_blank(F.col("text")), "b").when(_is_cut_off(F.col("text")), "t").otherwise("")
    marks = turns.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"), "mark")
    in_order = marks.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "mark")
    return in_order.mapInArrow(_repairs, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {REPAIR}")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns, from each conversation's edits followed by its turns in order."""
    # The letters of the current conversation, how many were read, its turns so far, and who speaks next.
    edits, at, place, due = "", 0, 0, 0
    for batch in batches:
        out = []
        for conv, audit, role, text in zip(*batch.to_pydict().values()):
            if audit is not None:
                edits, at, place, due = audit, 0, 0, 0
            else:
                edit = edits[at]
                at += 1
                if edit != "D":
                    out.append((conv, place, role if edit == "K" else SPEAKERS[due], text))
                    place += 1
                    if edit == "R" or role[:1] != "s":
                        due = 1 - due
            while edits[at : at + 1] == "I":
                out.append((conv, place, SPEAKERS[due], ""))
                at, place, due = at + 1, place + 1, 1 - due
        types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()]
        columns = zip(*out) if out else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "place", "role", "text"])


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns of ``rows`` after the ``repairs`` planned for them, numbered from 0.

    Each conversation's turns come together and in order, as ``conversation_digests`` needs them.
    """
    bound_batches(rows.sparkSession)
    none = F.lit(None).cast("string")
    plans = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), none.alias("mark"), "audit", none.alias("role"), none.alias("text"))
    turns = _turns(rows).select("conv_id", F.lit(1).alias("kind"), "turn", "mark", none.alias("audit"), "role", "text")
    in_order = plans.unionByName(turns).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "mark")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return in_order.select("conv_id", "audit", "role", "text").mapInArrow(_apply, f"conv_id {kind}, place long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, running = None, None
    for batch in batches:
        done = []
        for of, place, role, text in zip(*batch.to_pydict().values()):
            if place == 0:
                if running:
                    done.append((conv, running.hexdigest()))
                conv, running = of, hashlib.sha256()
            else:
                running.update(b"\n")
            running.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.schema.field(0).type), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([conv], batch.schema.field(0).type), pa.array([running.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of every conversation's ``role:text`` lines; ``turns`` comes straight from ``repaired_turns``."""
    return turns.mapInArrow(_digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
