"""Repair of damaged conversations by the cheapest edits that restore their structure."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import written

#: States of a conversation: at the start, after the system, a user, the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where each role may follow.
MOVES = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
COMPLETE = (START, ASSISTANT)
LEGAL_PAIRS = {"su", "ua", "au"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Bits of a turn's place within its stretch; turns are put together by stretches first.
STRETCH = 12
_BLANKS = r"[\x20\x09-\x0D]"

Cell = dict[tuple[int, int], tuple[int, str]]


def _best(options: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, found in options:
        if symbol not in cell or found < cell[symbol]:
            cell[symbol] = found
    return cell


def _joined(left: Cell, right: Cell) -> Cell:
    """The rule X(p, q) -> X(p, r) X(r, q) for two neighbouring spans."""
    return _best(
        ((p, q), (c + d, x + y)) for (p, r), (c, x) in left.items() for (s, q), (d, y) in right.items() if r == s
    )


def _insertions() -> Cell:
    """What the empty span can become: the cheapest inserted turns from each state to each other."""
    one = _best(((p, q), (INSERT, "I")) for role in "ua" for p, q in MOVES[role].items())
    closed = {(p, p): (0, "") for p in range(4)} | one
    while (more := _best(x for cell in (closed, _joined(closed, one)) for x in cell.items())) != closed:
        closed = more
    return closed


INSERTIONS = _insertions()


@lru_cache(maxsize=None)  # one entry for each role and fault
def _turn(letter: str) -> Cell:
    """A span of one turn: kept, given another role or deleted, with turns inserted around it.

    ``letter`` is the turn's role (s, u, a or o for any other), in upper case if it is
    truncated, or ``-`` if it has to go.
    """
    edits = [((p, p), (DELETE, "D")) for p in range(4)]
    if letter != "-":
        extra = TRUNCATED if letter.isupper() else 0
        edits += [((p, q), (KEEP + extra, "K")) for p, q in MOVES.get(letter.lower(), {}).items()]
        edits += [((p, q), (REROLE + extra, "R")) for role in "ua" for p, q in MOVES[role].items()]
    return _joined(_joined(INSERTIONS, _best(iter(edits))), INSERTIONS)


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Lowest cost, and the edits (K, R, D, I) in order, the least in ASCII among equals.

    ``turns`` has a letter for each turn (see :func:`_turn`). This is interval parsing with
    a weighted grammar whose symbols X(p, q) lead from one state of a conversation to another. Cells of
    neighbouring spans are joined into those of spans twice as long, until one is left. As
    a symbol says all about what its span does to the rest, every place to split a span
    gives the same cell, and one is enough.
    """
    cells = [_turn(letter) for letter in turns]
    while len(cells) > 1:
        pairs = [_joined(*cells[i : i + 2]) for i in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[len(pairs) * 2 :]
    whole = cells[0] if cells else {(START, START): (0, "")}
    return min(whole[START, end] for end in COMPLETE if (START, end) in whole)


def _initial(role: Column) -> Column:
    return F.coalesce(F.substring(role, 1, 1), F.lit(" "))


def _facts(turns: DataFrame) -> DataFrame:
    """Each turn's fault and role without its text."""
    has_text = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    ends = F.col("text").rlike(rf"[.!?]{_BLANKS}*\z")
    facts = turns.select(
        "conv_id", "turn", "at", _initial(F.col("role")).alias("initial"), F.coalesce(has_text, F.lit(False)).alias("has_text"),
        F.coalesce(ends, F.lit(False)).alias("ends"), *[F.xxhash64(F.lit(i), "role", "text").alias(f"h{i}") for i in (0, 1)],
    )
    first = facts.groupBy("conv_id", "h0", "h1").agg(F.min("at").alias("first")).select("first")
    fault = F.when(~F.col("has_text"), "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("ends"), "truncated")
    return facts.join(first, F.col("at") == F.col("first"), "left").select("conv_id", "turn", "at", "initial", fault.alias("fault"))


def _reports(turns: DataFrame) -> DataFrame:
    """Per conversation: faults, cost and edits."""
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    facts = _facts(turns).withColumn("letter", letter).withColumn("known", known)

    def in_order(what: str, at: str) -> Column:
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(at, what))), lambda x: x[what]), "").alias(what)

    stretches = facts.groupBy("conv_id", F.shiftright("at", STRETCH).alias("stretch")).agg(
        in_order("letter", "at"), in_order("known", "at"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    whole = stretches.groupBy("conv_id").agg(
        in_order("letter", "stretch"), in_order("known", "stretch"), *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")]
    )
    numbers = facts.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            edits = [cheapest_edits(x) for x in batch["letter"]]
            batch["cost"], batch["audit"] = [x[0] for x in edits], [x[1] for x in edits]
            batch["illegal"] = [sum(a + b not in LEGAL_PAIRS for a, b in zip(x, x[1:])) for x in batch["known"]]
            yield batch[["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]]

    id_type = turns.schema["conv_id"].dataType.simpleString()
    parsed = whole.mapInPandas(parse, f"conv_id {id_type}, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    named = numbers.select(F.col("conv_id").alias("_of"), "gaps")
    return parsed.join(named, F.col("conv_id").eqNullSafe(F.col("_of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Turns (id, position, role, text, edit) of conversations that come one after another,
    each behind a row with its edits."""
    for batch in batches:
        for conv_id, at, role, text in batch.itertuples(index=False):
            if at < 0:
                steps, position, before = re.finditer(r"I*[KRD](?:I+\Z)?", text), 0, ""
                continue
            for edit in next(steps).group():
                if edit == "D":
                    continue
                said_by = role if edit == "K" else "assistant" if before == "u" else "user"
                yield conv_id, position, said_by, "" if edit == "I" else text, edit
                position, before = position + 1, said_by[0]


@dataclass
class RepairedConversations:
    """``reports`` has one row per conversation; the repaired texts are made when asked for."""

    reports: DataFrame
    _turns: DataFrame

    def turns(self) -> DataFrame:
        """``conv_id``, ``position`` from 0, ``role``, ``text`` and ``edit`` (K, R or I)."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            turns = _repaired(batches)
            while part := list(islice(turns, 1000)):
                yield pd.DataFrame(part, columns=["conv_id", "position", "role", "text", "edit"])

        return self._streamed(run, "position long, role string, text string, edit string")

    def digests(self) -> DataFrame:
        """SHA-256 of each conversation's ``role:text``, joined by line feeds; none where no turn is left."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for conv_id, turns in groupby(_repaired(batches), key=lambda turn: turn[0]):
                digest = hashlib.sha256()
                for _, position, role, text, _ in turns:
                    digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
                yield pd.DataFrame({"conv_id": [conv_id], "repaired_sha256": [digest.hexdigest()]})

        return self._streamed(run, "repaired_sha256 string")

    def _streamed(self, run, columns: str) -> DataFrame:
        """Run over all turns, of which no more than a batch is in memory at a time."""
        nothing = F.lit(None).cast("string").alias("role")
        edits = self.reports.select("conv_id", F.lit(-1).cast("long").alias("at"), nothing, F.col("audit").alias("text"))
        both = edits.unionByName(self._turns.select("conv_id", "at", "role", "text"))
        id_type = both.schema["conv_id"].dataType.simpleString()
        return both.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInPandas(run, f"conv_id {id_type}, {columns}")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> RepairedConversations:
    """Restore the form "perhaps the system, then user and assistant by turns" at the lowest cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The turns of a conversation are
    taken by ``turn`` (null first), then ``role`` and ``text``. The first of these faults counts for each: ``blank`` (no
    text), ``duplicate`` (same role and text earlier), ``truncated`` (the text doesn't end in
    ``.``, ``!`` or ``?``). The reports count them, the missing turn numbers (``gaps``) and the neighbours
    whose roles don't follow each other (``illegal``), and give the ``cost`` and the ``audit``:
    K for a turn kept, R for another role (3), D for one deleted (4), as blank ones and duplicates must
    be, and I for an empty one inserted (3). Each truncated turn that stays costs 3.

    A null role is none of the three; a null text is blank. Ids in ``conversations`` without
    a turn are reported with zeros and an empty audit. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and an empty table gives an empty result.

    A long conversation is spread over tasks while faults are found, and its texts stream through
    one in the end. Only a letter per turn is ever held together, as the audit has to be.
    """
    # Rows that agree so far share a range, so the ranges keep the order of whole texts.
    ranges = ["conv_id", "turn", "role", F.substring("text", 1, 50)]
    ordered = turns.select("conv_id", "turn", "role", "text").repartitionByRange(*ranges)
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id())
    ordered = written(ordered, "turns")
    reports = _reports(ordered)
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").alias("_of")).distinct()
        filled = [F.coalesce(c, F.lit("" if c == "audit" else 0)).alias(c) for c in reports.columns[1:]]
        reports = ids.join(reports, F.col("_of").eqNullSafe(F.col("conv_id")), "left").select(F.col("_of").alias("conv_id"), *filled)
    return RepairedConversations(written(reports, "repairs"), ordered)
