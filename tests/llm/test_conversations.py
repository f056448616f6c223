"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import count

import pytest

from cohortlens.llm.conversations import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, at string, audit int"
FORM = re.compile(r"(s?(ua)+)?")


def search(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cheapest edits by trying prefixes in order of cost and audit."""
    seen_earlier, marks = set(), []
    for role, text in turns:
        blank = not re.search(r"[^\x20\x09-\x0D]", text)
        marks.append((role, text, blank or (role, text) in seen_earlier, not re.search(r"[.!?][\x20\x09-\x0D]*\Z", text)))
        seen_earlier.add((role, text))
    order = count()
    heap: list = [(0, "", 0, next(order), "", [])]
    done = set()
    while heap:
        cost, audit, at, _, roles, out = heapq.heappop(heap)
        if at == len(turns) and FORM.fullmatch(roles):
            return cost, audit, out
        if (at, roles[-1:], audit) in done or not FORM.fullmatch(roles + "a") and not FORM.fullmatch(roles + "ua"):
            continue
        done.add((at, roles[-1:], audit))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, next(order), roles + role[0], [*out, f"{role}:"]))
        if at < len(turns):
            role, text, goes, cut = marks[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, next(order), roles, out))
            if not goes:
                heapq.heappush(heap, (cost + 3 * cut, audit + "K", at + 1, next(order), roles + (role[:1] or " "), [*out, f"{role}:{text}"]))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + 3 * cut, audit + "R", at + 1, next(order), roles + new[0], [*out, f"{new}:{text}"]))
    raise AssertionError


def test_cheapest_edits():
    assert cheapest_edits("") == (0, "")
    assert cheapest_edits("sua") == (0, "KKK")
    assert cheapest_edits("s") == (4, "D")
    assert cheapest_edits("u") == (3, "KI")
    assert cheapest_edits("uaU-a") == (7, "KKKDK")
    assert cheapest_edits("ua" * 5000 + "u")[0] == 3


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[int | None, str, str]]]:
    """Made-up chats with missing, repeated, blank and cut turns and unknown roles."""
    rng = random.Random(3)
    texts = ["Hello.", "Fine!", "And then", "so?  \t", "", " ", "No", "Yes. ", "What?\n"]
    roles = ["user", "assistant"] * 4 + ["system", " ", "tool"]
    out = {}
    for i in range(150):
        turns = sorted(rng.sample(range(12), rng.randint(1, 6)))
        out[i] = [(None if i % 11 == 0 and t < 3 else t, rng.choice(roles), f"{rng.choice(['', f'{t} '])}{rng.choice(texts)}") for t in turns]
    return out


def test_reports_and_texts(spark, conversations):
    rows = [(i, t, role, text, "x", 1) for i, turns in conversations.items() for t, role, text in turns]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i,) for i in [*conversations, 900]], "conv_id long")
    repair = repair_conversations(table, ids)
    digests = {r.conv_id: r.repaired_sha256 for r in repair.digests().collect()}
    reports = {r.conv_id: r for r in repair.reports.collect()}
    assert len(reports) == 151 and tuple(reports.pop(900))[1:] == (0, 0, 0, 0, 0, 0, "")
    texts: dict[int, list] = {}
    for r in repair.turns().collect():
        texts.setdefault(r.conv_id, []).append((r.position, f"{r.role}:{r.text}"))
    for i, turns in conversations.items():
        turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        cost, audit, out = search([t[1:] for t in turns])
        got = reports[i]
        assert (got.cost, got.audit) == (cost, audit), turns
        assert [t for _, t in sorted(texts.get(i, []))] == out
        assert digests.get(i) == (hashlib.sha256("\n".join(out).encode()).hexdigest() if out else None)
        known = [t[0] for t in turns if t[0] is not None]
        assert got.gaps == (max(known) - min(known) + 1 - len(set(known)) if known else 0)
        initials = [t[1][0] for t in turns]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        blank = [not t[2].strip() for t in turns]
        twice = [t[1:] in [u[1:] for u in turns[:n]] and not blank[n] for n, t in enumerate(turns)]
        cut = [t[2].rstrip()[-1:] not in (".", "!", "?") and not blank[n] and not twice[n] for n, t in enumerate(turns)]
        assert (got.blank, got.duplicate, got.truncated) == (sum(blank), sum(twice), sum(cut))


def test_odd_rows(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).reports.collect() == []
    rows = [(None, None, None, None, "", 1), (None, 1, "user", "Hi.", "", 1), (None, 2, "assistant", "Yes." * 50_000, "", 1)]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r) for r in repair.reports.collect()] == [(None, 0, 1, 0, 0, 1, 4, "DKK")]
    assert [(r.position, r.role, len(r.text)) for r in repair.turns().collect()] == [(0, "user", 3), (1, "assistant", 200_000)]
