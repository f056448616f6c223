"""Plain single-process versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

BLANKS = " \t\n\x0b\x0c\r"


def sha(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shared_lines(docs: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    def key(line: str) -> str:
        return lower(line.strip(BLANKS))

    holders = defaultdict(set)
    for i, t in docs.items():
        for line in (t or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(i)
    out = {}
    for i, t in docs.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        out[i] = len(lines), len(lines) - len(kept), sha("\n".join(kept))
    return out


def top_five(vectors: dict[int, list | None]) -> dict[int, list[tuple[int, int]]]:
    usable = {
        i: [math.floor(256 * x) for x in v]
        for i, v in vectors.items()
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = {}
    for q, a in usable.items():
        if q % 50 == 0:
            scores = [(-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in usable.items() if i != q]
            out[q] = [(i, -s) for s, i in sorted(scores)[:5]]
    return out


def simhash_groups(docs: dict[int, str | None]) -> dict[int, tuple[str, int]]:
    bits = {}
    for i, t in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(t or ""))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in bits}

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    values = defaultdict(list)
    for i, v in bits.items():
        values[v].append(i)
    firsts = [(v, min(ids)) for v, ids in values.items()]
    for ids in values.values():
        for i in ids:
            group[i] = min(ids)
    for k, (v, i) in enumerate(firsts):
        for w, j in firsts[:k]:
            if (v ^ w).bit_count() <= 4:
                a, b = top(i), top(j)
                group[max(a, b)] = min(a, b)
    return {i: (f"{bits[i]:016x}", top(i)) for i in bits}


def without_repeats(docs: dict[int, str | None], length: int) -> dict[int, tuple[int, int, int, bytes]]:
    texts = {i: (t or "").encode() for i, t in docs.items()}
    counts = Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if counts[t[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        runs = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(t)))
        out[i] = len(t), sum(gone), runs, bytes(x for x, g in zip(t, gone, strict=True) if not g)
    return out


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def personal(text: str | None) -> set[tuple[str, int, int]]:
    return {(k, m.start(), m.end()) for k, (p, holds) in PERSONAL.items() for m in re.finditer(p, text or "") if holds(m[0])}


def paragraphs(text: str) -> set[str]:
    return {*text.split("\n"), *re.split(r"\n|(?<=[.!?]) ", text)} - {""}


def versions(docs: dict[int, str | None]) -> dict[int, tuple[int, str, float, float]]:
    def like(a: set, b: set) -> float:
        return len(a & b) / len(a | b) if a | b else 1.0

    ids, out = sorted(docs, reverse=True), {}
    for k, i in enumerate(ids):
        text, following = docs[i] or "", docs[ids[(k + 1) % len(ids)]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        out[i] = len(text), sha(edited), like(paragraphs(text), paragraphs(edited)), like(paragraphs(text), paragraphs(following))
    return out
