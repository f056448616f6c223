"""Encoding and decoding with SentencePiece models of the merge (BPE) type."""

from __future__ import annotations

import hashlib
import heapq
import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import slices
from cohortlens.sources.tables import read_table

Piece = tuple[int, int]  # id and length
SPACE = "▁"  # stands for a blank in pieces
_CACHE = 3_000_000  # characters of chunks that a worker remembers, and as many older ones
_PAIRS = 400_000  # neighbours that a worker remembers
_ROWS = 2_000_000  # characters of text whose results are returned together


def _chunk_pattern(pieces: Iterable[str]) -> str:
    """Runs of text whose ends no piece reaches across: words with the blanks before them,
    apart from a sign behind them where no piece holds that sign behind a letter."""
    pieces = list(pieces)
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
        return r"(?s).+"
    behind = {m for piece in pieces for m in re.findall(r"(?<=\w)\W", piece)}
    alone = sorted(c for c in "\n.,;:!?" if c not in behind)
    word = rf"{SPACE}*\w++(?=[{re.escape(''.join(alone))}])|" if alone else ""
    return f"{word}{SPACE}*[^{SPACE}]+|{SPACE}+"


class PieceEncoder:
    """Encodes text exactly as the SentencePiece library does with the same model.

    The text is cut where no piece can reach across. In each chunk the
    longest piece at the current position is taken if merging would also leave it beside
    the piece before; otherwise shorter pieces follow, and positions from which no
    encoding leads on are marked in a bit field, so that none is tried twice. That is
    exact where pieces merge in the order of their scores; chunks that hold pieces of
    equal score, whose order depends on their place, are merged directly.

    Made for models that neither rewrite characters nor drop blanks; others are refused.
    """

    def __init__(self, model: bytes) -> None:
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        if sp.normalize(probe := "  a  \uff21e\u0301\ufb01 ").replace(SPACE, " ") not in (probe, " " + probe):
            raise ValueError("the model rewrites its input, which this encoder does not")
        self.dummy = sp.normalize("a") != "a"
        plain = [
            i for i in range(sp.get_piece_size())
            if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))
        ]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.score = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        self.text = {i: piece for piece, i in self.ids.items()}
        self.decimal = [str(i) for i in range(sp.get_piece_size())]
        self.chunks = re.compile(_chunk_pattern(self.ids))
        self.single = all(c in self.ids for c in set("".join(self.ids)))
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.matcher = ahocorasick.Automaton()
        self.first: dict[int, list[tuple[str, float]]] = {}
        self.last: dict[int, list[tuple[str, float]]] = {}
        halves: dict[str, tuple[str, str]] = {}
        for piece, i in sorted(self.ids.items(), key=lambda x: len(x[0])):
            if self._merge(piece, halves) == [piece]:  # others never come out of merging
                self.matcher.add_word(piece, (i, len(piece)))
                self.last[i], self.first[i] = self._edge(piece, halves, 1), self._edge(piece, halves, 0)
        self.matcher.make_automaton()
        self.shorter = {i: self._next_shorter(self.text[i]) for i in self.last}
        scores = Counter(score for piece, score in self.score.items() if len(piece) > 1)
        # pieces that may merge out of turn: of equal score, or of a higher one than a part of theirs.
        direct = {p for p in self.score if len(p) > 1 and scores[self.score[p]] > 1} | {
            p for p, parts in halves.items() if any(len(x) > 1 and self.score[x] < self.score[p] for x in parts)
        }
        self.out_of_turn = re.compile("|".join(map(re.escape, sorted(direct, key=len))) or r"(?!)").search
        self.beside: dict[int, bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.held = 0  # characters in ``known``

    def encode(self, text: str) -> tuple[list[int], str]:
        """Piece ids of a text, and the same ids in decimal, joined by commas."""
        if not text:
            return [], ""
        if self.held > _CACHE:  # keep what the latest texts used
            self.older, self.known, self.held = self.known, {}, 0
        chunks = self.chunks.findall((SPACE if self.dummy else "") + text.replace(" ", SPACE))
        known, decimal = self.known, self.decimal
        for chunk in set(chunks).difference(known):
            if (of_chunk := self.older.get(chunk)) is None:
                of_chunk = tuple(self._encode_chunk(chunk))
            known[chunk] = of_chunk
            self.held += len(chunk)
        ids = list(chain.from_iterable([known[c] for c in chunks]))
        return ids, ",".join([decimal[i] for i in ids])

    def _encode_chunk(self, chunk: str) -> list[int]:
        if not self.single or self.out_of_turn(chunk):
            return self._with_bytes(self._merge(chunk))
        beside, path, at = self.beside, [], 0
        for end, piece in self.matcher.iter_long(chunk):  # often the longest pieces fit at once
            if end - piece[1] + 1 != at:  # an unknown character lies between
                return self._around_unknown(chunk)
            if path:
                if (fits := beside.get(path[-1][0] << 32 | piece[0])) is None:
                    fits = self._stay(path[-1][0], piece[0])
                if not fits:
                    return self._backtrack(chunk, path, at, self.shorter[piece[0]])
            path.append(piece)
            at = end + 1
        return [i for i, _ in path] if at == len(chunk) else self._around_unknown(chunk)

    def _around_unknown(self, chunk: str) -> list[int]:
        """Unknown characters stand alone; what lies between them is encoded by itself."""
        out: list[int] = []
        for known, part in groupby(chunk, self.ids.__contains__):
            out += self._encode_chunk("".join(part)) if known else chain.from_iterable(self._with_bytes([c]) for c in part)
        return out

    def _backtrack(self, chunk: str, path: list[Piece], at: int, piece: Piece | None) -> list[int]:
        """Go on from ``path``, which ends at ``at``, where ``piece`` is the next to be tried.

        After a piece that does not fit, the next shorter one at its place is tried. If there is
        none, the place is marked as failed and the piece before it is shortened.
        """
        beside, shorter, end = self.beside, self.shorter, len(chunk)
        failed = bytearray(end // 8 + 1)
        while at < end:
            while piece is not None:
                to = at + piece[1]
                if not failed[to >> 3] >> (to & 7) & 1:
                    if not path:
                        break
                    if (fits := beside.get(path[-1][0] << 32 | piece[0])) is None:
                        fits = self._stay(path[-1][0], piece[0])
                    if fits:
                        break
                piece = shorter[piece[0]]
            if piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                last = path.pop()
                at -= last[1]
                piece = shorter[last[0]]
            else:
                path.append(piece)
                at = to
                if at < end:
                    last, piece = next(self.matcher.iter_long(chunk, at), (end, (0, 0)))
                    if last - piece[1] + 1 != at:
                        return self._around_unknown(chunk)
        return [i for i, _ in path]

    def _next_shorter(self, piece: str) -> Piece | None:
        """The longest piece that a piece begins with, apart from itself."""
        return next((self.matcher.get(piece[:n]) for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.matcher), None)

    def _edge(self, piece: str, halves: dict[str, tuple[str, str]], side: int) -> list[tuple[str, float]]:
        """What stands at one end of a piece while it is merged, each with the score at which it grows."""
        grown = [(piece, -math.inf)]
        while (parts := halves.get(grown[-1][0])) is not None:
            grown.append((parts[side], self.score[grown[-1][0]]))
        return grown[::-1]

    def _stay(self, left: int, right: int) -> bool:
        """Whether two neighbours stay apart when their text is merged anew.

        Merges inside the two happen by score; the pair fails if, on the way, what stands
        left and right of the border would join before either grows, the leftmost first
        among equals.
        """
        key = left << 32 | right
        if (known := self.beside.get(key)) is None:
            if len(self.beside) > _PAIRS:
                self.beside.clear()
            known, a, b, i, j = True, self.last[left], self.first[right], 0, 0
            while known:
                (x, x_grows), (y, y_grows) = a[i], b[j]
                if (joins := self.score.get(x + y)) is not None and joins > x_grows and joins >= y_grows:
                    known = False
                elif i + 1 == len(a) and j + 1 == len(b):
                    break
                elif x_grows >= y_grows:
                    i += 1
                else:
                    j += 1
            self.beside[key] = known
        return known

    def _merge(self, text: str, halves: dict[str, tuple[str, str]] | None = None) -> list[str]:
        """Join neighbours by highest score, then leftmost, until no piece can be made.

        ``halves`` gets the two parts of the text if it becomes one piece.
        """
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        heap: list[tuple[float, int, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts) and (score := self.score.get(joined := parts[i] + parts[j])) is not None:
                heapq.heappush(heap, (-score, i, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            _, i, joined = heapq.heappop(heap)
            if parts[i] is None or (j := after[i]) >= len(parts) or parts[i] + parts[j] != joined:
                continue
            if halves is not None and len(joined) == len(text):
                halves[text] = parts[i], parts[j]
            parts[i], parts[j], after[i] = joined, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p is not None]

    def _with_bytes(self, parts: list[str]) -> list[int]:
        out: list[int] = []
        for part in parts:
            if part in self.ids:
                out.append(self.ids[part])
            elif self.bytes[0] != self.library.unk_id():
                out += [self.bytes[b] for b in part.encode()]
            elif not out or out[-1] != self.library.unk_id():  # the library joins unknown neighbours
                out.append(self.library.unk_id())
        return out

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for each model and Python worker, kept for the worker's next tasks."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(model)
    return _ENCODERS[key]


def encode_texts(
    documents: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text", with_ids: bool = True, with_decoded: bool = True
) -> DataFrame:
    """Token ids of every whole text, and the text they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (if ``with_ids``), ``decoded`` (if
    ``with_decoded``), ``ids_sha256`` over the decimal ids joined by commas and
    ``decoded_sha256``. Null and empty texts have no tokens; repeated rows give repeated
    results. ``model_path`` is read once, by the program that calls this.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kinds = {"n_tokens": "long", "ids": "array<int>", "decoded": "string", "ids_sha256": "string", "decoded_sha256": "string"}
    names = [n for n in kinds if (n != "ids" or with_ids) and (n != "decoded" or with_decoded)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model)
        for batch in batches:
            for part in slices(batch["text"], _ROWS):
                rows = {n: [] for n in names}
                for t in batch["text"][part]:
                    ids, joined = encoder.encode(t)
                    decoded = encoder.decode(ids) if ids else ""
                    found = (len(ids), np.array(ids, np.int32) if with_ids else None, decoded, _sha256(joined), _sha256(decoded))
                    for name, value in zip(kinds, found, strict=True):
                        if name in rows:
                            rows[name].append(value)
                out = pd.DataFrame({"doc_id": batch["doc_id"][part]})
                for name, values in rows.items():
                    out[name] = pd.Series(values, out.index, dtype="int64" if name == "n_tokens" else object)
                yield out

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(run, f"doc_id {id_type}, " + ", ".join(f"{n} {kinds[n]}" for n in names))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def token_digests(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document under the 32k-piece vocabulary."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, base_dir, "documents"), path, with_ids=False, with_decoded=False)
