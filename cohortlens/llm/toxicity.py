"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import written
from cohortlens.sources.tables import read_table

_WORD = re.compile(r"\w+")
_CACHE = 500_000  # words that a task remembers
_BLOCK = 500  # rows, or terms, that are counted together
_SLICE = 50  # terms whose pairs are tested together


@dataclass(frozen=True)
class Settings:
    """``max_labelled`` bounds the labelled rows that the model is fitted on (a fixed
    pseudo-random choice by id).

    A term is kept when it depends on the label, by itself (``least_rows``, ``least_chi2``) or only
    together with another one. The latter is tested for terms in at least ``frequent`` of the rows,
    where each combination of the two occurs in ``least_pair_rows``; as there are millions of pairs,
    ``least_pair_chi2`` is higher."""

    hash_bits: int = 22
    max_labelled: int = 20_000
    least_rows: int = 3
    least_chi2: float = 20.0
    frequent: float = 0.05
    least_pair_rows: int = 10
    least_pair_chi2: float = 50.0
    factors: int = 8
    epochs: int = 300
    toxic_weight: float = 4.0
    rate: float = 0.1
    decay: float = 1e-4


def word_terms(word: str, hash_bits: int) -> list[int]:
    """Hashed terms of a lower-case word: the word itself and its first 4 to 6 characters,
    which inflected and compound forms share."""
    names = [word, *(f"{word[:n]}*" for n in (4, 5, 6) if len(word) > n)]
    return [zlib.crc32(n.encode()) & ((1 << hash_bits) - 1) for n in names]


@dataclass
class FactorizationMachine:
    """Logistic model with a weight per term and, for each pair of terms in a text, the
    product of their factors: what two terms mean together, beside each alone."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, present: list[np.ndarray]) -> np.ndarray:
        """Scores of texts, each given by the sorted places of its terms in ``terms``."""
        return np.array([1 / (1 + np.exp(-self._margin(at))) for at in present])

    def _margin(self, at: np.ndarray) -> float:
        v = self.factors[at]
        pairs = 0.5 * (v.sum(0) ** 2 - (v**2).sum(0)).sum()
        return float(np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))

    @classmethod
    def fit(cls, terms: np.ndarray, rows: list[np.ndarray], labels: np.ndarray, s: Settings) -> FactorizationMachine:
        """Full-batch fit with adaptive steps (Adam); the start is a fixed random one."""
        toxic = float(labels.sum())
        bias = np.log((toxic + 0.5) / (len(labels) - toxic + 1.5))
        rng = np.random.default_rng(7)
        model = cls(terms, bias, np.zeros(len(terms)), rng.normal(0, 0.05, (len(terms), s.factors)))
        if not len(terms) or not 0 < toxic < len(labels):
            return model
        params = np.column_stack([model.weights, model.factors])
        first, second = np.zeros_like(params), np.zeros_like(params)
        parts = []  # rows are taken some at a time, as each entry needs many numbers
        for start in range(0, len(rows), _BLOCK):
            some = rows[start : start + _BLOCK]
            row = np.repeat(np.arange(len(some)), [len(r) for r in some])
            parts.append((row, np.concatenate(some).astype(np.int64), labels[start : start + _BLOCK]))

        def by(key: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
            return np.column_stack([np.bincount(key, c, n) for c in values.T])

        for step in range(1, s.epochs + 1):
            slope, total = s.decay * params / len(terms), 0.0
            for row, at, toxic_rows in parts:
                of_entry = params[at]
                sums = by(row, of_entry, len(toxic_rows))
                squares = by(row, of_entry[:, 1:] ** 2, len(toxic_rows))
                margin = bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(1)
                emphasis = np.where(toxic_rows > 0, s.toxic_weight, 1.0)  # as toxic rows are few
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic_rows) * emphasis / len(rows)
                push = np.column_stack([np.ones(len(at)), sums[row, 1:] - of_entry[:, 1:]]) * error[row, None]
                slope += by(at, push, len(terms))
                total += error.sum()
            first = 0.9 * first + 0.1 * slope
            second = 0.999 * second + 0.001 * slope**2
            params -= s.rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
            bias -= s.rate * np.clip(total * 10, -1, 1)
        return cls(terms, float(bias), params[:, 0], params[:, 1:])


def interacting_terms(rows: list[np.ndarray], labels: np.ndarray, n_terms: int, s: Settings) -> np.ndarray:
    """Which terms change what another term says about the label (a boolean for each).

    ``rows`` hold the places of their terms. For each pair, the shares of toxic rows with both, one
    and none of the terms are compared with those that would arise if the terms' effects just added up.
    """
    bad = labels > 0
    rate = bad.mean() if len(rows) else 0.0
    of_term, toxic_of_term = (np.bincount(np.concatenate([np.array([], np.int64), *some]), minlength=n_terms) for some in (
        rows, [at for at, is_bad in zip(rows, bad, strict=True) if is_bad]
    ))

    def cells(pair: np.ndarray, own: np.ndarray, other: np.ndarray, total: int) -> list[np.ndarray]:
        return [pair, own[:, None] - pair, other - pair, total - own[:, None] - other + pair]

    found = np.zeros(n_terms, bool)
    for low in range(0, n_terms, _BLOCK):  # these terms with those from here on
        width, rest = min(_BLOCK, n_terms - low), n_terms - low
        both, toxic = (np.zeros((width, rest), np.float32) for _ in range(2))
        for start in range(0, len(rows), _BLOCK):
            x = np.zeros((min(_BLOCK, len(rows) - start), rest), np.float32)
            for i, at in enumerate(rows[start : start + _BLOCK]):
                x[i, at[np.searchsorted(at, low) :] - low] = 1
            both += x[:, :width].T @ x
            x = x[bad[start : start + _BLOCK]]
            toxic += x[:, :width].T @ x
        for start in range(0, width, _SLICE):
            own = slice(start, min(start + _SLICE, width))
            here = slice(low + own.start, low + own.stop)
            n = cells(both[own], of_term[here], of_term[low:], len(rows))
            toxic_n = cells(toxic[own], toxic_of_term[here], toxic_of_term[low:], int(bad.sum()))
            share = [t / np.maximum(c, 1) for t, c in zip(toxic_n, n, strict=True)]
            gap = share[0] - share[1] - share[2] + share[3]
            noise = rate * (1 - rate) * sum(1 / np.maximum(c, 1) for c in n)
            hit = (np.minimum.reduce(n) >= s.least_pair_rows) & (gap**2 >= s.least_pair_chi2 * noise)
            found[here] |= hit.any(1)
            found[low:] |= hit.any(0)
    return found


def fit_toxicity(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> FactorizationMachine:
    """Learn which terms, and which pairs of them, mark toxic texts.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``; rows
    with a null id, text or label teach nothing, a repeated label counts once and 1 wins.
    Terms are kept when the label depends on them, alone or together with another term (chi-square).
    Without labels of both kinds every text gets the same low score.
    """
    s = settings
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(s.max_labelled)
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = [sorted({t for w in set(_WORD.findall(x.lower())) for t in word_terms(w, s.hash_bits)}) for x in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "terms": terms})

    # the chosen labels are at most max_labelled short rows
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    rows = written(sample.mapInPandas(hashed, "toxic int, terms array<int>"), "toxicity-terms")
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < n:
        return FactorizationMachine.fit(np.array([], np.int64), [], np.array([]), s)
    counts = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("t"))
    gap = F.col("t") * float(n) - F.col("n") * float(toxic)
    spread = F.col("n") * (n - F.col("n")) * (float(toxic) * (n - toxic))
    alone = (F.col("n") >= s.least_rows) & (F.try_divide(gap * gap * float(n), spread.cast("double")) >= s.least_chi2)
    least = max(s.frequent * n, s.least_pair_rows)
    tested = counts.select("term", F.coalesce(alone, F.lit(False)).alias("alone"), F.col("n").between(least, n - least).alias("often"))
    table = tested.where("alone or often").orderBy("term").toPandas()  # few terms are that frequent
    terms, often = table["term"].to_numpy(np.int64), table["often"].to_numpy(bool)
    kept = rows.select("toxic", F.array_intersect("terms", F.lit(terms.tolist()).cast("array<int>")).alias("terms")).toPandas()
    is_toxic, present = kept["toxic"].to_numpy(float), [np.searchsorted(terms, np.sort(np.array(x, np.int64))) for x in kept["terms"]]
    del kept  # its lists take many times the memory of the arrays

    def only(which: np.ndarray) -> list[np.ndarray]:
        place = np.cumsum(which) - 1
        return [place[at[which[at]]] for at in present]

    used = table["alone"].to_numpy(bool)
    used[often] |= interacting_terms(only(often), is_toxic, int(often.sum()), s)
    return FactorizationMachine.fit(terms[used], only(used), is_toxic, s)


def _scorer(model: FactorizationMachine, settings: Settings) -> Callable[[pd.Series], np.ndarray]:
    """Scores of texts; words seen before are not hashed again."""
    places = {int(t): i for i, t in enumerate(model.terms)}
    of_word: dict[str, list[int]] = {}

    def score(texts: pd.Series) -> np.ndarray:
        if len(of_word) > _CACHE:
            of_word.clear()
        present = []
        for x in texts:
            words = set(_WORD.findall(x.lower()))
            for w in words.difference(of_word):
                of_word[w] = [places[t] for t in word_terms(w, settings.hash_bits) if t in places]
            present.append(np.array(sorted({i for w in words for i in of_word[w]}), np.int64))
        return model.score(present)

    return score


def score_toxicity(
    documents: DataFrame, model: FactorizationMachine, doc_id: str = "doc_id", text: str = "text", settings: Settings = Settings()
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text alone. Null and
    empty texts have no terms and get the model's base score."""
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = _scorer(model, settings)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score(batch["text"])})

    return docs.mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, never learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _fit_on_known(spark: SparkSession, documents: DataFrame, base_dir: str) -> FactorizationMachine:
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic")
    return fit_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the held-out fifth."""
    documents = read_table(spark, base_dir, "documents")
    scores = score_toxicity(documents, _fit_on_known(spark, documents, base_dir))
    return scores.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def without_toxic(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents that score below one half, as they are. Each row is judged by its own text."""
    model = _fit_on_known(spark, documents, base_dir)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = _scorer(model, Settings())
        for texts in batches:
            yield pd.Series(score(texts))

    return documents.where(scores(F.coalesce("text", F.lit(""))) < 0.5)
