"""Every stage of the corpus pipeline on repeated rows and rows without an id."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SHARED = "A line that three of the documents hold"


def text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60))


# made-up texts: one row three times, one without an id twice, and single rows
ROWS = [(1, text(1))] * 3 + [(None, text(2))] * 2 + [(None, f"{text(3)}\n{SHARED}"), (4, f"{text(4)}\n{SHARED}"), (5, f"{text(5)}\n{SHARED}")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], COLUMNS).repartition(3)


def counts(df) -> Counter:
    found = df.collect()
    assert all((r["lang"], r["source"], r["n_chars"]) == ("en", "web", len(r["text"])) for r in found)
    return Counter((r["doc_id"], r["text"]) for r in found)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, ROWS)


def test_toxicity_judges_each_row(spark, tmp_path):
    # made-up insult
    known = [(100 + i, f"plain text about topic{i % 9}" + " blargh" * (i % 3 == 0)) for i in range(300)]
    spark.createDataFrame([(i, int("blargh" in t)) for i, t in known], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    odd = [(None, "some blargh"), (1, "more blargh")]  # the second shares its id with clean rows
    kept = counts(corpus_pipeline.toxicity(spark, frame(spark, ROWS + known + odd), str(tmp_path)))
    assert kept == Counter(ROWS + [r for r in known if "blargh" not in r[1]])


def test_shared_lines_keep_every_row(spark, docs):
    want = Counter((i, t if i == 4 else t.removesuffix(f"\n{SHARED}")) for i, t in ROWS)
    assert counts(corpus_pipeline.shared_lines(spark, docs, "")) == want


def test_near_copies_leave_one_row(spark, docs):
    assert counts(corpus_pipeline.near_copies(spark, docs, "")) == Counter(set(ROWS))


def test_mixing_draws_every_row(spark, docs):
    drawn, given = counts(corpus_pipeline.mixing(spark, docs, "")), Counter(ROWS)
    assert drawn.keys() == given.keys()  # one and a half passes over a single source
    assert all(n <= drawn[r] <= 2 * n for r, n in given.items())


def test_tokens_of_every_row(spark, docs):
    found = corpus_pipeline.tokens(spark, docs, "").collect()
    assert Counter(r["doc_id"] for r in found) == Counter(i for i, _ in ROWS)
