"""Document operators against plain versions of the same rule."""

from __future__ import annotations

import os
from itertools import combinations

import brute
import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cohortlens.llm import lines, mixing, personal, pieces, repeats, simhash, toxicity, versions


def rows(df) -> dict:
    found = df.collect()
    out = {r[0]: tuple(r)[1:] for r in found}
    assert len(out) == len(found)
    return out


@pytest.fixture(scope="session")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_shared_lines(documents, texts):
    got = rows(lines.drop_shared_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("new_text", 256)))
    assert got == brute.shared_lines(texts)


def test_repeated_passages(documents, texts, monkeypatch):
    want = brute.without_repeats(texts, 200)
    for crowd in (2000, 1):  # sorted together, and counted singly
        monkeypatch.setattr(repeats, "_CROWD", crowd)
        got = repeats.remove_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", "rest")
        assert {i: (*r[:3], bytes(r[3])) for i, r in rows(got).items()} == want


def test_simhash_groups(documents, texts):
    got = simhash.near_groups(documents).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")), "component_id")
    assert rows(got) == brute.simhash_groups(texts)


def test_versions(documents, texts):
    got = rows(versions.version_fingerprints(documents))
    want = brute.versions(texts)
    assert got.keys() == want.keys()
    for i, (n, digest, edited, following) in want.items():
        assert got[i][:2] == (n, digest)
        assert got[i][4:] == pytest.approx((edited, following))
    assert got[70][2] == got[71][2] != got[72][2]


def test_a_line_more_leaves_versions_alike(spark):
    text = "One fact. Another fact. A third.\nMore of it. And more.\nThe end. Really."
    longer = text.replace("Another fact. ", "Another fact, changed. ") + "\nAn added line."
    sketches = versions.sketched(versions.sketched(spark.createDataFrame([(text, longer)], "a string, b string"), "a"), "b")
    # two lines and six sentences are shared, of 10 and 11 parts
    assert sketches.select(versions.likeness("a", "b")).first()[0] == pytest.approx(8 / 13)


def test_personal_spans(documents, texts):
    for i, (base, added) in rows(personal.personal_data(documents)).items():
        assert {tuple(s) for s in base} == brute.personal(texts[i])
        found = sorted((kind, texts[i][start:stop]) for kind, start, stop in added)
        # two cards side by side, and a phone number before an address
        assert found == ([("card", "4465758382889437")] * 2 + [("phone", "+1 (403) 555-9312")] if i == 80 else [])


def test_tokens_match_the_library(documents, texts, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for i, (n, ids, decoded, ids_sum, text_sum) in rows(pieces.encode_texts(documents, model_path)).items():
        want = library.encode(texts[i] or "")
        assert (n, list(ids), decoded) == (len(want), want, library.decode(want))
        assert (ids_sum, text_sum) == (brute.sha(",".join(map(str, want))), brute.sha(decoded))


def test_mix_reaches_its_targets(documents):
    mixed = mixing.mix_sources(documents, mixing.Mix(block_words=32, shards=4)).cache()
    per_source = mixed.join(documents.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum("size"), F.first("source_size"), F.first("target"), F.sum("taken"), F.max("size")
    )
    for source, size, source_size, target, taken, longest in per_source.collect():
        assert size == source_size and target <= 2 * size + 1e-6
        assert abs(taken - target) <= longest / 2 + 1, source
    assert mixed.where("taken > 2 * size").count() == 0
    again = mixing.mix_sources(documents.repartition(5), mixing.Mix(block_words=32, shards=4))
    assert rows(again.drop("draws")) == rows(mixed.drop("draws"))
    shards = dict(mixed.select(F.explode("draws").alias("d")).groupBy("d.shard").agg(F.sum("d.words")).collect())
    assert len(shards) == 4 and max(shards.values()) < 1.5 * min(shards.values())
    parts = mixing.mixed_documents(documents, mixing.Mix(block_words=32, shards=4))
    assert parts.columns == documents.columns
    words = parts.select(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0]
    assert words == mixed.agg(F.sum("taken")).first()[0]


def test_mix_keeps_documents_whole(documents, texts):
    mix = mixing.Mix(block_words=150, shards=4, budget=0.6)  # less than a full pass
    parts = mixing.mixed_documents(documents, mix).select("doc_id", "source", "text").collect()
    assert len(parts) > 20
    assert all(r["text"] == texts[r["doc_id"]] for r in parts)


def test_splitting_quotas_keeps_them_whole():
    quotas = np.array([1000, 0, 37, 5])
    dealt = mixing.split_quotas(quotas, 7, 3)
    assert dealt.shape == (7, 4) and (dealt.sum(0) == quotas).all() and np.ptp(dealt.sum(1)) <= 3


def test_toxicity_learns_words_and_their_forms(spark):
    # made-up insults: a word, and a stem with changing endings
    docs = [(i, f"plain text about topic{i % 9} and more" + (" blargh" if i % 6 == 0 else f" zonkel{i}" if i % 6 == 3 else ""), i % 3 == 0) for i in range(300)]
    table = spark.createDataFrame([(i, t) for i, t, _ in docs] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(b)) for i, _, b in docs if i < 200] + [(5, None), (None, 1), (3, 1)], "doc_id long, toxic int")
    scores = rows(toxicity.score_toxicity(table, toxicity.fit_toxicity(table, labels)))
    assert all((scores[i][0] >= 0.5) == bad for i, _, bad in docs)
    assert scores[900] == scores[901] and scores[900][0] < 0.5
    untaught = toxicity.fit_toxicity(table, labels.limit(0))
    assert all(s[0] < 0.5 for s in rows(toxicity.score_toxicity(table, untaught)).values())


def test_toxicity_learns_pairs_of_harmless_words(spark):
    # made-up words: each is as frequent in toxic texts as in others; only the two together, or neither, are toxic
    def text(i: int) -> str:
        return f"some plain words number{i % 7}" + (" zorvian" if i & 1 else "") + (" gribbles" if i & 2 else "")

    docs = [(i, text(i), i % 4 in (0, 3)) for i in range(800)]
    table = spark.createDataFrame([d[:2] for d in docs], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in docs if i < 600], "doc_id long, toxic int")
    scores = rows(toxicity.score_toxicity(table, toxicity.fit_toxicity(table, labels)))
    assert all((scores[i][0] >= 0.5) == bad for i, _, bad in docs)


def test_interacting_terms_equal_plain_counts(monkeypatch):
    rng = np.random.default_rng(1)
    has, s = rng.random((1300, 12)) < 0.4, toxicity.Settings()
    bad = ((has[:, 0] ^ has[:, 5]) | (rng.random(1300) < 0.1)).astype(float)
    want = np.zeros(12, bool)
    for a, b in combinations(range(12), 2):
        x, y = has[:, a], has[:, b]
        cells = [x & y, x & ~y, ~x & y, ~x & ~y]
        both, one, other, none = (bad[c].mean() for c in cells)
        noise = bad.mean() * (1 - bad.mean()) * sum(1 / c.sum() for c in cells)
        want[[a, b]] |= (both - one - other + none) ** 2 / noise >= s.least_pair_chi2
    monkeypatch.setattr(toxicity, "_BLOCK", 5)
    got = toxicity.interacting_terms([np.flatnonzero(r) for r in has], bad, 12, s)
    assert want.sum() == 2 and (got == want).all()


def test_empty_tables(no_documents, model_path):
    for found in (
        lines.drop_shared_lines(no_documents), repeats.remove_repeats(no_documents), simhash.near_groups(no_documents),
        versions.version_fingerprints(no_documents), personal.personal_data(no_documents), pieces.encode_texts(no_documents, model_path),
        mixing.mix_sources(no_documents), mixing.mixed_documents(no_documents),
    ):
        assert found.collect() == []
