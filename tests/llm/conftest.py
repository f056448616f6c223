from __future__ import annotations

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score double, anchor string, range int"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared lines and passages, numbers that look
    personal, blanks of all kinds, empty and null texts, and one long run of a letter."""
    rng = random.Random(5)
    words = ["Alpha", "beta", "gamma", "delta", "Öl", "été", "zeta", "eta", "theta", "iota", "kappa", "中文"]

    def text(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", ". ", "\n", "\t", "  "]) for _ in range(n))

    shared = "  A line that Several documents hold \r"
    passage = text(80).replace("\n", " ")
    out: dict[int, str | None] = {i: text(rng.randint(1, 120)) for i in range(40)}
    out |= {40: None, 41: "", 42: "", 43: "\n\n", 44: " ", 45: "a" * 3000, 46: "a" * 450, 47: "x y"}
    out |= {50 + i: f"{text(9)}\n{shared}\n{text(9)}\n{shared.upper().strip()}" for i in range(4)}
    out |= {60 + i: text(12) + passage + text(12) for i in range(4)}
    long = text(400)
    out |= {70: long, 71: long, 72: long + "end", 73: long.replace("theta", "Theta", 1), 74: long.replace("iota", "jota", 2)}
    out[80] = (
        "mail a.b+c@mail.example.org or x@y.z_q@w.example. ips 1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 0010.0.0.1; cards "
        "4465758382889437 4465758382889437, 4465 7583 8288 9437; tel +1 (403) 555-9312 10.0.0.1, +44 20 7946 0958."
    )
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", None, 0.5, "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT)
