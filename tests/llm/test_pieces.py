"""Piece encoding against the sentencepiece library, and against plain merging."""

from __future__ import annotations

import os
import random

import pytest

from seatwise.llm import pieces

ODD = [None, "", " ", "  a b\tc \n▁x ﬁ ", "\x00a", "<s> <0x41>", "😀😀x", "▁" * 7, " " * 37 + "a", " " * 3000, "a" * 3000, "日本語",
       "\r\n\r\n  \t", "https://www.example.com/a_b?c=d&e=f", "def f(x):\n        return x", "ab" * 2000, "\U0010ffff", "é"]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


@pytest.fixture(scope="module")
def coder(model_file) -> pieces.PieceEncoder:
    with open(model_file, "rb") as file:
        return pieces.PieceEncoder(file.read())


def test_ids_equal_the_library(coder):
    rng = random.Random(4)
    vocabulary = list(coder.ids)
    mixed = ["".join(rng.choice(vocabulary).replace("▁", rng.choice(" ▁")) if rng.random() < 0.8
                     else chr(rng.choice([9, 10, 32, 97, 0x4E00 + rng.randrange(9000), 0x1F600]))
                     for _ in range(rng.randint(1, 14))) for _ in range(4000)]
    for text in ODD + mixed:
        ids = coder.encode(text)
        assert ids == coder.model.encode(text or ""), text


def test_backtracking_equals_plain_merging(coder):
    rng = random.Random(8)
    for _ in range(2000):
        run = "".join(rng.choices("aeinorst▁.,", k=rng.randint(1, 16)))
        assert coder.split(run) == coder.merge(run)


def test_forgotten_runs_encode_alike(coder, monkeypatch):
    texts = [f"word{i % 9} and{i % 7} more" for i in range(200)]
    want = [coder.encode(t) for t in texts]
    monkeypatch.setattr(pieces, "MOST_KEPT", 3)
    coder.clear()
    assert [coder.encode(t) for t in texts] == want


def test_every_row_is_encoded(spark, coder, model_file):
    rows = [(i, text, "x") for i, text in enumerate(ODD)] + [(None, "a b", "x"), (1, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = pieces.encode_texts(docs, model_file).collect()
    assert sorted((str(r["doc_id"]), r["ids"]) for r in got) == sorted((str(i), coder.encode(t)) for i, t, _ in rows)
    hashed = {r["doc_id"]: tuple(r)[1:] for r in pieces.digest_encodings(docs.where("doc_id > 1"), model_file).collect()}
    for i, text in enumerate(ODD[2:], 2):
        ids = coder.model.encode(text)
        assert hashed[i] == (len(ids), pieces.digest(",".join(map(str, ids))), pieces.digest(coder.model.decode(ids)))
    assert pieces.encode_texts(docs.limit(0), model_file).collect() == []
