"""Token counts against whole texts given to the tokenizer's library. All texts are made up here."""

from __future__ import annotations

import os
import random

import pytest

from slotwise.llm import token_counts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_counts.MODEL_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no model")


@pytest.fixture(scope="module")
def counter():
    with open(MODEL, "rb") as file:
        return token_counts.TokenCounter(file.read())


def _texts() -> list[str]:
    draw = random.Random(5)
    letters = ["the", " ", " ", "  ", "\n", "\t", "ing", "é", "ß", "漢", "😀", "0", "19", "▁", "<s>", "</s>", "<unk>", "<0x41>", ".", " ", "é", "\x00", "\r\n", "ﬁ"]
    return ["".join(draw.choice(letters) for _ in range(draw.randrange(400))) for _ in range(300)]


def test_parts_have_the_tokens_of_the_whole(counter):
    assert not counter.rewrites
    for size in (1, 7, 50):
        for text in _texts():
            parts = list(counter.parts(text, size))
            assert "".join(part for _, part in parts) == text
            total = sum(len(counter.model.encode(before + part)) - len(counter.model.encode(before)) for before, part in parts)
            assert total == len(counter.model.encode(text)), (size, text)


def test_counts_of_a_table(spark, counter):
    long = " ".join(f"word{k} of\n" for k in range(60_000))
    texts = [None, "", " ", "a", long, "x" * 300_000, " " * 100_000, *_texts()]
    rows = [(k, text) for k, text in enumerate(texts)] + [(3, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS n_tokens", "1 AS n_bytes")
    found = sorted(tuple(r) for r in token_counts.count_tokens(docs, MODEL).collect())
    sizes = [(k, len((text or "").encode()), len(counter.model.encode(text or ""))) for k, text in rows]
    assert found == sorted((k, n, tokens, tokens > 4096) for k, n, tokens in sizes)
    assert token_counts.count_tokens(docs.limit(0), MODEL).count() == 0
