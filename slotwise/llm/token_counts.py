"""Token counts of texts, as a tokenizer's own library gives them.

Only lengths leave the tokenizer. Texts are encoded in batches of about equal
bytes. A long text is cut where no token can reach across, so its parts have as
many tokens as the whole and no call needs much memory.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.storage import documents

MODEL_FILE = "piece_bpe_32k.model"
#: Tokens that fit in one training sequence.
TOKEN_LIMIT = 4096
#: Bytes encoded at once, and characters from which on a text is cut.
BATCH_BYTES, PART_CHARS = 1 << 20, 1 << 15


class TokenCounter:
    """Counts tokens with a SentencePiece model.

    A token is never longer than one of the model's pieces. Two neighbouring
    characters that no piece holds side by side therefore always end and begin
    a token. This needs a model that doesn't rewrite characters; with any other,
    texts are encoded whole.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(k).replace("▁", " ") for k in range(self.model.vocab_size())]
        self.characters = {c for piece in pieces for c in piece}
        self.joined = {piece[k : k + 2] for piece in pieces for k in range(len(piece) - 1)}
        sample = " a  ﬁ½①é  "
        self.rewrites = self.model.normalize(sample).replace("▁", " ").removeprefix(" ") != sample

    def _cut(self, text: str, start: int) -> int:
        """The first place from ``start`` on where the text can be cut, or its end."""
        for k in range(start, len(text)):
            pair = text[k - 1 : k + 1]
            if pair not in self.joined and pair[0] in self.characters and pair[1] in self.characters:
                return k
        return len(text)

    def parts(self, text: str, size: int = PART_CHARS) -> Iterator[tuple[str, str]]:
        """The text in parts of about ``size`` characters, each with the character before it ('' at the start)."""
        start = 0
        while not self.rewrites and len(text) - start > size:
            end = self._cut(text, start + size)
            yield text[max(start - 1, 0) : start], text[start:end]
            start = end
        if start < len(text):
            yield text[max(start - 1, 0) : start], text[start:]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        counts = np.zeros(len(texts), np.int64)
        owners: list[int] = []
        batch: list[str] = []
        filled = 0

        def encode() -> None:
            lengths = [len(ids) for ids in self.model.encode(batch, num_threads=1)]
            np.add.at(counts, owners, lengths)
            owners.clear()
            batch.clear()

        for owner, text in enumerate(texts):
            for before, part in self.parts(text):
                # A part is encoded behind the character before it, whose own tokens are taken off again.
                counts[owner] -= len(self.model.encode(before)) if before else 0
                owners.append(owner)
                batch.append(before + part)
                filled += len(part.encode())
                if filled >= BATCH_BYTES:
                    encode()
                    filled = 0
        if batch:
            encode()
        return counts


@lru_cache(maxsize=2)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    No begin, end or other special tokens are added. A null or empty text has 0
    bytes and tokens; repeated rows each give a row. Very long texts are encoded
    in parts with the same result. The model file is read once, by the caller's
    process, and sent along with the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(model).count(texts.to_pylist()))

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of ``documents`` under the model in ``tokenizer_dir`` (default: the environment's ``TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(documents(spark, data_dir), os.path.join(folder, MODEL_FILE))
