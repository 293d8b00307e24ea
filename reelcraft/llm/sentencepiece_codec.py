"""SentencePiece encoding and decoding over a table of distinct marked words.

The model turns every space into a marker. When no piece holds a marker behind
another character, pieces never cross from one marked word into the next, so a
text's ids are its marked words' ids side by side. Each task keeps a table of
the distinct marked words it has met, segments each once, and joins the ids back
by position. The table stays with the task: a table for the whole corpus would
send every occurrence of every word through a shuffle.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelcraft.sources.tables import read_table

MARK = "▁"
_MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
_TABLE_BYTES = 1 << 25  # the table is started anew once it takes up more memory than this
_ENTRY_BYTES = 200  # what Python adds to the bytes of a word and its ids


class ChunkEncoder:
    """Encodes texts with one model through a table of distinct marked words."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("pieces of this model cross from one word into the next")
        if self.model.normalize("a  ﬁ ") != f"{MARK}a{MARK}{MARK}ﬁ{MARK}":
            raise ValueError("this model's normalizer does more than mark the words")
        # A marker alone: the one word that the model would not see as a text.
        self.lone = {MARK: np.array([self.model.piece_to_id(MARK)], "<u4").tobytes()}
        self.table, self.held = dict(self.lone), 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [_MARKED_WORD.findall(n) for n in self.model.normalize(texts)]
        if self.held > _TABLE_BYTES:
            self.table, self.held = dict(self.lone), 0
        new = list(set().union(*split).difference(self.table))
        # The model itself puts a marker before every text it is given.
        plain = [word[1:].replace(MARK, " ") for word in new]
        ids = self.model.encode(plain, num_threads=1)
        packed = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        ends = [4 * end for end in accumulate(map(len, ids))]
        self.table.update(zip(new, (packed[s:e] for s, e in zip([0, *ends], ends))))
        self.held += sum(map(len, new)) + len(packed) + _ENTRY_BYTES * len(new)
        ids_of = self.table.__getitem__
        return [b"".join(map(ids_of, words)) for words in split]

    def decode(self, packed: list[bytes]) -> list[str]:
        """Texts of packed ids; begin and end ids decode to nothing."""
        return [self.model.decode(np.frombuffer(ids, "<u4").tolist()) for ids in packed]


def default_model_path() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "ids",
                 decoded_col: str = "decoded", model_path: str | None = None,
                 batch_texts: int = 512) -> DataFrame:
    """``docs`` with the ids of every whole text and the text that they decode to.

    ``ids_col`` holds begin id, text ids and end id as little-endian unsigned
    32-bit integers. Null and empty texts give the begin and end ids and decode
    to an empty text. Columns of ``docs`` that have the two new names are
    replaced, all others are kept. There is no shuffle. The model is read once,
    where this function is called, and travels with the tasks.
    """
    with open(model_path or default_model_path(), "rb") as file:
        model = file.read()

    @F.pandas_udf("ids binary, decoded string")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = ChunkEncoder(model)
        begin, end = (np.array([i], "<u4").tobytes()
                      for i in (encoder.model.bos_id(), encoder.model.eos_id()))
        for batch in texts:
            ids, decoded = [], []
            for start in range(0, len(batch), batch_texts):
                plain = batch.iloc[start:start + batch_texts].fillna("").tolist()
                part = [begin + i + end for i in encoder.encode(plain)]
                ids += part
                decoded += encoder.decode(part)
            yield pd.DataFrame({"ids": ids, "decoded": decoded})

    keep = [c for c in docs.columns if c not in (ids_col, decoded_col)]
    result = docs.select(*(F.col(f"`{c}`") for c in keep), encoded(text_col).alias("_encoded"))
    return result.select(*(F.col(f"`{c}`") for c in keep), F.col("_encoded.ids").alias(ids_col),
                         F.col("_encoded.decoded").alias(decoded_col))


def token_digest_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the decoded text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_texts(docs).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
