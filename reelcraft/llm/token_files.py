"""Token ids of a corpus in compact binary files, in document order.

A file is a sequence of segments, each followed by a line feed:

* ``TIDS``, then as little-endian integers: number of documents, of blocks and of
  ids per block (32 bits each), number of ids (64), length of the index (32);
* the index, deflated: document ids, ids per document (64 bits each, the smallest
  value for a null id), the share of each vocabulary entry, and the blocks'
  lengths and checksums of their ids (32 bits each);
* the range-coded blocks. Each can be decoded by itself.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelcraft.llm.range_coder import BLOCK_IDS, decode_blocks, encode_blocks, frequencies
from reelcraft.session import fresh_work_dir, resolve_path
from reelcraft.sources.tables import read_table

_HEADER = struct.Struct("<4sIIIQI")
_NULL_ID = -(1 << 63)
_SEGMENT_IDS = 1 << 23  # a segment is closed once it holds so many ids
_PIECE_BYTES = 1 << 23  # texts are tokenized in pieces of about this size
_TABLE_BYTES = 1 << 27  # the word table is started anew once it takes up more memory than this
_ENTRY_BYTES = 150  # what Python adds to the bytes of a word and its ids

# Steps that lower-case texts and keep letters and punctuation apart.
_PARTING = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "behavior": "Removed", "invert": True, "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
# Letters that no normal form changes, and marks that may follow them.
_PLAIN_WORD = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:-@\\[-`{-~]*)$"
_LOWER_LETTERS = re.compile("[a-zß-öø-ÿ]+")


class WordTokenizer:
    """Tokenizes texts whose tokens never hold a space, each distinct word once.

    Where the model takes the steps above, "Then," has the ids of "then" and of ",",
    and the table holds these two. Any other word is looked up as it stands.
    """

    def __init__(self, config: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_str(config)
        if self.model.get_vocab_size() > 50_000:
            raise ValueError("the file format holds ids of vocabularies up to 50,000 entries")
        steps = json.loads(config)
        self.parting = all(steps[name] == step for name, step in _PARTING.items())
        self.merges = self.model.model
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.symbols = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(ord("ß"), ord("ÿ") + 1)}
        self.table: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 16-bit integers."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), b"").to_pylist()

    def _word_ids(self, words: pa.Array) -> pa.Array:
        if not self.parting:
            return self._look_up(words)
        plain = pc.extract_regex(words, _PLAIN_WORD)
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(plain, "letters")), words)
        marks = pc.fill_null(pc.struct_field(plain, "marks"), "")
        return pc.binary_join_element_wise(*(self._look_up(part.dictionary).take(part.indices) for part in (
            letters.dictionary_encode(), marks.dictionary_encode())), b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        words = words.to_numpy(zero_copy_only=False).tolist()
        if self.held > _TABLE_BYTES:
            self.table, self.held = {}, 0
        packed = list(map(self.table.get, words))
        if None in packed:
            self._learn([word for word, ids in zip(words, packed) if ids is None])
            packed = list(map(self.table.__getitem__, words))
        return pa.array(packed, pa.binary())

    def _learn(self, words: list[str]) -> None:
        # Lower-case letters are one piece to the model: only its merges are left to apply.
        merged = list(filter(_LOWER_LETTERS.fullmatch, words)) if self.parting else []
        whole = list(set(words).difference(merged))
        merge, symbols = self.merges.tokenize, self.symbols
        ids, ends = [], [0]
        for word in merged:
            ids += [token.id for token in merge(word if word.isascii() else word.translate(symbols))]
            ends.append(2 * len(ids))
        for coded in self.model.encode_batch_fast(whole, add_special_tokens=False):
            ids += coded.ids
            ends.append(2 * len(ids))
        packed = np.array(ids, "<u2").tobytes()
        self.table.update(zip(merged + whole, (packed[start:end] for start, end in pairwise(ends))))
        self.held += sum(map(len, words)) + len(packed) + _ENTRY_BYTES * len(words)


@lru_cache(maxsize=1)
def word_tokenizer(config: str) -> WordTokenizer:
    """The tokenizer of this process, so that later tasks find the words of earlier ones."""
    return WordTokenizer(config)


def pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the texts of ``column`` pass a multiple of the piece size."""
    place = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64) // _PIECE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def pack_segment(doc_ids: list[int | None], texts: list[bytes], vocabulary: int) -> bytes:
    """One segment from the documents' packed 16-bit ids."""
    ids = np.frombuffer(b"".join(texts), "<u2")
    shares = frequencies(np.bincount(ids, minlength=vocabulary))
    steps = min(BLOCK_IDS, max(1, len(ids)))
    blocks = np.zeros(-(-len(ids) // steps) * steps, np.uint16)
    blocks[:len(ids)] = ids
    blocks = blocks.reshape(-1, steps)
    coded = encode_blocks(blocks, shares)
    index = zlib.compress(b"".join((
        np.array([_NULL_ID if i is None else i for i in doc_ids], "<i8").tobytes(),
        np.array([len(t) // 2 for t in texts], "<i8").tobytes(), shares.astype("<u4").tobytes(),
        np.array([len(c) for c in coded], "<u4").tobytes(),
        np.array([zlib.crc32(b) for b in blocks], "<u4").tobytes())), 1)
    header = _HEADER.pack(b"TIDS", len(texts), len(coded), steps, len(ids), len(index))
    return b"".join((header, index, *coded))


def segments(data: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, list[bytes], int]]:
    """Of each segment: number of ids, index columns, blocks and ids per block."""
    at = 0
    while at < len(data):
        magic, docs, blocks, steps, count, size = _HEADER.unpack_from(data, at)
        if magic != b"TIDS":
            raise ValueError(f"no segment at byte {at}")
        at += _HEADER.size
        index = zlib.decompress(data[at:at + size])
        at += size
        doc_ids, lengths = np.frombuffer(index, "<i8", 2 * docs).reshape(2, docs)
        rest = np.frombuffer(index, "<u4", offset=16 * docs)
        sizes, sums = rest[len(rest) - 2 * blocks:].reshape(2, blocks)
        ends = at + np.cumsum(sizes, dtype=np.int64)
        coded = [data[end - n:end] for end, n in zip(ends.tolist(), sizes.tolist())]
        yield count, doc_ids, lengths, rest[:len(rest) - 2 * blocks], (coded, sums), steps
        at += int(sizes.sum()) + 1


def unpack_segment(count: int, shares: np.ndarray, coded: list[bytes], sums: np.ndarray,
                   steps: int) -> np.ndarray:
    """The segment's ids; a damaged block raises an error."""
    blocks = decode_blocks(coded, steps, shares.astype(np.int64)).astype("<u2", copy=False)
    for number, (block, total) in enumerate(zip(blocks, sums)):
        if zlib.crc32(block.tobytes()) != total:
            raise ValueError(f"block {number} is damaged")
    return blocks.ravel()[:count]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every whole text and write the ids under ``path`` in order of ``id_col``.

    Every document ends with ``end_id``; null and empty texts hold nothing else.
    Null ids come first, and rows that repeat an id are ordered by their text.
    Other columns are not read.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(tokenizer_path, encoding="utf-8") as file:
        config = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(config), np.array([end_id], "<u2").tobytes()
        vocabulary = max(tokenizer.model.get_vocab_size(), end_id + 1)
        ids, texts, size = [], [], 0
        for batch in batches:
            for part in pieces(batch, "text"):
                coded = [t + end for t in tokenizer.encode(part["text"])]
                ids += part["id"].to_pylist()
                texts += coded
                size += sum(map(len, coded)) // 2
                if size >= _SEGMENT_IDS:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([pack_segment(ids, texts, vocabulary)], pa.binary())], ["value"])
                    ids, texts, size = [], [], 0
        if texts:
            yield pa.RecordBatch.from_arrays(
                [pa.array([pack_segment(ids, texts, vocabulary)], pa.binary())], ["value"])

    text = F.coalesce(text_col, F.lit(""))
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
               .repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", "text"))
    (ordered.mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\n").text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the files under ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [sum(s[0] for s in segments(c.as_py())) for c in batch["content"]]
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(totals, pa.int64())],
                                             ["path", "total"])

    # One row per file. The writer numbers its files in document order.
    totals = sorted(files.mapInArrow(count, "path string, total long").collect(),
                    key=lambda row: int(re.search(r"part-(\d+)", row["path"])[1]))
    before, done = {}, 0
    for row in totals:
        before[row["path"]] = done
        done += row["total"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                start = before[name]
                for total, doc_ids, lengths, shares, (coded, sums), steps in segments(content.as_py()):
                    ids = unpack_segment(total, shares, coded, sums, steps).astype("<u4")
                    ends = np.cumsum(lengths)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids, mask=doc_ids == _NULL_ID), pa.array(start + ends - lengths),
                        pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, lengths)], pa.binary())],
                        ["doc_id", "start", "ids"])
                    start += total
    return files.mapInArrow(unpack, "doc_id long, start long, ids binary")


def token_file_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' ids to token files and report what the files hold."""
    path = resolve_path(fresh_work_dir(spark, "token-files"))
    write_token_files(read_table(spark, sf_dir, "documents"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
