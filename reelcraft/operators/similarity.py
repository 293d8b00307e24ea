"""The most similar other texts of every text, without comparing all pairs.

A text is a vector of its pairs of neighbouring characters, each weighted by how
often it stands there and how rare it is in all texts; similarity is the cosine of
two vectors. Texts that are alike share rare pairs. So each text is filed under its
heaviest terms, as many as ``reach`` other texts hold together, and is compared with
the texts filed beside it: common terms take part in every comparison but lead to
none. Texts filed together are compared in blocks of bounded size.

What is shown is exact; a partner can be missed only if it shares none of the terms
that both texts are filed under. Equal texts are compared once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.functions.tokens import WHITESPACE_CLASS
from reelcraft.sources.tables import store

REACH = 600  # texts that the terms of a text lead to, at least
LEAST_TERMS = 6  # terms that a text is filed under, however common they are
BLOCK_TEXTS = 500  # texts that are compared with each other in one piece
TASK_ENTRIES = 20_000  # texts filed under a term that one task compares, on average

# Two neighbouring characters; the second half of a surrogate pair starts none.
CHARACTER_PAIR = r"(?s)(?=([^\x{DC00}-\x{DFFF}].))"


def longest_texts(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, text)``: every id's longest text, lower-cased and without white space."""
    longest = rows.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).groupBy(
        F.col(id_col).alias("id")).agg(F.max(F.struct(F.length(text_col), F.col(text_col).alias("t"))).alias("m"))
    text = F.regexp_replace(F.lower("m.t"), f"[{WHITESPACE_CLASS}]+", "")
    return longest.select("id", text.alias("text")).where(F.length("text") >= 2)


def pack_terms(numbers: np.ndarray, counts: np.ndarray) -> bytes:
    """A text's terms, by rising number, and how often each stands there, as a few bytes.

    Of how many texts hold a term only the step from the term before is kept. Equal
    digits of all values lie side by side, so that most of the bytes are zero.
    """
    steps = np.stack([np.diff(numbers >> 32, prepend=0), numbers & 0xFFFFFFFF, counts]).astype("<i8")
    return zlib.compress(steps.reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def unpack_terms(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`pack_terms` was given."""
    digits = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1)
    steps, places, counts = np.ascontiguousarray(digits.T).view("<i8").reshape(3, -1)
    return np.cumsum(steps) << 32 | places, counts


def term_weights(numbers: np.ndarray, counts: np.ndarray, total: int) -> np.ndarray:
    """Weights of a text's terms; the more texts hold a term, the less it counts."""
    return counts * np.log(total / (numbers >> 32))


def numbered_terms(texts: DataFrame, terms: Column, total: int) -> DataFrame:
    """``(term, number)`` of every term that some texts lack.

    The upper half of a number says how many texts hold the term, the lower half tells
    terms apart that equally many hold. Rare terms are many, so they are counted in parts.
    """
    parts = F.when(F.col("held") < 100, 64).otherwise(1)
    alike = Window.partitionBy("held", F.pmod("term", parts)).orderBy("term")
    place = F.row_number().over(alike) * parts + F.pmod("term", parts)
    return (texts.select("copies", F.explode(F.array_distinct(terms)).alias("term"))
            .groupBy("term").agg(F.sum("copies").alias("held")).where(F.col("held") < total)
            .select("term", F.shiftleft("held", 32).bitwiseOR(place).alias("number")))


def term_vectors(texts: DataFrame, total: int, reach: int, least_terms: int) -> DataFrame:
    """``(label, terms, keys)`` of every text in ``(label, copies, text)``.

    ``terms`` are packed; ``keys`` are the terms that the text is filed under, heaviest
    first. Texts whose terms are in all texts have no direction and are left out.

    The list of numbered terms is short beside the texts. As long as it is small, Spark
    takes it to the texts and moves no term of a text.
    """
    pairs = F.transform(F.regexp_extract_all("text", F.lit(CHARACTER_PAIR), 1), lambda pair: F.xxhash64(pair))
    numbered = store(numbered_terms(texts, pairs, total), "terms")
    terms = (texts.select("label", "text").repartition("label").select("label", F.explode(pairs).alias("term"))
             .groupBy("label", "term").agg(F.count("*").alias("count")))
    vectors = terms.join(numbered, "term").groupBy("label").agg(
        F.collect_list(F.struct("number", "count", "term")).alias("entries"))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for label, *columns in batch.itertuples(index=False):
                number, count, term = np.stack(columns)[:, np.argsort(columns[0])]
                order = np.lexsort((term, -term_weights(number, count, total)))
                filed = max(least_terms, np.searchsorted(np.cumsum(number[order] >> 32), reach) + 1)
                rows.append((label, pack_terms(number, count), term[order][:filed]))
            yield pd.DataFrame(rows, columns=["label", "terms", "keys"])

    return (vectors.select("label", *(F.col(f"entries.{name}").alias(name) for name in ("number", "count", "term")))
            .mapInPandas(packed, "label long, terms binary, keys array<long>"))


def filed_texts(vectors: DataFrame, block_texts: int) -> DataFrame:
    """``(label, block)``: the blocks in which a text is compared with others.

    The texts under one term are a block. Where there are too many, those with the
    same next heavy term stay together as far as a block has room.
    """
    after = F.concat(F.slice("keys", 2, F.size("keys")), F.slice("keys", 1, 1))
    entries = (vectors.select("label", "keys", after.alias("next"))
               .select("label", F.explode(F.arrays_zip("keys", "next")).alias("e"))
               .select("label", F.col("e.keys").alias("key"), "e.next"))
    pairs = entries.groupBy("key", "next").agg(F.count("*").alias("alike"))
    sizes = pairs.groupBy("key").agg(F.sum("alike").alias("filed"))

    def parts(size: str) -> Column:
        return F.when(F.col(size) > block_texts, F.ceil(2 * F.col(size) / block_texts)).otherwise(1)

    return (entries.join(pairs.join(sizes, "key").where(F.col("filed") > block_texts), ["key", "next"], "left")
            .select("label", F.xxhash64(
                "key", F.coalesce(F.pmod("next", parts("filed")), F.lit(0)),
                F.coalesce(F.pmod(F.xxhash64("label"), parts("alike")), F.lit(0))).alias("block")))


def block_similarity(terms: list[np.ndarray], weights: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """Cosines of all pairs of some unit vectors, ``columns`` terms at a time."""
    row = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    distinct, column = np.unique(np.concatenate(terms), return_inverse=True)
    weight, found = np.concatenate(weights), np.zeros((len(terms), len(terms)))
    for start in range(0, len(distinct), columns):
        part = np.zeros((len(terms), min(columns, len(distinct) - start)))
        here = (column >= start) & (column < start + columns)
        part[row[here], column[here] - start] = weight[here]
        found += part @ part.T
    return found


def _first(found: pd.DataFrame, k: int) -> pd.DataFrame:
    found = found.sort_values(["label", "similarity", "other"], ascending=[True, False, True])
    found = found[~found.duplicated(["label", "other"])]
    return found[found.groupby("label").cumcount() < k]


def similar_texts(rows: DataFrame, id_col: str, text_col: str, k: int = 10, reach: int = REACH,
                  least_terms: int = LEAST_TERMS, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """``(id, rank, similar_id, similarity)``: up to ``k`` most similar others of every id.

    Of several texts of an id the longest counts. Higher similarities come first, then
    smaller ids; only similarities above zero are shown.
    """
    listings = store(longest_texts(rows, id_col, text_col), "texts")
    texts = listings.groupBy("text").agg(F.min("id").alias("label"), F.count("*").alias("copies"))
    texts = store(texts, "distinct-texts")
    total = texts.agg(F.sum("copies")).first()[0] or 0
    vectors = store(term_vectors(texts, total, reach, least_terms), "text-vectors")
    entries = store(filed_texts(vectors, block_texts), "filed-texts")
    tasks = -(-entries.count() // TASK_ENTRIES) or 1

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        labels = group["label"].to_numpy()
        unpacked = [unpack_terms(packed) for packed in group["terms"]]
        terms = [numbers for numbers, _ in unpacked]
        weights = [term_weights(numbers, counts, total) for numbers, counts in unpacked]
        weights = [weight / np.linalg.norm(weight) for weight in weights]
        filed = pd.DataFrame({"row": np.repeat(np.arange(len(group)), group["blocks"].map(len)),
                              "block": np.concatenate(group["blocks"].to_list())})
        found = []
        for _, members in filed.groupby("block")["row"]:
            at = members.unique()
            if len(at) > 1:
                cosine = block_similarity([terms[n] for n in at], [weights[n] for n in at])
                np.fill_diagonal(cosine, 0)
                best = np.argpartition(-cosine, min(k, len(at) - 1), axis=1)[:, :k]
                found.append(np.stack([np.repeat(at, best.shape[1]), at[best.ravel()],
                                       np.take_along_axis(cosine, best, axis=1).ravel()]))
        row, other, similarity = np.concatenate(found, axis=1) if found else np.empty((3, 0))
        pairs = pd.DataFrame({"label": labels[row.astype(int)], "other": labels[other.astype(int)],
                              "similarity": similarity.clip(max=1.0)})
        return _first(pairs[pairs["similarity"] > 0], k)

    bundles = (entries.groupBy(F.pmod(F.xxhash64("block"), F.lit(tasks)).alias("task"), "label")
               .agg(F.collect_set("block").alias("blocks")).join(vectors.drop("keys"), "label"))
    pairs = (bundles.groupBy("task").applyInPandas(compare, "label long, other long, similarity double")
             .repartition("label").groupBy("label", "other").agg(F.max("similarity").alias("similarity")))
    best = Window.partitionBy("label").orderBy(F.desc("similarity"), "other")
    pairs = store(pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place"),
                    "similar-texts")

    # Every text stands for its first k + 1 ids: no list can show more of them.
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    named = listings.select("id", digest).join(texts.select("label", digest), "digest").select("id", "label")
    ids = Window.partitionBy("label").orderBy("id")
    firsts = (named.withColumn("place", F.row_number().over(ids)).where(F.col("place") <= k + 1)
              .select(F.col("label").alias("other"), F.col("id").alias("similar_id")))
    itself = vectors.select("label", F.col("label").alias("other"), F.lit(1.0).alias("similarity"))
    order = Window.partitionBy("label").orderBy(F.desc("similarity"), "similar_id")
    lists = (pairs.unionByName(itself).join(firsts, "other").withColumn("place", F.row_number().over(order))
             .where(F.col("place") <= k + 1).groupBy("label")
             .agg(F.array_sort(F.collect_list(F.struct("place", "similar_id", "similarity"))).alias("list")))
    others = F.slice(F.filter("list", lambda x: x["similar_id"] != F.col("id")), 1, k)
    return (named.join(lists, "label").select("id", F.posexplode(others).alias("at", "one"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("rank"), "one.similar_id", "one.similarity"))
