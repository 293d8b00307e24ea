"""Prepare a training corpus: each stage works on what the one before it kept.

Toxic documents go, one document of each group of near copies stays, documents
that hold benchmark passages go, credentials are masked, and what is left is
encoded. ``STAGES`` can be run one by one; each takes the previous result as
``docs``, which has to read stored data.

``docs`` needs ``doc_id`` and ``text``, and ``source`` where credentials are masked.
All its columns pass through every stage, whatever their names. Null and empty texts are documents
without words: they are never toxic, contaminated or secret, and count as near
copies of each other. Ids may be null or repeat. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.llm.contamination import benchmark_hits
from reelcraft.llm.secrets import find_secrets, redact_secrets
from reelcraft.llm.sentencepiece_codec import encode_texts
from reelcraft.llm.simhash import near_duplicates
from reelcraft.llm.tables import land
from reelcraft.llm.toxicity import toxicity_column, train
from reelcraft.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that the operators don't read out of their way."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("document"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    """The original columns, with the text as the operator left it."""
    return packed.select(*(F.col(c if c == "text" else f"document.`{c}`") for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.7 under a model fitted to the labelled ones."""
    model = train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_column(model) < 0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first row of every group of near copies.

    Rows are told apart by a number, so repeated and null ids do no harm. The
    numbers are stored: they depend on how a scan splits the files, which may
    differ from one scan to the next.
    """
    numbered = land(_packed(docs).withColumn("row", F.monotonically_increasing_id()), "numbered")
    classes = near_duplicates(numbered, id_col="row", shingle_words=3, max_distance=2)
    copies = land(classes.where(F.col("row") != F.col("component_id")).select("row"), "near-copies")
    return _unpacked(numbered.join(copies.hint("merge"), "row", "left_anti"), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a run of ten benchmark words."""
    found = benchmark_hits(_packed(docs), read_table(spark, sf_dir, "benchmark"))
    return _unpacked(found.where(F.size("hits") == 0), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked; ``n_chars``, if there, counts the new text."""
    masked = _unpacked(redact_secrets(_packed(docs), find_secrets(docs)), docs.columns)
    if "n_chars" not in docs.columns:
        return masked
    changed = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(changed))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids in ``ids``, which replaces a column of that name."""
    encoded = encode_texts(_packed(docs))
    return encoded.select(*(F.col(c if c == "text" else f"document.`{c}`") for c in docs.columns if c != "ids"), "ids")


STAGES = [("toxicity", drop_toxic), ("near_copies", drop_near_copies),
          ("contamination", drop_contaminated), ("secrets", mask_secrets), ("encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), name)
    return docs
