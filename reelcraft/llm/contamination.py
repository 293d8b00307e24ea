"""Benchmark passages inside training texts, through a positional inverted index.

The index stores where each benchmark term stands in the training texts. A
window of consecutive benchmark words is looked up by its two rarest terms: each
posting gives the place where the window would start, and only places on which
both lists agree are compared with the text itself. For proximity matches the two
lists need only meet within a few words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcraft.llm.tables import land
from reelcraft.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # after lower-casing: all ASCII but 0-9 and a-z

_BOTH_TERMS = "one != other or length = 1"  # a repeated row brings the same posting again


def words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; a null text has none."""
    split = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), _NO_WORD)
    return F.array_remove(split, "")


def _phrase_id(terms: Column | str) -> Column:
    return F.xxhash64(F.concat_ws(" ", terms))


def benchmark_windows(benchmark: DataFrame, window_words: int, id_col: str = "item_id",
                      text_col: str = "text") -> DataFrame:
    """``(item, window, length, terms)``: each item's runs of ``window_words`` words.

    A shorter item is one window, an item without words has none.
    """
    return (benchmark.select(F.col(id_col).cast("string").alias("item"),
                             words(F.col(text_col)).alias("words"))
            .where(F.size("words") > 0)
            .select("item", F.explode(F.sequence(
                F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))).alias("from"),
                "words")
            .select("item", F.slice("words", F.col("from"), window_words).alias("terms"))
            .select("item", _phrase_id("terms").alias("window"), F.size("terms").alias("length"),
                    "terms").distinct())


def positional_index(docs: DataFrame, terms: DataFrame, key: list[str],
                     text_col: str = "text") -> DataFrame:
    """``(*key, position, term)`` for every place in ``docs`` of a term in ``terms``."""
    return (docs.select(*key, F.posexplode(words(F.col(text_col))).alias("position", "term"))
            .join(terms, "term"))


def _rarest_postings(keyed: DataFrame, benchmark: DataFrame, key: list[str], text_col: str,
                     window_words: int) -> tuple[DataFrame, DataFrame]:
    """Windows with their items, and where each one's two rarest terms stand in the texts."""
    windows = land(benchmark_windows(benchmark, window_words), "benchmark-windows")
    phrases = windows.groupBy("window", "length", "terms").agg(F.collect_set("item").alias("items"))
    terms = land(phrases.select(F.explode("terms").alias("term")).distinct(), "benchmark-terms")
    index = land(positional_index(keyed, terms, key, text_col), "positional-index")

    # The two rarest places of every window, by their terms' counts in all texts.
    rarity = Window.partitionBy("window").orderBy("n", "offset")
    anchors = (phrases.select("window", "length", F.posexplode("terms").alias("offset", "term"))
               .join(index.groupBy("term").agg(F.count("*").alias("n")), "term")
               .withColumn("rank", F.row_number().over(rarity)).where("rank <= 2")
               .select("term", "window", "length", "offset"))
    return phrases, index.join(land(anchors, "rarest-terms"), "term")


def _exact_places(phrases: DataFrame, postings: DataFrame, key: list[str]) -> DataFrame:
    """``(*key, exact)``: places on which the lists of a window's two rarest terms agree."""
    starts = (postings
              .groupBy(*key, (F.col("position") - F.col("offset")).alias("start"), "window", "length")
              .agg(F.min("offset").alias("one"), F.max("offset").alias("other"))
              .where(_BOTH_TERMS))
    return starts.join(phrases.select("window", "items"), "window").select(
        *key, F.struct("start", "length", "window", "items").alias("exact"))


def _near_places(phrases: DataFrame, postings: DataFrame, key: list[str],
                 spare_words: int) -> DataFrame:
    """``(*key, near)``: regions in which both of a window's two rarest terms stand.

    Region r holds two stretches, r - 1 and r; words less than a stretch apart
    share a region.
    """
    number = F.floor(F.col("position") / (F.col("length") + spare_words)).cast("int")
    regions = (postings.withColumn("region", F.explode(F.array(number, number + 1)))
               .groupBy(*key, "window", "length", "region")
               .agg(F.min("offset").alias("one"), F.max("offset").alias("other"))
               .where(_BOTH_TERMS))
    return regions.join(phrases.select("window", "terms", "items"), "window").select(
        *key, F.struct("region", "length", "terms", "items").alias("near"))


def _stands(place: Column) -> Column:
    """Whether the window itself stands at the place."""
    text = F.slice("_words", F.greatest(place["start"], F.lit(0)) + 1, place["length"])
    return (place["start"] >= 0) & (_phrase_id(text) == place["window"])


def _held(place: Column, spare_words: int) -> Column:
    """Whether some stretch of the region holds all terms of the window."""
    size = place["length"] + spare_words
    starts = F.sequence(F.greatest((place["region"] - 2) * size + 1, F.lit(0)),
                        F.least((place["region"] + 1) * size, F.size("_words")) - 1)
    return F.exists(starts, lambda start: F.size(F.array_except(
        place["terms"], F.slice("_words", start + 1, size))) == 0)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", window_words: int = 10,
                   spare_words: int | None = None) -> DataFrame:
    """``docs`` with its benchmark matches; one row per row of ``docs``.

    Added columns: ``n_words``; ``hits``, the 0-based positions of all words that
    stand inside an occurrence of a window; and ``hit_items``, the sorted ids (as
    strings) of the items those windows come from. With ``spare_words`` there is
    also ``near_items``, the sorted ids of the items that the text holds at least
    loosely: all words of one of their windows stand, in any order, within a
    stretch of the window's length and ``spare_words`` more. All lists are empty
    for clean and for null texts. Columns of ``docs`` with these names are
    replaced. An empty benchmark matches nothing.
    """
    added = ["n_words", "hits", "hit_items"] + ["near_items"] * (spare_words is not None)
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in added))
    key = ["_id", "_text_hash"]
    keyed = docs.withColumns({"_id": F.col(id_col), "_text_hash": F.xxhash64(text_col)})
    phrases, postings = _rarest_postings(keyed, benchmark, key, text_col, window_words)
    places, lists = _exact_places(phrases, postings, key), {"exact": _stands}
    if spare_words is not None:
        places = places.unionByName(_near_places(phrases, postings, key, spare_words),
                                    allowMissingColumns=True)
        lists["near"] = lambda place: _held(place, spare_words)
    places = land(places.groupBy(*key).agg(*(F.collect_list(c).alias(f"_{c}") for c in lists)), "places")

    def covered(place: Column) -> Column:
        return F.sequence(place["start"], place["start"] + place["length"] - 1)

    # Texts are exchanged once whatever the number of matches; their words are not.
    same = [keyed[k].eqNullSafe(places[k]) for k in key]
    found = (keyed.join(places.hint("merge"), same, "left")
             .withColumn("_words", words(keyed[text_col]))
             .select(*(docs[f"`{c}`"] for c in docs.columns), F.size("_words").alias("n_words"),
                     *(F.filter(f"_{c}", test).alias(f"_{c}") for c, test in lists.items()))
             .withColumn("hits", _gathered(F.transform("_exact", covered), "int"))
             .withColumn("hit_items", _gathered(F.col("_exact.items"), "string")))
    if spare_words is not None:
        found = found.withColumn("near_items", _gathered(F.col("_near.items"), "string"))
    return found.drop("_exact", "_near")


def _gathered(lists: Column, kind: str) -> Column:
    """All distinct values of a list of lists in order; null becomes an empty list."""
    return F.coalesce(F.array_sort(F.array_distinct(F.flatten(lists))),
                      F.array().cast(f"array<{kind}>"))


def contamination_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many words benchmark windows cover, and from which items.

    ``near_items`` also names the items that a document holds in another order or
    with up to five words in between.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"), spare_words=5)
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.size("hits").cast("long").alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), "near_items")
