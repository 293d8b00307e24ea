"""Analytical queries over prepared movie listings.

Every grouped query is an ``explode`` (narrow) followed by one hash
aggregation with a map-side partial step, so a hot group (the most common
genre, the unknown director) is pre-reduced in every task before the shuffle
and never lands whole in one task. Means are summed exactly
(:mod:`reelcraft.functions.stats`) so ties in rankings are real ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.functions.stats import EXACT_DECIMAL, exact_mean
from reelcraft.operators.cleaning import baseline_movies
from reelcraft.functions.tokens import split_literal, words

_MEAN = "_exact_mean"


def explode_multivalue(df: DataFrame, column: str, alias: str, sep: str = "/",
                       keep: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """One row per token of ``column`` split at literal ``sep``.

    Tokens are neither trimmed nor de-duplicated; empty tokens stay; a null
    value gives no rows. ``position`` names an optional 1-based index column.
    """
    exploded = F.posexplode(split_literal(F.col(column), sep)).alias("_pos", alias)
    out = df.select(*keep, exploded)
    if position:
        out = out.withColumn(position, (F.col("_pos") + 1).cast("int"))
        return out.select(*keep, position, alias)
    return out.drop("_pos")


def rating_groups(df: DataFrame, keys: Sequence[str], rating: str = "rating_score") -> DataFrame:
    """``keys``, movie_count, avg_rating (double) and the exact mean for sorting."""
    mean = exact_mean(F.col(rating))
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("movie_count"), mean.alias(_MEAN))
            .withColumn("avg_rating", F.col(_MEAN).cast("double")))


def token_rating(movies: DataFrame, column: str, alias: str, sep: str = "/",
                 rating: str = "rating_score") -> DataFrame:
    """Count and mean rating per token of a multi-valued column (unsorted)."""
    tokens = explode_multivalue(movies, column, alias, sep, keep=[rating])
    return rating_groups(tokens, [alias], rating)


def _by_rating(groups: DataFrame, key: str) -> DataFrame:
    return groups.orderBy(F.col(_MEAN).desc(), F.col("movie_count").desc(), F.col(key).asc())


def genre_rating(movies: DataFrame, column: str = "genres", alias: str = "genre",
                 sep: str = "/") -> DataFrame:
    """(genre, movie_count, avg_rating) by mean desc, count desc, genre."""
    groups = token_rating(movies, column, alias, sep)
    return _by_rating(groups, alias).select(alias, "movie_count", "avg_rating")


def country_rating(movies: DataFrame, sep: str = "/") -> DataFrame:
    """(country, movie_count, avg_rating); null countries give no rows."""
    return genre_rating(movies, "countries", "country", sep)


def genre_rating_top(raw: DataFrame, n: int = 20, sep: str = "/") -> DataFrame:
    """Baseline genre query on raw listings: the lighter baseline preset (needs
    genres and rating_score, drops only unusable ratings, fills genres), then
    the first ``n`` rows of the genre rating order (a top-n, no full sort)."""
    groups = token_rating(baseline_movies(raw), "genres", "genre", sep)
    return _by_rating(groups, "genre").limit(n).select("genre", "movie_count", "avg_rating")


def year_trend(movies: DataFrame) -> DataFrame:
    """(year, movie_count, avg_rating) by year; years without rows are absent."""
    return (rating_groups(movies, ["year"]).orderBy("year")
            .select("year", "movie_count", "avg_rating"))


def genre_year_trend(movies: DataFrame, sep: str = "/") -> DataFrame:
    """(genre, year, movie_count, avg_rating) by genre then year."""
    tokens = explode_multivalue(movies, "genres", "genre", sep, keep=["year", "rating_score"])
    return (rating_groups(tokens, ["genre", "year"]).orderBy("genre", "year")
            .select("genre", "year", "movie_count", "avg_rating"))


def director_top_n(movies: DataFrame, n: int = 20, sep: str = "/") -> DataFrame:
    """The ``n`` directors with the most listings: count desc, mean desc, name."""
    groups = token_rating(movies, "directors", "director", sep)
    return (groups.orderBy(F.col("movie_count").desc(), F.col(_MEAN).desc(),
                           F.col("director").asc())
            .limit(n).select("director", "movie_count", "avg_rating"))


def yearly_top_three(movies: DataFrame, k: int = 3) -> DataFrame:
    """At most ``k`` best-rated listings per year, ties broken by title then id.

    Filtering ``row_number`` against a literal lets Spark insert a per-task
    group limit before the shuffle, so only k rows per year and task move.
    """
    order = [F.col("rating_score").desc(), F.col("title").asc()]
    if "movie_id" in movies.columns:
        order.append(F.col("movie_id").asc())
    w = Window.partitionBy("year").orderBy(*order)
    return (movies.select("year", "title", "rating_score",
                          *(["movie_id"] if "movie_id" in movies.columns else []))
            .withColumn("rank_in_year", F.row_number().over(w))
            .filter(F.col("rank_in_year") <= k)
            .orderBy("year", "rank_in_year")
            .select("year", F.col("rank_in_year").cast("int").alias("rank_in_year"),
                    "title", "rating_score"))


def movie_vs_genre_average(movies: DataFrame, sep: str = "/", salt_buckets: int = 32
                           ) -> DataFrame:
    """Each listing's rating beside the mean of each of its genre tokens.

    Aggregate-then-join rather than a window over genre: a window would sort
    a hot genre's rows in one task. The means are pre-aggregated per task;
    the token rows carry a deterministic salt and the (small) means table is
    repeated once per salt value, so even a shuffle join spreads a genre that
    holds a large share of the rows over ``salt_buckets`` tasks. Adaptive
    execution still broadcasts the means when their measured size is small.
    """
    if "movie_id" not in movies.columns:
        raise ValueError(f"movie_id is required; actual columns={movies.columns}")
    tokens = explode_multivalue(movies, "genres", "genre", sep,
                                keep=["movie_id", "title", "rating_score"], position="_pos")
    means = (tokens.groupBy("genre")
             .agg(exact_mean(F.col("rating_score")).alias(_MEAN))
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))))
    salted = tokens.withColumn("_salt", F.pmod(F.xxhash64("movie_id", "_pos"),
                                               F.lit(salt_buckets)).cast("int"))
    diff = F.col("rating_score").cast(EXACT_DECIMAL)
    joined = (salted.join(means, ["genre", "_salt"], "inner")
              .withColumn("_diff", diff - F.col(_MEAN)))
    return (joined.orderBy(F.col("_diff").desc(), "title", "genre", "movie_id")
            .select("genre", "movie_id", "title", "rating_score",
                    F.col(_MEAN).cast("double").alias("genre_avg_rating"),
                    F.col("_diff").cast("double").alias("difference_from_genre_avg")))


def word_count(df: DataFrame, column: str) -> DataFrame:
    """(word, count) of lower-cased white-space separated words, count desc then word."""
    return (df.select(F.explode(words(F.col(column))).alias("word"))
            .groupBy("word").count()
            .orderBy(F.col("count").desc(), F.col("word").asc()))


def top_words(df: DataFrame, column: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts.

    Counts are exact: the partial aggregation already collapses each task's
    words before the shuffle, so exact counting costs about what a sketch
    would, and the answer carries no estimation error.
    """
    return word_count(df, column).limit(k)


def genre_rating_quantiles(movies: DataFrame, quantiles: Sequence[float] = (0.5, 0.9),
                           accuracy: int = 10000, sep: str = "/") -> DataFrame:
    """Per genre token: exact count and approximate rating quantiles.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a hot
    genre is summarised per task and merged; the rank error is at most
    1/accuracy of the group size.
    """
    tokens = explode_multivalue(movies, "genres", "genre", sep, keep=["rating_score"])
    q = F.percentile_approx("rating_score", list(quantiles), accuracy)
    return (tokens.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("movie_count"), q.alias("_q"))
            .select("genre", "movie_count",
                    *[F.col("_q")[i].alias(name) for i, name in
                      enumerate(_quantile_names(quantiles, "rating"))])
            .orderBy("genre"))


def _quantile_names(quantiles: Sequence[float], stem: str) -> list[str]:
    names = []
    for q in quantiles:
        names.append(f"median_{stem}" if q == 0.5 else f"p{round(q * 100)}_{stem}")
    return names


def distinct_directors_per_year(movies: DataFrame, rsd: float = 0.01,
                                sep: str = "/") -> DataFrame:
    """(year, movie_count, distinct_directors) with a HyperLogLog++ estimate.

    One pass over the exploded tokens: each listing's first token (there is
    always one for non-null text) counts the listing exactly, and every token
    feeds a mergeable distinct-count sketch, so a busy year is summarised per
    task before the shuffle.
    """
    tokens = explode_multivalue(movies, "directors", "director", sep, keep=["year"],
                                position="_pos1")
    return (tokens.groupBy("year")
            .agg(F.count_if(F.col("_pos1") == 1).alias("movie_count"),
                 F.approx_count_distinct("director", rsd).alias("distinct_directors"))
            .orderBy("year"))


def director_genre_profile(movies: DataFrame, min_listings: int = 5,
                           sep: str = "/") -> DataFrame:
    """Per director token with at least ``min_listings`` listings, listings and
    mean rating per genre token of those listings. A listing that names a
    director or a genre twice counts once for it.

    Both multi-valued columns are exploded (one row per director and genre
    token pair of a listing) and aggregated once; the director totals come
    from a second partial aggregation and a join sized at run time.
    """
    def tokens(column: str):
        return F.array_distinct(split_literal(F.col(column), sep))

    credits = movies.select("genres", "rating_score", F.explode(tokens("directors")).alias("director"))
    pairs = credits.select("director", "rating_score", F.explode(tokens("genres")).alias("genre"))
    per_pair = rating_groups(pairs, ["director", "genre"])
    directors = (credits.groupBy("director").agg(F.count(F.lit(1)).alias("director_listings"))
                 .filter(F.col("director_listings") >= min_listings))
    return (per_pair.join(directors, "director")
            .orderBy(F.col("director_listings").desc(), "director",
                     F.col("movie_count").desc(), "genre")
            .select("director", "director_listings", "genre", "movie_count", "avg_rating"))


def country_genre_share(movies: DataFrame, sep: str = "/") -> DataFrame:
    """(country, genre, country_listings, listings, genre_share): which part of a
    country's listings has each genre. A listing counts once for a country and a
    genre that it repeats; null countries give no rows.
    """
    def tokens(column: str):
        return F.explode(F.array_distinct(split_literal(F.col(column), sep)))

    credits = movies.select("genres", tokens("countries").alias("country"))
    totals = credits.groupBy("country").agg(F.count(F.lit(1)).alias("country_listings"))
    pairs = credits.select("country", tokens("genres").alias("genre"))
    return (pairs.groupBy("country", "genre").agg(F.count(F.lit(1)).alias("listings"))
            .join(totals, "country")
            .select("country", "genre", "country_listings", "listings",
                    (F.col("listings") / F.col("country_listings")).alias("genre_share")))


def genre_decade_trend(movies: DataFrame, sep: str = "/") -> DataFrame:
    """(genre, decade, movie_count, avg_rating, change_from_previous): per genre
    token and decade (year truncated to a multiple of 10, floor for negative
    years), listings and exact mean rating, and the change of the mean from
    the genre's previous decade that has listings (null for its first).

    The window runs over the aggregated rows, at most one per decade of a
    genre, so a hot genre is never ordered row by row.
    """
    tokens = explode_multivalue(movies, "genres", "genre", sep, keep=["year", "rating_score"])
    decades = tokens.withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    groups = rating_groups(decades, ["genre", "decade"])
    previous = F.lag(_MEAN).over(Window.partitionBy("genre").orderBy("decade"))
    return (groups.withColumn("_change", F.col(_MEAN) - previous)
            .orderBy("genre", "decade")
            .select("genre", "decade", "movie_count", "avg_rating",
                    F.col("_change").cast("double").alias("change_from_previous")))
