"""Ratings for unrated listings, estimated from what is known about them.

Genres, countries, directors and the decade are terms of a sparse vector, and a linear
model learns what each term adds to a rating. A penalty keeps terms that few rated
listings have near zero, so a listing with unknown attributes gets about the mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcraft.functions.casts import to_int
from reelcraft.functions.tokens import split_literal
from reelcraft.sources.tables import store

FEATURES = 1 << 18
MIDDLE = 5.0  # estimate where no listing at all is rated


@dataclass(frozen=True)
class RatingReport:
    """Root mean square errors over the held-out listings; None without any."""

    held_out: int
    model_error: float | None
    mean_error: float | None


def _terms(column: str) -> Column:
    names = F.transform(split_literal(F.coalesce(column, F.lit(""))), F.trim)
    return F.transform(F.filter(names, lambda name: name != ""), lambda name: F.concat(F.lit(f"{column}:"), name))


def rated_listings(rows: DataFrame) -> DataFrame:
    """``(movie_id, rating, terms)``: one row per listing. A rating above zero counts, the
    largest one of an id; of differing attributes the greatest text."""
    score = F.col("rating_score")
    rating = F.when((score > 0) & ~F.isnan(score), score)
    listings = rows.groupBy("movie_id").agg(
        F.max(rating).alias("rating"), F.max(to_int(F.col("year"), rows.schema["year"].dataType)).alias("year"),
        *(F.max(c).alias(c) for c in ("genres", "countries", "directors")))
    decade = F.when(F.col("year").isNotNull(), F.array(F.concat(F.lit("decade:"), F.floor(F.col("year") / 10))))
    return listings.select("movie_id", "rating", F.array_distinct(F.concat(
        F.coalesce(decade, F.array().cast("array<string>")), *map(_terms, ("genres", "countries", "directors")))).alias("terms"))


def estimate_ratings(rows: DataFrame, hold_out: int = 5, penalty: float = 0.3) -> tuple[DataFrame, RatingReport]:
    """``(movie_id, held_out, actual_rating, estimated_rating)`` for every unrated and
    held-out listing, and how well the held-out ones were met.

    Rated listings whose id is divisible by ``hold_out`` are not learned from. Estimates
    lie between 0 and 10.
    """
    listings = HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(
        store(rated_listings(rows), "rated-listings"))
    rated, held_out = F.col("rating").isNotNull(), F.col("movie_id") % hold_out == 0
    known = listings.where(rated & ~held_out)
    mean = known.agg(F.avg("rating")).first()[0]
    asked = listings.where(~rated | held_out)
    if mean is None:
        estimate = asked.withColumn("prediction", F.lit(MIDDLE))
    else:
        model = LinearRegression(labelCol="rating", regParam=penalty, maxIter=50, standardization=False,
                                 solver="l-bfgs").fit(known)
        estimate = model.transform(asked)
    found = store(estimate.select("movie_id", rated.alias("held_out"), F.col("rating").alias("actual_rating"),
                                  F.greatest(F.lit(0.0), F.least(F.lit(10.0), "prediction")).alias("estimated_rating")),
                  "estimated-ratings")
    errors = [F.sqrt(F.avg((F.col("actual_rating") - guess) ** 2))
              for guess in (F.col("estimated_rating"), F.lit(MIDDLE if mean is None else mean))]
    return found, RatingReport(*found.where("held_out").agg(F.count("*"), *errors).first())
