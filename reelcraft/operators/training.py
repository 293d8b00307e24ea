"""Data-parallel image classification.

* :func:`prepare_features` - usable images, de-duplicated, scaled to [0, 1],
  and the first n of each subset by id (a top-n, not a sort of everything).
* :func:`epoch_shards` - a seeded per-epoch shuffle dealt into equal worker
  shards and batches. Global positions come from hash-prefix buckets: a
  small per-bucket count table gives each bucket its offset, and row numbers
  inside each bucket finish the job, so no step ever orders all rows in one
  task.
* :func:`train_classifier` - multinomial logistic regression fitted by L-BFGS;
  every iteration computes the gradient on all partitions and combines them with
  a tree aggregation (the data-parallel "all-reduce").
* :func:`train_by_batches` - the same kind of model fitted by workers that run side by
  side and combine their gradients after every batch.
* :func:`predict_classes`, :func:`classification_metrics` - scoring and
  evaluation as ordinary DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from reelcraft.sources.tables import store

PIXELS = 784
CLASSES = 10
TRAIN_SIZE = 12_000
TEST_SIZE = 2_000
SEED = 2026
# An early stop: a few hundred images can be told apart without error, and the
# weights would grow for ever.
MAX_ITER = 30
# Batches of one worker that lie in one partition.
PART_BATCHES = 16


def usable_images(images: DataFrame, pixels: int = PIXELS, classes: int = CLASSES) -> DataFrame:
    """Rows whose pixel array has exactly ``pixels`` bytes (0..255) and a valid label,
    one row per image id (rows sharing an id are copies)."""
    ok = (F.col("pixels").isNotNull() & (F.size("pixels") == pixels)
          & F.forall("pixels", lambda p: p.isNotNull() & (p >= 0) & (p <= 255))
          & F.col("label").between(0, classes - 1))
    return images.filter(ok).dropDuplicates(["image_id"])


def prepare_features(images: DataFrame, train_size: int | None = None,
                     test_size: int | None = None) -> DataFrame:
    """(image_id, subset, label, features) of all usable images, pixels / 255.

    With a size, only that many images of the subset are used, the first by id.
    They are picked by id alone, so the features stay spread over the partitions.
    """
    usable = usable_images(images)
    parts = []
    for subset, size in (("train", train_size), ("test", test_size)):
        part = usable.filter(F.col("subset") == subset)
        if size is not None:
            first = part.select("image_id").orderBy("image_id").limit(size)
            part = part.join(first, "image_id", "left_semi")
        parts.append(part)
    return parts[0].unionByName(parts[1]).select(
        "image_id", "subset", F.col("label").cast("int").alias("label"),
        F.transform("pixels", lambda p: p.cast("double") / 255.0).alias("features"))


def shuffle_key(seed: int, epoch_col: str = "epoch", id_col: str = "image_id"):
    """Hex digest fixing each image's place in an epoch's pseudo-random order."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(epoch_col).cast("string"),
                             F.col(id_col).cast("string")))


def epoch_shards(train: DataFrame, shards: int = 2, epochs: Sequence[int] = (1, 2),
                 seed: int = SEED, batch_size: int = 64, prefix_chars: int = 3) -> DataFrame:
    """(epoch, shard, slot, batch, image_id) for every epoch.

    Each epoch orders the images by ``md5(seed:epoch:image_id)`` (ties by id).
    When the count N does not divide by ``shards``, that order is dealt again
    from its start until the length is shards * ceil(N / shards).
    Position p goes to shard p mod shards, slot p div shards, batch
    slot div batch_size.
    """
    keyed = _per_epoch(train.select("image_id"), epochs).withColumn("_h", shuffle_key(seed)) \
        .withColumn("_bucket", F.substring("_h", 1, prefix_chars))
    counts = keyed.groupBy("epoch", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("epoch").orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("epoch")
    offsets = (counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .withColumn("_total", F.sum("_n").over(whole))
               .select("epoch", "_bucket", "_offset", "_total"))
    within = Window.partitionBy("epoch", "_bucket").orderBy("_h", "image_id")
    # At most len(epochs) * 16**prefix_chars rows whatever N is: safe to broadcast.
    placed = (keyed.withColumn("_rn", F.row_number().over(within))
              .join(F.broadcast(offsets), ["epoch", "_bucket"])
              .select("epoch", "image_id", "_total",
                      (F.col("_offset") + F.col("_rn") - 1).alias("p")))
    length = F.ceil(F.col("_total") / shards) * shards
    again = F.sequence(F.col("p"), length.cast("long") - 1, F.col("_total"))
    dealt = placed.select("epoch", "image_id", F.explode(again).alias("p"))
    slot = F.floor(F.col("p") / shards)
    return dealt.select(F.col("epoch").cast("int").alias("epoch"),
                        F.pmod(F.col("p"), F.lit(shards)).cast("int").alias("shard"),
                        slot.cast("int").alias("slot"),
                        F.floor(slot / batch_size).cast("int").alias("batch"),
                        "image_id")


def _per_epoch(ids: DataFrame, epochs: Sequence[int]) -> DataFrame:
    """One copy of ``ids`` per epoch (a union of narrow projections)."""
    out = None
    for e in epochs:
        part = ids.withColumn("epoch", F.lit(int(e)))
        out = part if out is None else out.unionByName(part)
    return out


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("_x", array_to_vector("features"))


@dataclass
class FittedClassifier:
    model: LogisticRegressionModel
    loss_history: list[float]


def train_classifier(train: DataFrame, max_iter: int = MAX_ITER) -> FittedClassifier:
    """Fit the classifier on mean cross-entropy; keep the per-iteration loss.

    There is no penalty on the weights, so the loss is the mean cross-entropy of
    the training rows however they are partitioned. Nothing is drawn at random.
    The optimizer records the loss at the starting weights first; the history
    returned holds the loss after each iteration.
    """
    estimator = LogisticRegression(featuresCol="_x", labelCol="label", family="multinomial",
                                   maxIter=max_iter, regParam=0.0, tol=1e-9)
    model = estimator.fit(_features(train.select("label", "features")))
    history = list(model.summary.objectiveHistory)
    return FittedClassifier(model, history[1:] if len(history) > 1 else history)


def class_probabilities(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Softmax of the linear scores; ``inputs`` end in a column of ones for the bias."""
    scores = inputs @ weights
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def with_bias(features: Sequence[np.ndarray]) -> np.ndarray:
    inputs = np.asarray(features, dtype=np.float64).reshape(len(features), -1)
    return np.c_[inputs, np.ones(len(inputs))]


def batch_partitions(shards: DataFrame, workers: int, epoch: int, batches: int) -> RDD:
    """An epoch's batches as arrays, ``PART_BATCHES`` of one worker to a partition, so
    that a step reads only the partitions that hold its batches."""
    parts = -(-batches // PART_BATCHES)
    place = F.floor(F.col("batch") / PART_BATCHES) * workers + F.col("shard")
    rows = (shards.where(F.col("epoch") == epoch).select("batch", "slot", "label", "features", place.cast("int").alias("part"))
            .repartitionById(parts * workers, F.col("part")).sortWithinPartitions("slot"))

    def packed(rows: Iterator[Row]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch, images in groupby(rows, lambda row: row["batch"]):
            images = list(images)
            yield batch, with_bias([row["features"] for row in images]), np.array([row["label"] for row in images])

    return rows.rdd.mapPartitions(packed).persist(StorageLevel.MEMORY_AND_DISK)


def train_by_batches(shards: DataFrame, workers: int, rate: float = 0.03,
                     classes: int = CLASSES) -> tuple[np.ndarray | None, list[tuple[int, int, int, float]]]:
    """Fit a linear classifier to sharded images, every worker going through its own shard.

    ``shards`` holds epoch, shard, slot, batch, label and features. In each step every
    worker computes the gradient of its next batch; the gradients are added up and the
    weights make one step (the optimizer is Adam). An epoch goes on from the one before.

    Returns the weights, one column per class with the bias last (None without images),
    and (epoch, shard, examples, mean loss while training) per epoch and shard.
    """
    context, weights, step = shards.sparkSession.sparkContext, None, 0
    sizes = shards.groupBy("epoch").agg(F.max("batch") + 1, F.max(F.size("features")) + 1).orderBy("epoch").collect()
    records = []
    for epoch, batches, width in sizes:
        if weights is None:
            weights, mean, spread = (np.zeros((width, classes)) for _ in range(3))
        images, seen = batch_partitions(shards, workers, epoch, batches), np.zeros((workers, 2))
        for batch in range(batches):
            now = weights

            def gradient(rows: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, int, float]]:
                for number, inputs, labels in rows:
                    if number == batch:
                        found, each = class_probabilities(inputs, now), np.arange(len(labels))
                        loss = -np.log(np.maximum(found[each, labels], 5e-324)).sum()
                        found[each, labels] -= 1
                        yield inputs.T @ found, len(labels), float(loss)

            first = batch // PART_BATCHES * workers
            results = context.runJob(images, gradient, range(first, first + workers))
            seen += [result[1:] for result in results]
            total, step = sum(result[0] for result in results) / sum(result[1] for result in results), step + 1
            mean = 0.9 * mean + 0.1 * total
            spread = 0.999 * spread + 0.001 * total ** 2
            weights = weights - rate * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        images.unpersist()
        records += [(epoch, shard, int(examples), loss / examples) for shard, (examples, loss) in enumerate(seen)]
    return weights, records


def predict_with_weights(weights: np.ndarray, images: DataFrame) -> DataFrame:
    """(image_id, label, prediction, probability) from the weights of :func:`train_by_batches`."""
    @F.pandas_udf("array<double>")
    def probability(features: pd.Series) -> pd.Series:
        return pd.Series(list(class_probabilities(with_bias(features.to_list()), weights))) if len(features) else features

    scored = images.select("image_id", "label", probability("features").alias("probability"))
    likeliest = F.array_position("probability", F.array_max("probability")) - 1
    return scored.select("image_id", "label", likeliest.cast("int").alias("prediction"), "probability")


def loss_history_frame(spark: SparkSession, history: Sequence[float]) -> DataFrame:
    """(iteration, loss) with iterations counted from 1."""
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history, start=1)],
                                 "iteration int, loss double")


def predict_classes(model: LogisticRegressionModel, df: DataFrame,
                    keep: Sequence[str] = ()) -> DataFrame:
    """(*keep, image_id, label, prediction, probability) for each row of ``df``."""
    scored = model.transform(_features(df))
    return scored.select(*keep, "image_id", "label", F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability").alias("probability"))


def classification_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(examples, correct, accuracy, cross_entropy), overall or per ``by`` group."""
    # A probability too small for a double counts as the smallest one.
    p_true = F.greatest(F.element_at("probability", F.col("label") + 1), F.lit(5e-324))
    agg = [F.count(F.lit(1)).alias("examples"),
           F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
           F.avg(-F.log(p_true)).alias("cross_entropy")]
    grouped = scored.groupBy(*by).agg(*agg) if by else scored.agg(*agg)
    return grouped.select(*by, "examples", "correct",
                          (F.col("correct") / F.col("examples")).alias("accuracy"),
                          "cross_entropy")


def suspect_labels(images: DataFrame, folds: int = 3, max_iter: int = 20, penalty: float = 0.01) -> DataFrame:
    """(image_id, subset, label, suggested_label, confidence) of images whose label is
    probably wrong: a classifier that never saw it takes them for another class.

    The images are split into ``folds`` by a hash of their id, and each part is judged by
    a model fitted to the others. The penalty keeps wrong labels from being learned.
    """
    usable = usable_images(images).withColumn("fold", F.pmod(F.xxhash64("image_id"), F.lit(folds)))
    rows = store(usable.select("image_id", "subset", F.col("label").cast("int").alias("label"), "fold", F.transform(
        "pixels", lambda p: p.cast("double") / 255.0).alias("features")), "images-to-judge")
    estimator = LogisticRegression(featuresCol="_x", labelCol="label", family="multinomial", maxIter=max_iter,
                                   regParam=penalty, standardization=False)
    judged = []
    for fold in range(folds):
        others, mine = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        if not others.isEmpty():
            judged.append(predict_classes(estimator.fit(_features(others)), mine, keep=["subset"]))
    if not judged:
        return rows.select("image_id", "subset", "label", F.col("label").alias("suggested_label"),
                           F.lit(1.0).alias("confidence")).limit(0)
    return (reduce(DataFrame.unionByName, judged).where(F.col("prediction") != F.col("label"))
            .select("image_id", "subset", "label", F.col("prediction").alias("suggested_label"),
                    F.array_max("probability").alias("confidence")))
