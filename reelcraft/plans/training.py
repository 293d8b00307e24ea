"""Digit-classifier jobs and named queries over the stored ``digit_images`` table."""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.operators import training as T
from reelcraft.sources.tables import read_table

IMAGES = "digit_images"

# Job parameters: workers, epochs and batch size per worker.
WORKERS = 2
EPOCHS = 2
BATCH_SIZE = 64


def prepared_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test rows, cached: every training job reads them many times."""
    return T.prepare_features(read_table(spark, tables_dir, IMAGES), T.TRAIN_SIZE, T.TEST_SIZE) \
        .persist(StorageLevel.MEMORY_AND_DISK)


def split(prepared: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (prepared.filter(F.col("subset") == "train"),
            prepared.filter(F.col("subset") == "test"))


def run_training(spark: SparkSession, prepared: DataFrame, workers: int = WORKERS,
                 epochs: int = EPOCHS, batch_size: int = BATCH_SIZE, seed: int = T.SEED, echo: bool = False):
    """The data-parallel training job.

    Every epoch deals the training images into ``workers`` shards with a fresh seeded
    shuffle. The workers go through their shards batch by batch and combine their
    gradients after each (:func:`reelcraft.operators.training.train_by_batches`); an
    epoch goes on from the one before. Returns the result row (mode, workers, epochs,
    train_samples, train_seconds, accuracy) and the records (epoch, rank, examples,
    mean training loss) of every epoch and shard.
    """
    train, test = split(prepared)
    train_samples = train.count()
    start = time.perf_counter()
    shards = T.epoch_shards(train, workers, range(1, epochs + 1), seed, batch_size)
    weights, records = T.train_by_batches(shards.join(train.select("image_id", "label", "features"), "image_id"), workers)
    train_seconds = time.perf_counter() - start
    if weights is None:
        raise ValueError("there are no images to train on")
    if echo:
        for epoch, shard, examples, loss in records:
            print(f"EPOCH rank={shard} epoch={epoch}/{epochs} local_examples={examples} local_loss={loss:.6f}",
                  flush=True)
    metrics = T.classification_metrics(T.predict_with_weights(weights, test)).first()
    result = ("ddp" if workers > 1 else "single", workers, epochs, train_samples,
              train_seconds, float(metrics["accuracy"]))
    if echo:
        print(f"RESULT mode={result[0]} world_size={workers} epochs={epochs} "
              f"train_samples={train_samples} train_seconds={train_seconds:.6f} "
              f"accuracy={result[5]:.6f}", flush=True)
    return result, records


# --------------------------------------------------------------------------- queries

def prepare_features_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable images, de-duplicated and scaled, in the train and test sizes of the job."""
    return T.prepare_features(read_table(spark, tables_dir, IMAGES), T.TRAIN_SIZE, T.TEST_SIZE)


def epoch_shards_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per epoch, the seeded shard, slot and batch of every training image."""
    train, _ = split(T.prepare_features(read_table(spark, tables_dir, IMAGES), T.TRAIN_SIZE, T.TEST_SIZE))
    return T.epoch_shards(train, WORKERS, (1, 2), T.SEED, BATCH_SIZE)


def _fit(spark: SparkSession, tables_dir: str):
    """Train on the cached training images, then release the cache; the test
    rows returned are read again from the table when they are used."""
    prepared = prepared_sets(spark, tables_dir)
    train, _ = split(prepared)
    fitted = T.train_classifier(train)
    prepared.unpersist()
    _, test = split(T.prepare_features(read_table(spark, tables_dir, IMAGES), T.TRAIN_SIZE, T.TEST_SIZE))
    return fitted, test


def train_classifier_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss after each optimizer iteration of the classifier fitted on the training images."""
    fitted, _ = _fit(spark, tables_dir)
    return T.loss_history_frame(spark, fitted.loss_history)


def predict_classes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities and predicted class of each test image."""
    fitted, test = _fit(spark, tables_dir)
    return T.predict_classes(fitted.model, test)


def classification_metrics_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples, correct predictions, accuracy and mean cross-entropy on the test images."""
    fitted, test = _fit(spark, tables_dir)
    return T.classification_metrics(T.predict_classes(fitted.model, test))


RESULT_SCHEMA = ("mode string, workers int, epochs int, train_samples bigint, "
                 "train_seconds double, accuracy double")


def train_digit_classifier_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result line of the data-parallel training job."""
    prepared = prepared_sets(spark, tables_dir)
    try:
        result, _ = run_training(spark, prepared, echo=True)
    finally:
        prepared.unpersist()
    return spark.createDataFrame([result], RESULT_SCHEMA)


def suspect_labels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images whose label is probably wrong, with the class they look like."""
    return T.suspect_labels(read_table(spark, tables_dir, IMAGES))
