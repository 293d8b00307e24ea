"""Movie-catalog jobs and named queries.

The jobs mirror the catalog team's command-line tools:

* :func:`run_cleaning` - read raw listings, cast, profile, drop, fill, write.
  The whole job is one scan of the input: the profile (missing values, row
  audit) and the numeric summary are collected with ``observe`` while the
  cleaned rows are being written.
* :func:`run_inspection` - columns, a preview and null counts of raw input.
* :func:`run_analysis` - prepare once, cache the pruned rows, run the five
  analytical queries and time each on the full result.
* word counts - :func:`reelcraft.operators.catalog.word_count` over a text column.

The ``*_query`` functions take ``(spark, tables_dir)``, read the stored
``movie_catalog`` table from ``tables_dir`` and return a DataFrame.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelcraft.functions.tokens import split_literal
from reelcraft.operators import catalog as q
from reelcraft.operators.cleaning import (CLEANING, DEFAULT_TYPES, UNKNOWN, cast_columns, clean_movies,
                                          drop_missing, fill_missing, keep_condition,
                                          normalize_columns, prepare_movies, require_columns)
from reelcraft.operators.groups import duplicate_listings, name_groups
from reelcraft.operators.logs import MISSING_REPORT
from reelcraft.operators.profiling import (NUMERIC_COLUMNS, describe_schema, is_missing,
                                           missing_report, null_counts, numeric_summary,
                                           preview_rows, row_audit)
from reelcraft.operators.ratings import estimate_ratings
from reelcraft.operators.similarity import similar_texts
from reelcraft.session import fresh_work_dir, resolve_path
from reelcraft.sources.files import scan_csv, scan_parquet, sink_csv, sink_parquet
from reelcraft.sources.tables import read_table
from reelcraft.sources.versions import read_current, write_current

CATALOG = "movie_catalog"


def read_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored raw listings table."""
    return read_table(spark, tables_dir, CATALOG)


def cleaned_schema(raw: DataFrame) -> StructType:
    """Schema of the cleaned table: raw columns with the analysis types applied."""
    return cast_columns(normalize_columns(raw)).schema


# --------------------------------------------------------------------------- cleaning job

@dataclass
class CleaningReport:
    """What the cleaning job measured while writing its output."""
    output: str
    schema: list[tuple[int, str, str, bool]]
    preview: list
    missing: list[tuple[str, int, float]]
    raw_rows: int
    clean_rows: int
    summary: list[tuple[str, float | None, float | None, float | None, float | None]] = \
        field(default_factory=list)

    @property
    def dropped_rows(self) -> int:
        return self.raw_rows - self.clean_rows

    def log_lines(self) -> list[str]:
        """Row counts and missing values in the form that the log queries read."""
        return [f"RAW_ROW_COUNT={self.raw_rows}", MISSING_REPORT,
                *(f"{name}: missing={count}, ratio={ratio:.6f}" for name, count, ratio in self.missing),
                f"CLEAN_ROW_COUNT={self.clean_rows}", f"DROPPED_ROW_COUNT={self.dropped_rows}"]

    def lines(self) -> list[str]:
        out = ["=== COLUMNS AS LISTED ==="]
        out += [f"{pos}. {name}: {dtype} (nullable={nullable})"
                for pos, name, dtype, nullable in self.schema]
        out.append("=== SAMPLE LISTINGS ===")
        out += [repr(row) for row in self.preview]
        out += self.log_lines()
        out.append("=== KEPT NUMBERS ===")
        out += [f"{name}: mean={m} stddev={s} min={lo} max={hi}"
                for name, m, s, lo, hi in self.summary]
        out.append(f"=== CLEANING COMPLETE saved={self.output} ===")
        return out


def run_cleaning(raw: DataFrame, output: str, fmt: str = "parquet",
                 preview: int = 5, echo: bool = False) -> CleaningReport:
    """Clean ``raw`` listings into ``output`` (Parquet or CSV), profiling on the way.

    One pass over the input: the raw-side metrics (row count, missing values)
    are observed before the drop, the kept-side metrics (row count, mean,
    stddev, min, max) after the fill, both while the write runs.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"format must be parquet or csv, not {fmt!r}")
    renamed = normalize_columns(raw)
    require_columns(renamed, CLEANING.required)
    cast = cast_columns(renamed, DEFAULT_TYPES)
    schema_rows = [(i, f.name, f.dataType.simpleString(), f.nullable)
                   for i, f in enumerate(cast.schema.fields, start=1)]
    head = cast.limit(preview).collect() if preview else []

    raw_obs = Observation("raw_profile")
    observed = cast.observe(raw_obs, F.count(F.lit(1)).alias("rows"),
                            *[F.count_if(is_missing(cast, c)).alias(f"m{i}")
                              for i, c in enumerate(cast.columns)])
    kept = fill_missing(drop_missing(observed, CLEANING.drop_subset), CLEANING.fills)
    numeric = [c for c in NUMERIC_COLUMNS if c in kept.columns]
    clean_obs = Observation("clean_profile")
    metrics = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(numeric):
        col = F.col(c).cast("double")
        metrics += [F.avg(col).alias(f"a{i}"), F.stddev_samp(col).alias(f"s{i}"),
                    F.min(col).alias(f"lo{i}"), F.max(col).alias(f"hi{i}")]
    kept = kept.observe(clean_obs, *metrics)

    if fmt == "csv":
        sink_csv(kept, output)
    else:
        sink_parquet(kept, output)

    r = raw_obs.get
    c = clean_obs.get
    total = r["rows"]
    missing = [(name, r[f"m{i}"], (r[f"m{i}"] / total) if total else 0.0)
               for i, name in enumerate(cast.columns)]
    summary = [(name, c[f"a{i}"], c[f"s{i}"], c[f"lo{i}"], c[f"hi{i}"])
               for i, name in enumerate(numeric)]
    report = CleaningReport(output, schema_rows, head, missing, total, c["rows"], summary)
    if echo:
        print("\n".join(report.lines()), flush=True)
    return report


def read_cleaned(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Read the cleaning job's output back with the cleaned schema."""
    if fmt == "csv":
        return scan_csv(spark, path, schema=schema)
    return scan_parquet(spark, path)


# --------------------------------------------------------------------------- analysis job

ANALYSIS_COLUMNS = ("movie_id", "title", "year", "rating_score", "genres", "directors")

ANALYSIS_QUERIES = {
    "genre_rating": q.genre_rating,
    "year_trend": q.year_trend,
    "director_top_n": q.director_top_n,
    "yearly_top_three": q.yearly_top_three,
    "movie_vs_genre_average": q.movie_vs_genre_average,
}



def load_movies(spark: SparkSession, path: str, fmt: str = "parquet",
                partitions: int | None = None) -> DataFrame:
    """Load listings from CSV (types inferred, then cast) or Parquet."""
    if fmt == "csv":
        return scan_csv(spark, path, partitions=partitions)
    if fmt == "parquet":
        return scan_parquet(spark, path)
    raise ValueError(f"format must be csv or parquet, not {fmt!r}")


def run_analysis(raw: DataFrame, director_limit: int = 20, show: int = 0,
                 echo: bool = False) -> list[tuple[str, int, float]]:
    """Prepare, cache and run the five analytical queries; return (query, rows, seconds).

    Each query is run to completion (a ``noop`` write of the whole result);
    the row count is observed during that same run. With ``echo`` its first
    ``show`` rows and its time are printed; the rows are kept from that run too.
    """
    prepared = prepare_movies(raw).select(*[c for c in ANALYSIS_COLUMNS if c in raw.columns])
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prepared.count()
        timings = []
        for name, fn in ANALYSIS_QUERIES.items():
            start = time.perf_counter()
            result = fn(prepared, n=director_limit) if name == "director_top_n" else fn(prepared)
            if echo and show:
                result = result.persist(StorageLevel.MEMORY_AND_DISK)
            obs = Observation(name)
            result.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("noop") \
                .mode("overwrite").save()
            seconds = time.perf_counter() - start
            timings.append((name, obs.get["rows"], seconds))
            if echo:
                if show:
                    result.show(show, truncate=False)
                    result.unpersist()
                print(f"TIMING query={name} seconds={seconds:.6f}", flush=True)
        return timings
    finally:
        prepared.unpersist()


# --------------------------------------------------------------------------- inspection

@dataclass
class InspectionReport:
    """Columns, first rows and null counts of a raw listing table."""
    columns: list[str]
    preview: list
    null_counts: DataFrame


def run_inspection(raw: DataFrame, preview: int = 5, echo: bool = False) -> InspectionReport:
    """Columns, first rows (untruncated) and null counts of raw listings.

    The first rows are a ``limit`` (read from the first split only); the null
    counts are one aggregation pass, left lazy for the caller.
    """
    columns = list(raw.columns)
    head = raw.limit(preview).collect() if preview else []
    if echo:
        print("=== COLUMNS ===", flush=True)
        for i, name in enumerate(columns, start=1):
            print(f"{i}. {name}", flush=True)
        print(f"=== FIRST {preview} ROWS ===", flush=True)
        for row in head:
            print(repr(row), flush=True)
    return InspectionReport(columns, head, null_counts(raw))


# ------------------------------------------------------------------------- publishing job

@dataclass(frozen=True)
class PublishingReport:
    """Row counts of one publishing run."""
    input_rows: int
    usable_rows: int
    published_rows: int

    @property
    def quarantined_rows(self) -> int:
        return self.input_rows - self.usable_rows

    def lines(self) -> list[str]:
        return [f"INPUT_ROW_COUNT={self.input_rows}", f"USABLE_ROW_COUNT={self.usable_rows}",
                f"QUARANTINED_ROW_COUNT={self.quarantined_rows}", f"PUBLISHED_ROW_COUNT={self.published_rows}"]


def current_listings(usable: DataFrame) -> DataFrame:
    """One row per ``movie_id``: the one with the largest ``collect_count``, then
    ``rating_count``, then the greatest values column by column."""
    newest = F.max(F.struct(F.col("collect_count").alias("_1"), F.col("rating_count").alias("_2"),
                            F.struct(*usable.columns).alias("row")))
    return usable.groupBy(F.col("movie_id").alias("_id")).agg(newest.alias("_newest")).select("_newest.row.*")


def run_publishing(raw: DataFrame, published: str, quarantine: str, echo: bool = False) -> PublishingReport:
    """Publish one current row per listing and set unusable rows aside.

    A row needs a year and a rating. Rows that lack either go to ``quarantine`` as they
    are, with the ``reason``: year, rating or both. Both tables get a new version, which
    readers see once it is complete; the published one comes last.
    """
    cast = cast_columns(raw.withColumn("stored", F.struct(*raw.columns)), {"year": DEFAULT_TYPES["year"]})
    no_year, no_rating = ~keep_condition(cast, ["year"]), ~keep_condition(cast, ["rating_score"])
    reason = F.when(no_year & no_rating, "both").when(no_year, "year").when(no_rating, "rating")
    judged = cast.select("stored", reason.alias("reason"))
    seen, written = Observation("publishing_input"), Observation("publishing_output")
    judged = judged.observe(seen, F.count("*").alias("rows"), F.count("reason").alias("unusable"))
    write_current(judged.where("reason is not null").select("stored.*", "reason"), quarantine)
    usable = fill_missing(drop_missing(cast.drop("stored"), CLEANING.drop_subset), CLEANING.fills)
    write_current(current_listings(usable).observe(written, F.count("*").alias("rows")), published)
    report = PublishingReport(seen.get["rows"], seen.get["rows"] - seen.get["unusable"], written.get["rows"])
    if echo:
        print("\n".join(report.lines()), flush=True)
    return report


# --------------------------------------------------------------------------- queries

def load_catalog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored listings read from Parquet unchanged."""
    return load_movies(spark, f"{tables_dir.rstrip('/')}/{CATALOG}.parquet", "parquet")


def csv_round_trip_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings written to a fresh multi-line CSV and read back with the table's types."""
    raw = read_movies(spark, tables_dir)
    target = fresh_work_dir(spark, "csv_round_trip")
    sink_csv(raw, target)
    return scan_csv(spark, target, schema=raw.schema)


def clean_catalog_query(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The whole cleaning job; returns the cleaned rows as written."""
    raw = read_movies(spark, tables_dir)
    target = fresh_work_dir(spark, "clean_catalog")
    run_cleaning(raw, target, fmt, echo=True)
    return read_cleaned(spark, target, fmt, cleaned_schema(raw))


def write_clean_parquet_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows written twice to the same Parquet target, then read back."""
    raw = read_movies(spark, tables_dir)
    target = fresh_work_dir(spark, "clean_parquet")
    for _ in range(2):
        sink_parquet(clean_movies(raw), target)
    return scan_parquet(spark, target)


def write_clean_csv_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows written twice to the same CSV target, then read back."""
    raw = read_movies(spark, tables_dir)
    target = fresh_work_dir(spark, "clean_csv")
    for _ in range(2):
        sink_csv(clean_movies(raw), target)
    return scan_csv(spark, target, schema=cleaned_schema(raw))


def cast_columns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids with year, rating and counts cast to their analysis types."""
    return cast_columns(read_movies(spark, tables_dir)).select(
        "movie_id", "year", "rating_score", "rating_count", "collect_count")


def drop_missing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast listings without a year or a usable (non-null, non-NaN) rating removed."""
    return drop_missing(cast_columns(read_movies(spark, tables_dir)), CLEANING.drop_subset)


def fill_missing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored listings with null genres and directors set to the unknown marker
    and null summaries to empty text."""
    return fill_missing(read_movies(spark, tables_dir), CLEANING.fills)


def prepare_catalog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings under the analysis preset, the input of the analytical queries."""
    return prepare_movies(read_movies(spark, tables_dir))


def describe_schema_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, SQL type and nullability of each listing column after renames and casts."""
    return describe_schema(cast_columns(normalize_columns(read_movies(spark, tables_dir))))


def preview_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five cast listings in a repeatable order (all columns ascending, nulls first)."""
    return preview_rows(cast_columns(read_movies(spark, tables_dir)), 5)


def missing_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column, how many cast listings are null or blank (spaces only), and the share."""
    return missing_report(cast_columns(normalize_columns(read_movies(spark, tables_dir))))


def null_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column, stored nulls (and NaN ratings) in the raw listings."""
    return null_counts(read_movies(spark, tables_dir))


def row_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, kept and dropped listing counts under the cleaning drop rule."""
    return row_audit(cast_columns(read_movies(spark, tables_dir)), CLEANING.drop_subset)


def numeric_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample stddev, min and max of the numeric columns of cleaned listings."""
    return numeric_summary(clean_movies(read_movies(spark, tables_dir)))


def inspect_catalog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inspection job (columns, first five rows); returns null counts per
    column of the raw listings."""
    return run_inspection(read_movies(spark, tables_dir), echo=True).null_counts


def explode_multivalue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per genre token of each prepared listing, with its 1-based position."""
    prepared = prepare_movies(read_movies(spark, tables_dir))
    return q.explode_multivalue(prepared, "genres", "genre", "/",
                                keep=["movie_id", "title"], position="position")


def genre_rating_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and mean rating per genre token, best rated first."""
    return q.genre_rating(prepare_movies(read_movies(spark, tables_dir)))


def year_trend_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and mean rating per release year."""
    return q.year_trend(prepare_movies(read_movies(spark, tables_dir)))


def director_top_n_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 directors with the most listings, with their mean rating."""
    return q.director_top_n(prepare_movies(read_movies(spark, tables_dir)), 20)


def yearly_top_three_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-rated listings of each release year."""
    return q.yearly_top_three(prepare_movies(read_movies(spark, tables_dir)), 3)


def movie_vs_genre_average_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's rating beside the mean of each of its genres, and the difference."""
    return q.movie_vs_genre_average(prepare_movies(read_movies(spark, tables_dir)))


def genre_rating_top_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 genres by mean rating under the lighter baseline preset."""
    return q.genre_rating_top(read_movies(spark, tables_dir), 20)


def summary_word_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each lower-cased word occurs across all listing summaries."""
    return q.word_count(read_movies(spark, tables_dir), "summary")


def country_rating_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and mean rating per production-country token."""
    return q.country_rating(prepare_movies(read_movies(spark, tables_dir)))


def country_genre_share_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per production country, the share of its listings in each genre."""
    return q.country_genre_share(prepare_movies(read_movies(spark, tables_dir)))


def genre_year_trend_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and mean rating per genre token and release year."""
    return q.genre_year_trend(prepare_movies(read_movies(spark, tables_dir)))


def genre_rating_from_clean_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean to Parquet, then rate genres over the written table."""
    raw = read_movies(spark, tables_dir)
    target = fresh_work_dir(spark, "genre_rating_from_clean")
    run_cleaning(raw, target, "parquet", preview=0)
    return q.genre_rating(scan_parquet(spark, target))


ANALYZE_SCHEMA = "query string, result_rows bigint, seconds double"


def analyze_catalog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole analysis job over the stored listings: prints the first 20 rows of each
    query's result; one row per query with its time."""
    timings = run_analysis(read_movies(spark, tables_dir), show=20, echo=True)
    return spark.createDataFrame(timings, ANALYZE_SCHEMA)


def approx_genre_rating_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile rating per genre token."""
    return q.genre_rating_quantiles(prepare_movies(read_movies(spark, tables_dir)))


def approx_distinct_directors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct directors per release year."""
    return q.distinct_directors_per_year(prepare_movies(read_movies(spark, tables_dir)))


def approx_top_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent summary words with their counts."""
    return q.top_words(read_movies(spark, tables_dir), "summary", 100)


def director_genre_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre mix and mean rating of every director with at least five listings."""
    return q.director_genre_profile(prepare_movies(read_movies(spark, tables_dir)), 5)


def genre_decade_trend_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and mean rating per genre token and decade, with the change
    from the genre's previous decade."""
    return q.genre_decade_trend(prepare_movies(read_movies(spark, tables_dir)))


def similar_movies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten other listings with the most similar summaries, for every listing."""
    found = similar_texts(read_movies(spark, tables_dir), "movie_id", "summary", 10)
    return found.withColumnRenamed("similar_id", "similar_movie_id")


def director_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The circle of directors that each director belongs to through joint movies."""
    movies = prepare_movies(read_movies(spark, tables_dir))
    names = F.filter(split_literal(F.col("directors")), lambda name: ~name.isin("", UNKNOWN))
    return (name_groups(movies.select(names.alias("names")), "names")
            .withColumnRenamed("name", "director"))


def publish_catalog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The publishing job over the stored listings; returns the published table."""
    work = fresh_work_dir(spark, "publish_catalog")
    run_publishing(read_movies(spark, tables_dir), f"{work}/published", f"{work}/quarantine", echo=True)
    return read_current(spark, f"{work}/published")


def estimate_ratings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A rating for every unrated and held-out listing; prints how far off the held-out are."""
    found, report = estimate_ratings(read_movies(spark, tables_dir))
    print(f"HELD_OUT={report.held_out} MODEL_ERROR={report.model_error} MEAN_ERROR={report.mean_error}", flush=True)
    return found


def cleaning_run_log_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log lines of a cleaning run over the stored listings, saved as a text file."""
    work = fresh_work_dir(spark, "cleaning_run_log")
    report = run_cleaning(read_movies(spark, tables_dir), f"{work}/cleaned", preview=0)
    lines = spark.createDataFrame(list(enumerate(report.log_lines(), 1)), "line_no int, line string")
    lines.coalesce(1).orderBy("line_no").select("line").write.text(resolve_path(f"{work}/log"))
    return lines


def duplicate_listings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings under different ids that are the same movie."""
    return duplicate_listings(read_movies(spark, tables_dir))
