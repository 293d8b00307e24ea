"""Cleaning: alias renames, column checks, lenient casts, drops and fills.

Everything here is a narrow transformation (no shuffle). The three presets
used by the jobs are kept distinct:

* cleaning - needs year, rating_score, genres, directors, summary; drops rows
  without a year or a usable rating; fills genres, directors and summary.
* analysis - needs title, year, rating_score, genres, directors; also drops
  rows without a title; fills genres and directors.
* baseline - needs genres and rating_score; drops rows without a usable
  rating only; fills genres.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, NumericType

from reelcraft.functions.casts import to_double, to_int, to_long

# Canonical listing column -> accepted names, in priority order (canonical first).
DEFAULT_ALIASES: dict[str, tuple[str, ...]] = {
    "movie_id": ("movie_id", "id"),
    "title": ("title", "movie_title", "name"),
    "year": ("year", "release_year"),
    "rating_score": ("rating_score", "rating", "score"),
    "genres": ("genres", "genre", "types"),
    "directors": ("directors", "director"),
    "summary": ("summary", "description", "intro"),
}

# Marker for an unknown genre or director.
UNKNOWN = "未知"

# Analysis types of the numeric listing columns.
DEFAULT_TYPES = {
    "year": IntegerType(),
    "rating_score": DoubleType(),
    "rating_count": LongType(),
    "collect_count": LongType(),
}


@dataclass(frozen=True)
class Preset:
    """Columns a job needs, the rows it drops and the gaps it fills."""
    name: str
    required: tuple[str, ...]
    drop_subset: tuple[str, ...]
    fills: Mapping[str, str] = field(default_factory=dict)


CLEANING = Preset("cleaning", ("year", "rating_score", "genres", "directors", "summary"),
                  ("year", "rating_score"),
                  {"genres": UNKNOWN, "directors": UNKNOWN, "summary": ""})
ANALYSIS = Preset("analysis", ("title", "year", "rating_score", "genres", "directors"),
                  ("title", "year", "rating_score"),
                  {"genres": UNKNOWN, "directors": UNKNOWN})
BASELINE = Preset("baseline", ("genres", "rating_score"), ("rating_score",),
                  {"genres": UNKNOWN})
PRESETS = {p.name: p for p in (CLEANING, ANALYSIS, BASELINE)}


def alias_renames(columns: Sequence[str],
                  aliases: Mapping[str, Sequence[str]] = DEFAULT_ALIASES) -> dict[str, str]:
    """Map actual column -> canonical name. Case is ignored; the first candidate
    present wins and losing aliases keep their names."""
    lookup: dict[str, str] = {}
    for column in columns:
        lookup.setdefault(column.lower(), column)
    renames: dict[str, str] = {}
    for canonical, candidates in aliases.items():
        for candidate in candidates:
            actual = lookup.get(candidate.lower())
            if actual is not None:
                if actual != canonical:
                    renames[actual] = canonical
                break
    return renames


def normalize_columns(df: DataFrame,
                      aliases: Mapping[str, Sequence[str]] = DEFAULT_ALIASES) -> DataFrame:
    """Rename alias columns to canonical names in one projection."""
    renames = alias_renames(df.columns, aliases)
    return df.withColumnsRenamed(renames) if renames else df


def missing_columns(columns: Iterable[str], required: Iterable[str]) -> list[str]:
    """Sorted required names absent from ``columns`` (case-sensitive)."""
    return sorted(set(required).difference(columns))


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Fail before any data is read if a required column is absent."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise ValueError(
            f"the table has no {', '.join(missing)}; it has {', '.join(df.columns)}")
    return df


def cast_columns(df: DataFrame, types: Mapping[str, object] = DEFAULT_TYPES) -> DataFrame:
    """Cast the listed columns that exist; malformed values become null."""
    schema = {f.name: f.dataType for f in df.schema.fields}
    casts: dict[str, Column] = {}
    for name, target in types.items():
        if name not in schema:
            continue
        source = schema[name]
        col = F.col(name)
        if isinstance(target, IntegerType):
            casts[name] = to_int(col, source)
        elif isinstance(target, LongType):
            casts[name] = to_long(col, source)
        elif isinstance(target, DoubleType):
            casts[name] = to_double(col, source)
        else:
            casts[name] = col.try_cast(target)
    return df.withColumns(casts) if casts else df


def present(df: DataFrame, name: str) -> Column:
    """True when the value is neither null nor (for floating columns) NaN."""
    col = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def keep_condition(df: DataFrame, subset: Iterable[str]) -> Column:
    """Predicate of rows where every column of ``subset`` is present."""
    cond = F.lit(True)
    for name in subset:
        cond = cond & present(df, name)
    return cond


def drop_missing(df: DataFrame, subset: Iterable[str]) -> DataFrame:
    """Drop rows with a null (or NaN) in any listed column; blanks and zeros stay.

    Written as a plain filter of ``isNotNull`` tests so that, over Parquet, the
    null tests are pushed into the scan.
    """
    return df.filter(keep_condition(df, subset))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls only; text defaults on non-text columns cast the column to text."""
    fills: dict[str, Column] = {}
    for name, value in defaults.items():
        if name not in df.columns:
            continue
        dtype = df.schema[name].dataType
        if isinstance(value, str) and isinstance(dtype, NumericType):
            fills[name] = F.coalesce(F.col(name).cast("string"), F.lit(value))
        else:
            fills[name] = F.coalesce(F.col(name), F.lit(value))
    return df.withColumns(fills) if fills else df


def apply_preset(df: DataFrame, preset: Preset,
                 types: Mapping[str, object] = DEFAULT_TYPES) -> DataFrame:
    """Check columns, cast, drop and fill according to ``preset``."""
    require_columns(df, preset.required)
    df = cast_columns(df, types)
    return fill_missing(drop_missing(df, preset.drop_subset), preset.fills)


def clean_movies(df: DataFrame,
                 aliases: Mapping[str, Sequence[str]] = DEFAULT_ALIASES) -> DataFrame:
    """Cleaning preset: alias renames, check, casts, drop, fill. Keeps every column."""
    return apply_preset(normalize_columns(df, aliases), CLEANING)


def prepare_movies(df: DataFrame) -> DataFrame:
    """Analysis preset feeding the analytical queries."""
    return apply_preset(df, ANALYSIS)


def baseline_movies(df: DataFrame) -> DataFrame:
    """Lighter baseline preset: keeps rows without a year or title."""
    return apply_preset(df, BASELINE, {"rating_score": DoubleType()})


def column_positions(df: DataFrame) -> DataFrame:
    """(position, column_name) of ``df``'s columns, from 1, in order."""
    rows = [(i, name) for i, name in enumerate(df.columns, start=1)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string")


def missing_by_preset(df: DataFrame, presets: Iterable[Preset] = PRESETS.values()) -> DataFrame:
    """(preset, missing_column) for every preset whose required columns ``df``
    lacks, sorted by preset then column. Reads no data."""
    rows = sorted((p.name, name) for p in presets for name in missing_columns(df.columns,
                                                                              p.required))
    return df.sparkSession.createDataFrame(rows, "preset string, missing_column string")
