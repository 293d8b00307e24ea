"""Near-duplicate embeddings by cosine, compared tile against tile.

The vectors are turned so that their coordinates come in order of variance. Two
tiles are compared on the leading coordinates first: what the others could still
add to a product is at most the product of the two remainders' lengths. Rows and
columns that cannot reach the threshold drop out, and most tiles end there.
Tiles lie in cells, which the leading coordinates are split into. The same bound
holds between a vector and the ranges of a whole cell, so a vector is only sent
to the tiles of cells that may hold a partner.
Every pair of tiles is one group of bounded size, and only link counts and the
links of a spanning star leave it, however many pairs it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.llm.components import connected_components
from reelcraft.llm.tables import land
from reelcraft.sources.tables import read_table

TILE_ROWS = 8192  # vectors of a tile, on average
MAX_SPLITS = 12  # leading coordinates that are split, which makes at most 4,096 cells
_BLOCK = 1024  # rows and columns of a tile that are multiplied at a time


def unit_vector(values: np.ndarray | None) -> bytes | None:
    """The vector at length 1 in double precision; None where no cosine exists."""
    if values is None:
        return None
    vector = np.asarray(values, np.float64)  # null components become NaN
    with np.errstate(all="ignore"):
        vector = vector / np.abs(vector).max(initial=0.0)  # keeps squares from overflowing
        vector = vector / np.linalg.norm(vector)
    return vector.tobytes() if len(vector) and np.isfinite(vector).all() else None


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Packed vectors as the rows of a matrix; shorter ones end in zeros."""
    return np.frombuffer(b"".join(row.ljust(8 * width, b"\0") for row in rows)).reshape(-1, width)


def principal_axes(units: DataFrame, width: int) -> np.ndarray:
    """Directions of greatest variance of all vectors, as columns in that order."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            matrix = _matrix(batch["unit"], width)
            total += matrix.T @ matrix
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    cells = (units.select("unit").mapInPandas(products, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    moment = np.zeros(width * width)
    moment[cells["cell"]] = cells["value"]
    return np.linalg.eigh(moment.reshape(width, width))[1][:, ::-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
    """Rows of ``a`` and ``b`` that have links, and the matrix that says which are linked."""
    rows, cols, width = np.arange(len(a)), np.arange(len(b)), a.shape[1]
    for lead in sorted({min(n, width) for n in (width // 4, width // 2, width)} - {0}):
        # The remainders' lengths are one more coordinate: the product is then the bound.
        left, right = (np.c_[m[:, :lead], np.linalg.norm(m[:, lead:], axis=1)]
                       for m in (a[rows], b[cols]))
        slack = 1e-9 if lead < width else 0.0
        near = left @ right.T >= threshold - slack
        some_row, some_col = near.any(axis=1), near.any(axis=0)
        rows, cols, near = rows[some_row], cols[some_col], near[np.ix_(some_row, some_col)]
        if not len(rows):
            break
    return rows, cols, near


def cells_in_reach(points: np.ndarray, low: np.ndarray, high: np.ndarray,
                   threshold: float) -> Iterator[np.ndarray]:
    """For each point the numbers of the cells that may hold a vector linked to it.

    A point is a unit vector's leading coordinates and the length of the rest; row
    ``i`` of ``low`` and ``high`` has the ranges of these over all vectors of cell
    ``i``. Unit vectors of cosine ``c`` are the square root of ``2 - 2c`` apart.
    """
    for start in range(0, len(points), 256):
        part = points[start:start + 256]
        apart = np.zeros((len(part), len(low)))
        for at, least, most in zip(part.T[:, :, None], low.T, high.T):
            apart += np.maximum(np.maximum(least - at, at - most), 0) ** 2
        yield from map(np.flatnonzero, apart <= 2 - 2 * threshold + 1e-9)


def _in_cells(placed: DataFrame, splits: int, tile_rows: int
              ) -> tuple[DataFrame, DataFrame, np.ndarray, np.ndarray]:
    """``placed`` with each vector's ``cell``, the cells' tiles, and their least and greatest leads.

    The first ``splits`` coordinates are split at their medians. A cell has as many
    tiles as its vectors fill, numbered from ``first``.
    """
    lead = [F.col("lead")[i] for i in range(splits + 1)]
    medians = placed.agg(F.lit(0), *(F.percentile_approx(x, 0.5) for x in lead[:splits])).first()[1:]
    side = [F.when(x > median, 1 << i).otherwise(0) for i, (x, median) in enumerate(zip(lead, medians))]
    placed = placed.withColumn("cell", sum(side, F.lit(0)))
    # At most 2 ** MAX_SPLITS rows, however many vectors there are.
    found = placed.groupBy("cell").agg(F.count("*"), F.array(*map(F.min, lead)),
                                       F.array(*map(F.max, lead))).collect()
    found = {row[0]: row[1:] for row in found}
    rows, first = [], 0
    low, high = np.full((2, 1 << splits, splits + 1), np.inf)  # nothing reaches an empty cell
    for cell, (count, least, most) in sorted(found.items()):
        tiles = -(-count // tile_rows)
        rows.append((cell, first, tiles))
        first += tiles
        low[cell], high[cell] = least, most
    cells = placed.sparkSession.createDataFrame(rows, "cell int, first long, tiles long")
    return placed, cells, low, high


def _stars(near: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column node the smallest node it reaches through ``near``."""
    high = np.iinfo(np.int64).max
    at_row, at_col = rows, cols
    while True:
        new_row = np.minimum(at_row, np.where(near, at_col, high).min(axis=1))
        new_col = np.minimum(at_col, np.where(near, new_row[:, None], high).min(axis=0))
        if (new_row == at_row).all() and (new_col == at_col).all():
            return at_row, at_col
        at_row, at_col = new_row, new_col


def _compare(a: pd.DataFrame, b: pd.DataFrame, width: int, threshold: float,
             same: bool) -> Iterator[pd.DataFrame]:
    """Link counts and star links between two tiles, block by block."""
    (left, left_node, left_n), (right, right_node, right_n) = (
        (_matrix(t["turned"], width), t["node"].to_numpy(), t["copies"].to_numpy()) for t in (a, b))
    for i in range(0, len(left), _BLOCK):
        for j in range(i if same else 0, len(right), _BLOCK):
            rows, cols, near = linked_pairs(left[i:i + _BLOCK], right[j:j + _BLOCK], threshold)
            if not len(rows):
                continue
            rows, cols = rows + i, cols + j
            if same and i == j:
                near = near & (left_node[rows][:, None] != right_node[cols])
            star_row, star_col = _stars(near, left_node[rows], right_node[cols])
            yield pd.DataFrame({"node": left_node[rows], "links": near @ right_n[cols],
                                "hub": star_row})
            if not (same and i == j):
                yield pd.DataFrame({"node": right_node[cols], "links": left_n[rows] @ near,
                                    "hub": star_col})


def similar_vectors(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id",
                    vector_col: str = "embedding", tile_rows: int = TILE_ROWS) -> DataFrame:
    """``(id_col, n_links, component_id)``, one row per row of ``vectors``.

    ``n_links`` counts the other rows whose cosine is at least ``threshold``;
    ``component_id`` is the smallest id reachable through such links. Equal
    vectors are compared once. Vectors that are null, empty, zero, or hold null
    or non-finite components link with nothing; a shorter vector counts as ending
    in zeros. Other columns are not read.
    """
    @F.pandas_udf("binary")
    def unit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(unit_vector)

    units = land(vectors.select(F.col(id_col).alias("id"), unit(vector_col).alias("unit")), "units")
    distinct = land(units.where("unit is not null").groupBy("unit")
                    .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
                    .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    count, longest = distinct.agg(F.count("*"), F.max(F.octet_length("unit"))).first()
    width, tiles = (longest or 8) // 8, max(1, -(-count // tile_rows))
    axes = principal_axes(distinct, width)

    splits = min(MAX_SPLITS, width, (tiles - 1).bit_length())

    @F.pandas_udf("turned binary, lead array<double>")
    def turn(batch: pd.Series) -> pd.DataFrame:
        matrix = _matrix(batch, width) @ axes
        lead = np.c_[matrix[:, :splits], np.linalg.norm(matrix[:, splits:], axis=1)]
        return pd.DataFrame({"turned": [row.tobytes() for row in matrix], "lead": list(lead)})

    placed = land(distinct.select("node", "copies", turn("unit").alias("at"))
                  .select("node", "copies", "at.*"), "turned-vectors")
    placed, cells, low, high = _in_cells(placed, splits, tile_rows)

    @F.pandas_udf("array<int>")
    def in_reach(leads: pd.Series) -> pd.Series:
        points = np.array(leads.tolist()).reshape(-1, splits + 1)
        return pd.Series(list(cells_in_reach(points, low, high, threshold)), dtype=object)

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        one, other = pair["one"].iloc[0], pair["other"].iloc[0]
        a, b = pair[pair["tile"] == one], pair[pair["tile"] == other]
        found = list(_compare(a, b, width, threshold, one == other)) if len(a) and len(b) else []
        return pd.concat(found) if found else pd.DataFrame({"node": [], "links": [], "hub": []})

    tile, last = F.pmod(F.xxhash64("node"), F.col("tiles")), F.col("first") + F.col("tiles") - 1
    pairs = (placed.join(F.broadcast(cells), "cell")
             .select("node", "copies", "turned", (F.col("first") + tile).alias("tile"),
                     F.explode(in_reach("lead")).alias("cell"))
             .join(F.broadcast(cells), "cell")
             .withColumn("partner", F.explode(F.sequence("first", last)))
             .select("node", "copies", "turned", "tile", F.least("tile", "partner").alias("one"),
                     F.greatest("tile", "partner").alias("other")))
    found = land(pairs.groupBy("one", "other").applyInPandas(
        compare, "node long, links long, hub long"), "vector-links")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    classes = land(distinct.join(counts, "node", "left").join(roots, "node", "left").select(
        "unit", "first_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("root")), "classes")
    names = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(names, "root").select("unit", "n_links", "component_id")
    return (units.join(classes, "unit", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))


def similar_vector_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding at cosine 0.95; one of each component is kept."""
    found = similar_vectors(read_table(spark, sf_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
