"""Near-duplicate detection for embeddings using an exact metric range join.

On unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each vector is assigned to the Voronoi cell
of its nearest pivot, its home cell. If two vectors within the radius have different home cells, the triangle
inequality implies that their distances to the cell boundary sum to at most the radius. The two cells therefore
split the radius, and each replicates to the other the vectors within its share of it. Cells are then joined
independently. A pair replicated to each other's home cells is counted only in the lower-numbered cell.

A cell's core is the set of vectors within half the threshold angle of its pivot. All core pairs are linked, so
they are counted without being compared, and the core is compared only with vectors close enough to the pivot to
match it. Each pivot is moved to the centroid of its near-duplicates, so a very large duplicate group becomes a
core and is processed in linear time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.llm.arrays import (
    HashIndex,
    from_list_array,
    mix64,
    lengths_to_segment_ids,
    ranges,
    to_list_array,
    to_numpy,
)
from colshield.llm.links import (
    LINK_COUNT_SCHEMA,
    LinkAccumulator,
    count_clique_links,
    with_components,
)
from colshield.sources.storage import materialize

_MAX_BLOCK_ELEMENTS = 1 << 20
_SPARE_SAMPLES, _TRIAL_SAMPLES = 2_048, 512
_ROUNDING_TOLERANCE = 1e-9
_ASSIGNMENTS_SCHEMA = (
    "array<struct<cell: long, resident: boolean, core: boolean, reaches_core: boolean>>"
)
_GRID_COLUMNS = ["cell", "width", "inner"]


def link_near_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    cell_size: int = 4_096,
    max_pivots: int = 8_192,
) -> DataFrame:
    """Link rows of ``(vec_id, embedding)`` whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (number of directly linked vectors), ``component_id`` (smallest
    id in the connected component) and ``kept`` (whether the row has that id). At most one pivot is used per
    ``cell_size`` distinct vectors, up to ``max_pivots``, and cells larger than twice ``cell_size`` are joined in
    tiles. Neither parameter affects the result.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are vectors
    of different dimensions. Identical vectors are always linked and are compared only once. Rows that share an id
    are deduplicated to the valid vector with the highest hash. Rows with a null id are dropped, other columns are
    ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie in [-1, 1]")
    vectors_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    vectors_df = vectors_df.filter(F.col("vec_id").isNotNull()).withColumn(
        "digest", _digest(F.col("vector").cast("array<double>"))
    )
    members_df = materialize(
        vectors_df.groupBy("vec_id").agg(F.max("digest").alias("digest"))
    )
    by_digest = members_df.filter(F.col("digest").isNotNull()).groupBy("digest")
    items_df = materialize(
        by_digest.agg(F.min("vec_id").alias("item"), F.count("*").alias("copies"))
    )

    n_pivots = min(max_pivots, items_df.count() // cell_size + 1)
    sample_table = _with_vectors(
        items_df.orderBy("digest").limit(n_pivots + _SPARE_SAMPLES), vectors_df
    ).toArrow()
    sample = _l2_normalize(
        _to_scaled_matrix(sample_table.flatten().sort_by("digest.high")["vector"])
    )
    assigned_df = materialize(
        _assign_cells(
            _with_vectors(items_df, vectors_df),
            _choose_min_replication_cells(sample, n_pivots, threshold),
        )
    )
    item_cols = ["item", "copies", "vector", F.size("vector").alias("width")]
    assignments_df = assigned_df.select(
        *item_cols, "home", "earlier_stays", F.inline("stays")
    )
    cores_df = assigned_df.select(
        *item_cols, F.inline(F.filter("stays", lambda assignment: assignment["core"]))
    )
    link_counts_df = _join_tiles(
        _build_tiles(assignments_df, 2 * cell_size), threshold
    ).unionByName(count_clique_links(cores_df, ["cell", "width"]))
    return with_components(members_df, items_df, link_counts_df, "vec_id")


def _digest(vector: Column) -> Column:
    """Return two 64-bit hashes of a finite, non-zero vector, or null for any other vector."""
    # array_contains returns null rather than false if an element is null.
    has_no_nan = ~F.array_contains(vector, math.nan)
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    hashes = F.struct(
        *[F.xxhash64(F.lit(half), vector).alias(half) for half in ("high", "low")]
    )
    return F.when(has_no_nan & (max_abs > 0) & (max_abs < math.inf), hashes)


def _with_vectors(items_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Join each item back to its ``vector``, so that deduplicating ids and digests need not shuffle vectors."""
    join_keys = ["item", "digest"]
    return (
        vectors_df.withColumnRenamed("vec_id", "item")
        .join(items_df, join_keys)
        .dropDuplicates(join_keys)
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors into a zero-padded matrix, scaling each row by a power of two so that squaring cannot overflow."""
    lengths, values = from_list_array(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[lengths_to_segment_ids(lengths), ranges(0, lengths)] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _select_pivots(sample: np.ndarray, n_pivots: int, threshold: float) -> np.ndarray:
    """Greedily select pivots, each the normalized centroid of a sampled vector and its unassigned near-duplicates."""
    unassigned = np.ones(len(sample), bool)
    pivots = []
    while unassigned.any() and len(pivots) < n_pivots:
        in_cluster = unassigned & (
            sample @ sample[unassigned.argmax()]
            >= max(threshold, 0) - _ROUNDING_TOLERANCE
        )
        pivots.append(sample[in_cluster].sum(axis=0))
        unassigned &= ~in_cluster
    return _l2_normalize(np.reshape(pivots, (-1, sample.shape[1])))


@dataclass(frozen=True)
class _VoronoiCells:
    """A Voronoi partitioning with replication across cell boundaries.

    For each pair of cells, one replicates the vectors within ``share`` of the radius from their boundary, and the
    other replicates those within the remainder of the radius.
    """

    pivots: np.ndarray
    threshold: float
    share: float

    def stays(self, unit_vectors: np.ndarray) -> pa.Array:
        """Return each vector's cell assignments, with flags for its home cell (``resident``) and pivot proximity."""
        batch_size = _MAX_BLOCK_ELEMENTS // len(self.pivots) + 1
        return pa.concat_arrays(
            [
                self._stays(unit_vectors[start : start + batch_size])
                for start in range(0, len(unit_vectors), batch_size)
            ]
        )

    def _stays(self, unit_vectors: np.ndarray) -> pa.Array:
        pivots = self.pivots
        radius = math.sqrt(2 - 2 * self.threshold)
        angle = math.acos(self.threshold)
        n_dims = min(unit_vectors.shape[1], pivots.shape[1])
        cosines = unit_vectors[:, :n_dims] @ pivots[:, :n_dims].T
        home_cell = cosines.argmax(axis=1, keepdims=True)
        other_cell = np.arange(len(pivots))
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * pivots[home_cell[:, 0]] @ pivots.T, 0)
            + _ROUNDING_TOLERANCE
        )
        # Alternating by parity gives each cell the larger share against about half of its neighbours.
        margin = radius * np.where(
            (other_cell < home_cell) == ((other_cell + home_cell) % 2 == 1),
            self.share,
            1 - self.share,
        )
        # The distance to the hyperplane bisecting two pivots is the cosine difference divided by the pivot distance.
        is_assigned = (
            np.take_along_axis(cosines, home_cell, 1) - cosines
            <= margin * pivot_distances + _ROUNDING_TOLERANCE
        )
        vector_indices, cells = is_assigned.nonzero()
        is_home = cells == home_cell[vector_indices, 0]
        assignments = {
            "cell": cells,
            "resident": is_home,
            "core": is_home
            & (cosines[is_assigned] >= math.cos(angle / 2) + _ROUNDING_TOLERANCE),
            "reaches_core": cosines[is_assigned]
            >= math.cos(min(1.5 * angle, math.pi)) - _ROUNDING_TOLERANCE,
        }
        return to_list_array(
            is_assigned.sum(axis=1), pa.record_batch(assignments).to_struct_array()
        )


def _choose_min_replication_cells(
    sample: np.ndarray, n_pivots: int, threshold: float
) -> _VoronoiCells:
    """Choose the radius split that minimizes replication on the sample. Every split gives exact results."""
    pivots = _select_pivots(sample, n_pivots, threshold)
    trial_sample = sample[-_TRIAL_SAMPLES:]
    candidates = [_VoronoiCells(pivots, threshold, share) for share in (0.5, 0.75, 1.0)]
    return (
        min(candidates, key=lambda cells: len(cells.stays(trial_sample).flatten()))
        if len(trial_sample)
        else candidates[0]
    )


def _assign_cells(items_df: DataFrame, cells: _VoronoiCells) -> DataFrame:
    """Add ``stays`` (all cell assignments), ``home`` (home cell) and ``earlier_stays`` (assigned cells below it)."""

    def assign(vectors: pa.Array) -> pa.Array:
        batch_size = (
            _MAX_BLOCK_ELEMENTS // int(to_numpy(vectors.value_lengths()).max()) + 1
        )
        batches = (
            vectors[start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        )
        return pa.concat_arrays(
            [cells.stays(_l2_normalize(_to_scaled_matrix(batch))) for batch in batches]
        )

    assigned_df = items_df.select(
        "item",
        "copies",
        "vector",
        F.arrow_udf(assign, _ASSIGNMENTS_SCHEMA)("vector").alias("stays"),
    )
    home_index = (F.array_position("stays.resident", True) - 1).cast("int")
    cell_cols = {
        "home": F.get("stays.cell", home_index),
        "earlier_stays": F.slice("stays.cell", 1, home_index),
    }
    return assigned_df.withColumns(cell_cols)


def _build_tiles(assignments_df: DataFrame, slice_size: int) -> DataFrame:
    """Split each cell into two grids of tiles, each pairing every ``left`` slice with every right slice.

    The ``inner`` grid joins the core with the non-core vectors in range of it. The outer grid joins the non-core
    vectors in their home cell with all non-core vectors assigned to the cell.
    """

    def make_placement(inner: bool, left: bool) -> Column:
        return F.struct(F.lit(inner).alias("inner"), F.lit(left).alias("left"))

    non_core_placements = [
        make_placement(False, False),
        F.when(F.col("resident"), make_placement(False, True)),
    ]
    non_core_placements.append(
        F.when(F.col("reaches_core"), make_placement(True, False))
    )
    placements = F.when(F.col("core"), F.array(make_placement(True, True))).otherwise(
        F.array_compact(F.array(*non_core_placements))
    )
    placements_df = assignments_df.select("*", F.inline(placements))
    is_left = F.col("left")

    sides = {"rows": is_left, "columns": ~is_left}
    grid_sizes_df = placements_df.groupBy(*_GRID_COLUMNS).agg(
        *[
            F.ceil(F.count_if(on_side) / slice_size).alias(name)
            for name, on_side in sides.items()
        ]
    )
    tiles_df = placements_df.join(
        materialize(grid_sizes_df.filter(F.least(*sides) > 0)), _GRID_COLUMNS
    )
    for name, on_side in sides.items():
        hashed_slice = F.array(F.pmod(F.xxhash64("item"), F.col(name)))
        all_slices = F.sequence(F.lit(0), F.col(name) - 1)
        tiles_df = tiles_df.withColumn(
            name, F.explode(F.when(on_side, hashed_slice).otherwise(all_slices))
        )
    on_both_sides = (F.col("resident") & ~F.col("inner")).alias("on_both_sides")
    lower_cells = F.when(is_left, F.col("earlier_stays")).alias("earlier_stays")
    return tiles_df.select(
        *_GRID_COLUMNS,
        *sides,
        "item",
        "copies",
        "vector",
        "home",
        "left",
        on_both_sides,
        lower_cells,
    )


def _join_tiles(tiles_df: DataFrame, threshold: float) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        ids, first_indices, item_indices = np.unique(
            to_numpy(tile["item"]), return_index=True, return_inverse=True
        )
        accumulator = LinkAccumulator(ids, to_numpy(tile["copies"])[first_indices])
        on_both_sides = to_numpy(tile["on_both_sides"])
        counts, cells = from_list_array(tile["earlier_stays"])
        home_cells = to_numpy(tile["home"])
        lower_cell_index = HashIndex(
            mix64(lengths_to_segment_ids(counts) << 32 | cells)
        )
        for left, right in _find_similar_pairs(
            _to_scaled_matrix(tile["vector"]), to_numpy(tile["left"]), threshold
        ):
            is_new = (item_indices[left] < item_indices[right]) | ~on_both_sides[right]
            cross_cell = np.flatnonzero(home_cells[left] != home_cells[right])
            is_new[cross_cell] = (
                lower_cell_index.find(
                    mix64(left[cross_cell] << 32 | home_cells[right[cross_cell]])
                )
                < 0
            )
            accumulator.add(item_indices[left[is_new]], item_indices[right[is_new]])
        return accumulator.to_table()

    return tiles_df.groupBy(*_GRID_COLUMNS, "rows", "columns").applyInArrow(
        join_tile, LINK_COUNT_SCHEMA
    )


def _find_similar_pairs(
    matrix: np.ndarray, is_left: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, block by block, the left and right row indices of pairs whose cosine similarity meets the threshold.

    Similarities are computed in float32. Those within its error bound of the threshold are recomputed in float64.
    """
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(~is_left)
    norms = np.linalg.norm(matrix, axis=1)
    unit_vectors = (matrix / norms[:, None]).astype(np.float32)
    error_bound = (matrix.shape[1] + 4) * 2.0**-23
    right_vectors = unit_vectors[right_rows].T
    for block in np.array_split(
        left_rows, len(left_rows) * len(right_rows) // _MAX_BLOCK_ELEMENTS + 1
    ):
        approx_cosines = (unit_vectors[block] @ right_vectors).ravel()
        candidates = np.flatnonzero(approx_cosines >= threshold - error_bound)
        left = block[candidates // len(right_rows)]
        right = right_rows[candidates % len(right_rows)]
        is_match = approx_cosines[candidates] >= threshold + error_bound
        borderline = np.flatnonzero(~is_match)
        for batch in np.array_split(
            borderline, len(borderline) * matrix.shape[1] // _MAX_BLOCK_ELEMENTS + 1
        ):
            batch_left = left[batch]
            batch_right = right[batch]
            is_match[batch] = (matrix[batch_left] * matrix[batch_right]).sum(axis=1) / (
                norms[batch_left] * norms[batch_right]
            ) >= threshold
        yield left[is_match], right[is_match]
