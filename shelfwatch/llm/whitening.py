"""PCA whitening of embeddings, with an exact covariance that does not depend on partitioning.

Values are quantized to an integer grid, and vectors are deduplicated so that duplicates do not bias
the components. Instead of summing cross products, tasks sum the *squares* of the centred values of
each dimension and of each pairwise sum of dimensions. The polarisation identity

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

then gives the covariances. That subtraction risks catastrophic cancellation in floating point, so all
sums use arbitrary-precision integers, and each covariance is rounded once, just before the
eigendecomposition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.batches import (
    ColumnDict,
    BatchIterator,
    map_slices,
    with_batch_columns,
)
from shelfwatch.llm.frames import read_table, checkpoint_df
from shelfwatch.llm.ragged import Ragged, binaries_to_matrix, concat_ranges
from shelfwatch.sources.scratch import scratch_scope

_INT64_MAX = 2**63 - 1
# Big integers are split into limbs small enough for Spark to sum as longs across a billion tasks without overflow.
_LIMB_BITS = 32
_DECIMAL_DIGITS = 38
_INT_DTYPES = tuple(map(np.dtype, ("<i1", "<i2", "<i4", "<i8")))

Blocks = Iterator[np.ndarray]


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes a value ``c`` to the integer ``floor(scale * c) + offset``, clamped to the int64 range."""

    scale: float = 64
    offset: int = 1_000_000

    def points(self, embeddings: pa.Array, dimensions: int) -> np.ndarray:
        """Return one quantized row per embedding, after truncating or zero-padding it to ``dimensions``."""
        ragged = Ragged.of_lists(embeddings)
        padded = np.zeros((len(embeddings), dimensions))
        lengths = np.minimum(ragged.lengths, dimensions)
        padded[np.arange(dimensions) < lengths[:, None]] = ragged.values.take(
            concat_ranges(ragged.bounds[:-1], lengths)
        )
        with np.errstate(over="ignore"):
            scaled = np.floor(padded * self.scale)
        quantized = np.clip(scaled, -(2.0**63), np.nextafter(2.0**63, 0)).astype(
            np.int64
        )
        quantized[scaled >= 2.0**63] = _INT64_MAX
        return (
            np.clip(
                quantized,
                -_INT64_MAX - min(self.offset, 0),
                _INT64_MAX - max(self.offset, 0),
            )
            + self.offset
        )

    def packed(self, points: np.ndarray) -> pa.BinaryArray:
        """Serialize each point minus the offset in the narrowest dtype that fits it. Equal points give equal bytes."""
        deltas = points - self.offset
        dtype_ids = np.searchsorted(
            [np.iinfo(dtype).max for dtype in _INT_DTYPES], np.abs(deltas).max(axis=1)
        )
        groups = (
            Ragged.of_rows(deltas[dtype_ids == i].astype(_INT_DTYPES[i]))
            for i in np.unique(dtype_ids)
        )
        packed_by_dtype = pa.concat_arrays([group.to_binaries() for group in groups])
        return packed_by_dtype.take(np.argsort(np.argsort(dtype_ids, kind="stable")))

    def unpacked(self, binaries: pa.Array, dimensions: int) -> np.ndarray:
        """Deserialize the output of :meth:`packed` back into points."""
        byte_lengths = Ragged.of_bytes(binaries).lengths
        deltas = np.empty((len(binaries), dimensions), np.int64)
        for dtype in _INT_DTYPES:
            if (mask := byte_lengths == dtype.itemsize * dimensions).any():
                deltas[mask] = binaries_to_matrix(
                    binaries.filter(mask), dtype, dimensions
                )
        return deltas + self.offset


def _entries() -> Column:
    return F.col("embedding").cast("array<double>")


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Drop embeddings that are null or contain a null or non-finite element.

    Unlike a lambda, these predicates support code generation. A null element makes ``array_contains``
    return null, and ``array_max`` catches NaN because Spark orders it above every other double.
    """
    is_bounded = F.coalesce(F.array_max("embedding") < math.inf, F.lit(True))
    return vectors_df.where(~F.array_contains(_entries(), -math.inf) & is_bounded)


@dataclass(frozen=True)
class PointSet:
    """Deduplicated quantized vectors, stored in ``rows`` with one packed ``point`` per row."""

    rows: DataFrame
    grid: QuantizationGrid
    dimensions: int

    @classmethod
    def of(cls, vectors_df: DataFrame, grid: QuantizationGrid) -> PointSet:
        """Quantize and deduplicate the valid embeddings. Shuffling a unit vector costs one byte per dimension."""
        valid_df = _filter_valid_vectors(vectors_df.select("embedding"))
        dimensions = valid_df.agg(F.max(F.size("embedding"))).first()[0] or 1

        def pack_batches(batches: BatchIterator) -> Iterator[ColumnDict]:
            return (
                {"point": grid.packed(grid.points(batch["embedding"], dimensions))}
                for batch in batches
            )

        points_df = map_slices(
            valid_df.select(_entries().alias("embedding")), pack_batches, "point binary"
        )
        return cls(checkpoint_df(points_df.distinct()), grid, dimensions)

    def map_blocks(
        self, func: Callable[[Blocks], Iterator[ColumnDict]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each partition's points, as bounded-size matrices. It may yield any number of rows."""
        unpack = partial(self.grid.unpacked, dimensions=self.dimensions)
        return map_slices(
            self.rows,
            lambda batches: func(unpack(batch["point"]) for batch in batches),
            schema,
        )


def _centre_points(
    points: np.ndarray, centre: np.ndarray, factor: int = 0
) -> np.ndarray:
    """Return ``points - centre``, as Python integers if sums of its squares or multiples could overflow int64."""
    extremes = np.array([points.min(axis=0), points.max(axis=0)]).astype(object)
    max_magnitude = 2 * np.abs(extremes - centre).max()
    if max_magnitude * max(max_magnitude, factor) * max(points.shape) <= _INT64_MAX:
        return points - centre.astype(np.int64)
    return points.astype(object) - centre


def _compute_exact_sums(
    points: PointSet, size: int, terms_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the ``size`` integers from ``terms_fn`` element-wise over blocks. Each task emits its partial sums once."""

    def sum_partition(blocks: Blocks) -> Iterator[ColumnDict]:
        sums = sum(
            (terms_fn(block).astype(object) for block in blocks), np.zeros(size, object)
        )
        signs = np.where(sums < 0, -1, 1)
        remaining = np.abs(sums)
        limb = 0
        while len(cells := np.flatnonzero(remaining)):
            limb_values = signs[cells] * (remaining[cells] % 2**_LIMB_BITS).astype(
                np.int64
            )
            yield {
                "cell": cells,
                "limb": np.full(len(cells), limb),
                "part": limb_values,
            }
            remaining = remaining >> _LIMB_BITS
            limb = limb + 1

    limbs_df = (
        points.map_blocks(sum_partition, "cell long, limb long, part long")
        .groupBy("cell", "limb")
        .sum("part")
    )
    cells, limb_indices, limb_values = (
        column.to_numpy() for column in limbs_df.toArrow().columns
    )
    result = np.zeros(size, object)
    np.add.at(
        result,
        cells,
        limb_values.astype(object) << (_LIMB_BITS * limb_indices).astype(object),
    )
    return result


def squared_pair_sums(centred: np.ndarray) -> np.ndarray:
    """Sum ``(a + b) ** 2`` for each dimension pair ``a <= b``, in row-major order. The diagonal sums ``a ** 2``."""
    by_dimension = np.ascontiguousarray(centred.T)
    sums = []
    for dim, values in enumerate(by_dimension):
        pair_sums = by_dimension[dim:] + values
        pair_sums[0] = values
        sums.append(np.einsum("pr,pr->p", pair_sums, pair_sums))
    return np.concatenate(sums)


@dataclass(frozen=True)
class ExactMean:
    """The exact mean ``sums / count``, represented as an integer ``centre`` plus ``remainder / count``."""

    count: int
    sums: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        """The grid point nearest to the mean."""
        return (2 * self.sums + self.count) // max(2 * self.count, 1)

    @property
    def remainder(self) -> np.ndarray:
        """The sum of ``point - centre`` over all points."""
        return self.sums - self.count * self.centre

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Subtract the mean from the points. The integer centre is subtracted first to preserve precision."""
        return _centre_points(points, self.centre).astype(float) - (
            self.remainder / max(self.count, 1)
        ).astype(float)

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """Return each point's exact sum of ``(count * point - sums) ** 2`` over its dimensions."""
        deltas = _centre_points(points, self.centre, self.count)
        remainder = self.remainder
        sq_norms, cross_terms = (
            (deltas * x).sum(axis=1).astype(object)
            for x in (deltas, remainder.astype(deltas.dtype))
        )
        return (
            self.count**2 * sq_norms
            - 2 * self.count * cross_terms
            + remainder @ remainder
        )


def compute_covariance(points: PointSet, mean: ExactMean) -> np.ndarray:
    """Compute the population covariance matrix of the grid points."""
    dimensions = len(mean.sums)
    centre = mean.centre
    count = max(mean.count, 1)
    row_idx, col_idx = np.triu_indices(dimensions)
    sum_squares = _compute_exact_sums(
        points,
        len(row_idx),
        lambda block: squared_pair_sums(_centre_points(block, centre)),
    )
    # Correct for the offset between the integer centre and the mean to get each variance, scaled by count ** 2.
    variances = count * sum_squares - squared_pair_sums(mean.remainder[None])
    diagonal = variances[row_idx == col_idx]
    numerators = np.where(
        row_idx == col_idx,
        2 * variances,
        variances - diagonal[row_idx] - diagonal[col_idx],
    )
    covariance = np.empty((dimensions, dimensions))
    covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = numerators / (
        2 * count**2
    )
    return covariance


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening model.

    Attributes:
        axes: Unit eigenvectors as columns, in descending eigenvalue order. Each is signed so that its
            largest-magnitude entry is positive.
        variances: The corresponding eigenvalues. Values within rounding error of 0 are set to 0.
        identity_error: The maximum absolute difference between the whitened covariance and the identity
            matrix, measured on the training vectors over the components with non-zero variance.
    """

    grid: QuantizationGrid
    mean: ExactMean
    covariance: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is 0."""
        return self.variances / (self.covariance.trace() or 1)

    def coordinates(self, points: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of grid points along the components with non-zero variance."""
        has_variance = self.variances > 0
        return (
            self.mean.centred(points)
            @ self.axes[:, has_variance]
            / np.sqrt(self.variances[has_variance])
        )


def _compute_whitening_error(points: PointSet, model: Whitening) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    Whitening already centres the training points, so no mean correction is needed.
    """
    rank = np.count_nonzero(model.variances)

    def compute_gram_matrix(blocks: Blocks) -> Iterator[ColumnDict]:
        gram = sum(
            (block.T @ block for block in map(model.coordinates, blocks)),
            np.zeros((rank, rank)),
        )
        yield {"cell": np.arange(rank**2), "product": gram.ravel()}

    cells = (
        points.map_blocks(compute_gram_matrix, "cell long, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    covariance = (
        cells.sort_by("cell").column(1).to_numpy().reshape(rank, rank)
        / model.mean.count
    )
    return float(np.abs(covariance - np.eye(rank)).max())


def fit_whitening(
    vectors_df: DataFrame,
    components: int = 16,
    grid: QuantizationGrid = QuantizationGrid(),
) -> Whitening:
    """Fit PCA whitening on the distinct quantized vectors in the ``embedding`` column.

    Only the sums for each pair of dimensions are collected to the driver. Other columns are ignored,
    as are vectors that are null or contain a null or non-finite element. Shorter vectors, including
    empty ones, are zero-padded to the maximum length. The number of components is capped at the number
    of dimensions, and the orthonormal basis for repeated eigenvalues is arbitrary.
    """
    with scratch_scope():
        points = PointSet.of(vectors_df, grid)
        dimensions = points.dimensions
        origin = np.zeros(points.dimensions, object)
        sums = _compute_exact_sums(
            points, dimensions, lambda block: _centre_points(block, origin).sum(axis=0)
        )
        mean = ExactMean(points.rows.count(), sums)
        covariance = compute_covariance(points, mean)

        eigenvalues, axes = (
            array[..., ::-1][..., :components] for array in np.linalg.eigh(covariance)
        )
        axes = axes * np.sign(
            np.take_along_axis(axes, np.abs(axes).argmax(axis=0)[None], axis=0)
        )
        variances = np.where(
            eigenvalues > dimensions * np.finfo(float).eps * eigenvalues[0],
            eigenvalues,
            0,
        )
        model = Whitening(grid, mean, covariance, axes, variances)
        return (
            replace(model, identity_error=_compute_whitening_error(points, model))
            if variances.any()
            else model
        )


def whiten(vectors_df: DataFrame, model: Whitening) -> DataFrame:
    """Whiten each ``embedding`` without a shuffle. Rows that :func:`fit_whitening` would ignore are dropped.

    Adds ``whitened``, an array with nulls for zero-variance components, and ``deviation``, the squared
    distance from the mean multiplied by the squared number of training vectors. ``deviation`` is an
    exact integer, or null if it exceeds 38 digits.
    """

    def transform_batch(batch: pa.RecordBatch) -> ColumnDict:
        points = model.grid.points(batch["embedding"], len(model.covariance))
        whitened = np.full((len(points), len(model.variances)), np.nan)
        whitened[:, model.variances > 0] = model.coordinates(points)
        rows = Ragged.of_rows(whitened)
        return {
            "whitened": pa.ListArray.from_arrays(
                rows.bounds, pa.array(rows.values, from_pandas=True)
            ),
            "deviation": [
                value if value < 10**_DECIMAL_DIGITS else None
                for value in model.mean.deviations(points)
            ],
        }

    schema = f"whitened array<double>, deviation decimal({_DECIMAL_DIGITS}, 0)"
    return with_batch_columns(
        _filter_valid_vectors(vectors_df),
        [_entries().alias("embedding")],
        transform_batch,
        schema,
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's whitened coordinate along each of the top 16 principal components."""
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors_df)
    exploded_df = whiten(vectors_df, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    )
    return exploded_df.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.mean.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.lit(model.explained.tolist())[F.col("place")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


DEVIATIONS_FROM_THE_MEAN_SQL = """
WITH points AS (
    SELECT row_number() OVER () AS row_no, vec_id,
           list_transform(embedding, lambda entry: floor(64 * entry::DOUBLE)::BIGINT + 1000000) AS point
    FROM embeddings
    WHERE len(list_filter(embedding, lambda entry: entry IS NULL OR NOT isfinite(entry))) = 0
), totals AS (
    SELECT place, count(*) AS n, sum(entry) AS total
    FROM (SELECT unnest(point) AS entry, generate_subscripts(point, 1) AS place
          FROM (SELECT DISTINCT point FROM points))
    GROUP BY place
)
SELECT vec_id, n, sum((n * point[place] - total) * (n * point[place] - total))::BIGINT AS deviation
FROM points, totals
GROUP BY row_no, vec_id, n
"""
