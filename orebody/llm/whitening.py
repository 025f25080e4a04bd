"""Whitening of embeddings: uncorrelated directions of unit variance, largest variance first.

The leading eigenvectors of the covariance come from Chebyshev-filtered subspace iteration. The
covariance is never formed: every step multiplies it with a narrow block of vectors, which is one
distributed pass over the centred rows. A polynomial of such passes damps the part of the spectrum
below the wanted one; QR makes the block orthonormal again, and a Rayleigh-Ritz step reads the
eigenpairs from it. This repeats until the residual of every wanted pair is at the level of rounding.

The driver holds one block (dimensions times components) and sums partial blocks in a tree, so what
it gets does not grow with the rows or their partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from orebody.llm.text import drop_names, free_name
from orebody.session import stage

# Numbers in one packed block of rows.
_BLOCK_CELLS = 1 << 20


@dataclass
class Whitening:
    """A fitted transformation; its size depends on the dimensions and components only."""

    rows: int  # vectors it was fitted on
    sums: list  # their sum in every dimension
    shift: np.ndarray  # nearest whole numbers to the means
    offset: np.ndarray  # what the means are above them
    vectors: np.ndarray  # one unit eigenvector a column
    variances: np.ndarray  # their eigenvalues, falling
    total_variance: float  # over all dimensions
    identity_error: float  # largest entry of the whitened rows' covariance minus the identity


def is_usable(column: str | Column) -> Column:
    """True for a vector that is there and has only finite entries."""
    vector = F.col(f"`{column}`") if isinstance(column, str) else column
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return F.coalesce(~broken, F.lit(False))


def _centred(column: pa.ListArray, shift: np.ndarray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(shift)) - shift


def _packed_rows(vectors: DataFrame, column: str, shift: np.ndarray) -> DataFrame:
    """The rows minus ``shift`` in blocks of bytes: 32-bit numbers where they lose nothing, else 64-bit."""
    step = max(1, _BLOCK_CELLS // len(shift))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                rows = _centred(batch.column(0).slice(at, step), shift)
                short = rows.astype(np.float32)
                kept = short if (short == rows).all() else rows
                yield pa.RecordBatch.from_arrays([pa.array([kept.tobytes()], pa.binary()), pa.array([len(rows)], pa.int32())], ["block", "rows"])

    return vectors.select(F.col(f"`{column}`").cast("array<double>").alias("v")).mapInArrow(pack, "block binary, rows int")


def _sum_over_rows(blocks: DataFrame, offset: np.ndarray, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part(centred rows)`` over all blocks, added up in a tree."""

    def added(total: np.ndarray, row) -> np.ndarray:
        kind = np.float32 if len(row.block) == 4 * row.rows * len(offset) else np.float64
        return total + part(np.frombuffer(row.block, kind).reshape(row.rows, -1) - offset)

    return blocks.rdd.treeAggregate(np.zeros(shape), added, np.add)


def _lowest_eigenvalue(multiply: Callable[[np.ndarray], np.ndarray], dims: int, steps: int, seed: int) -> float:
    """An estimate of the smallest eigenvalue from a few Lanczos steps, with its uncertainty taken off."""
    basis = np.random.default_rng(seed).standard_normal((dims, 1))
    basis /= np.linalg.norm(basis)
    inner = np.zeros((0, 0))
    rest = 0.0
    for i in range(min(steps, dims)):
        image = multiply(basis[:, i:])
        column = basis.T @ image
        inner = np.pad(inner, ((0, 1), (0, 1)))
        inner[:, i] = inner[i, :] = column[:, 0]
        image -= basis @ column
        image -= basis @ (basis.T @ image)
        rest = float(np.linalg.norm(image))
        if rest < 1e-10 * abs(inner).max() or i + 1 == min(steps, dims):
            break
        basis = np.hstack((basis, image / rest))
    values, states = np.linalg.eigh(inner)
    return max(0.0, float(values[0] - rest * abs(states[-1, 0])))


def leading_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray],
    dims: int,
    wanted: int,
    guard: int = 16,
    degree: int = 8,
    tolerance: float = 1e-13,
    rounds: int = 100,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues (falling) and unit eigenvectors of a symmetric matrix without negative ones.

    ``multiply`` gives the matrix times a block of columns. ``guard`` more columns are iterated, which
    keeps the wanted eigenvalues away from the damped ones. A pair is certified when its residual is at
    most ``tolerance`` times the largest eigenvalue; below a thousand times that, rounds that no longer
    help end the iteration too. Raises if ``rounds`` rounds certify no result.
    """
    width = min(dims, wanted + guard)
    lowest = _lowest_eigenvalue(multiply, dims, 10, seed) if width < dims else 0.0
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, width)))[0]
    before = np.inf
    for _ in range(rounds):
        image = multiply(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        scale = max(values[0], np.finfo(float).tiny)
        if residual <= tolerance * scale or (residual <= 1000 * tolerance * scale and residual > before / 2):
            return values[:wanted], block[:, :wanted]
        before = residual
        # Chebyshev polynomial that stays small between the lowest and the last kept eigenvalue. Its
        # scale at the largest one is divided out at every step, so nothing overflows.
        high = max(values[-1], lowest + 1e-12 * scale)
        middle, half = (high + lowest) / 2, (high - lowest) / 2
        first = half / (values[0] - middle)
        factor = first
        last, now = block, (image - middle * block) * (factor / half)
        for _ in range(degree - 1):
            following = 1 / (2 / first - factor)
            last, now = now, 2 * following / half * (multiply(now) - middle * now) - factor * following * last
            factor = following
        block = np.linalg.qr(now)[0]
    raise RuntimeError(f"no certified eigenvectors after {rounds} rounds (residual {before:g})")


def fit_whitening(vectors: DataFrame, column: str, components: int = 32) -> Whitening | None:
    """The whitening of all usable vectors of a column; None if there is none or they are all equal.

    Null vectors and those with null or non-finite entries are passed over; so are vectors whose
    length is not the most frequent one. Repeated rows count each time. Directions without variance
    cannot be whitened and get no component.
    """
    usable = vectors.where(is_usable(column)).select(F.col(f"`{column}`").alias("v"))
    sums = (
        usable.select(F.size("v").alias("size"), F.posexplode("v").alias("place", "value"))
        .groupBy("size", "place").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")).collect()
    )
    if not sums:
        return None
    rows, dims = max((r["n"], r["size"]) for r in sums)
    totals = [r["total"] for r in sorted(sums, key=lambda r: r["place"]) if r["size"] == dims]
    # Subtracting whole numbers first is exact for whole entries and leaves small numbers to the rest.
    shift = np.array([round(t / rows) for t in totals], np.float64)
    offset = np.array([float(t - int(s) * rows if isinstance(t, int) else t - s * rows) / rows for t, s in zip(totals, shift)])
    blocks = stage(_packed_rows(usable.where(F.size("v") == dims), "v", shift), reliable=True)
    spread = _sum_over_rows(blocks, offset, lambda x: (x * x).sum(0), (dims,)) / rows
    if not spread.sum() > 0:
        return None

    def multiply(block: np.ndarray) -> np.ndarray:
        return _sum_over_rows(blocks, offset, lambda x: x.T @ (x @ block), block.shape) / rows

    values, found = leading_eigenpairs(multiply, dims, min(components, dims))
    real = values > 1e-12 * values[0]
    values, found = values[real], found[:, real]
    scaled = found / np.sqrt(values)
    covariance = _sum_over_rows(blocks, offset, lambda x: (x @ scaled).T @ (x @ scaled), (len(values),) * 2) / rows
    error = float(abs(covariance - np.eye(len(values))).max())
    return Whitening(rows, totals, shift, offset, found, values, float(spread.sum()), error)


def whiten(vectors: DataFrame, model: Whitening, column: str, name: str = "whitened") -> DataFrame:
    """``vectors`` with an array of one whitened value per component; a column of that name is replaced.

    Vectors that the fit passes over give null. All other rows and columns stay as they are.
    """
    scaled = model.vectors / np.sqrt(model.variances)
    shift, offset = model.shift, model.offset

    @arrow_udf("array<double>")
    def projected(rows: pa.Array) -> pa.Array:
        known = rows.is_valid().to_numpy(zero_copy_only=False)
        values = (_centred(rows.drop_null(), shift) - offset) @ scaled
        ends = np.concatenate(([0], np.cumsum(known * values.shape[1]))).astype(np.int32)
        mask = pa.array(np.append(~known, False))
        return pa.ListArray.from_arrays(pa.array(ends, mask=np.append(~known, False)), pa.array(values.ravel()))

    source = F.col(f"`{column}`")
    fitting = F.when(is_usable(column) & (F.size(source) == len(shift)), source.cast("array<double>"))
    found = free_name(vectors, f"{name}_now")
    return drop_names(vectors.select("*", projected(fitting).alias(found)), [name]).withColumnRenamed(found, name)
