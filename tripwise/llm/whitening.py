"""Whitening of embeddings on their leading principal components, by Jacobi-Davidson.

The covariance matrix is never formed. One pass over the distinct vectors multiplies it with a few
directions at a time; only matrices of dimension by directions come back to the driver. There a
small search space holds the best approximations (Rayleigh-Ritz). It grows by corrections from
projected equations, which MINRES solves with further passes, shared by all directions at work.
Components are locked once their residual is down to rounding.

Vectors that are null or hold null or non-finite components take no part, nor do vectors whose
length is not the table's most common one (the longer at ties). Repeated vectors count once in the
fit. Directions without variance give no component, so constant or empty tables give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.llm.metric_search import whole_components
from tripwise.llm.storage import stored
from tripwise.llm.text import unused_name

#: Numbers in a block of vectors that is multiplied at once.
BLOCK_NUMBERS = 2 ** 19
#: A residual below this share of the largest eigenvalue is rounding.
ROUNDING = 2e-14
MOST_ROUNDS = 200
INNER_STEPS = 4


@dataclass(frozen=True)
class Whitening:
    """Principal components of ``n`` distinct vectors with the given sums per dimension."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    @property
    def scaled(self) -> np.ndarray:
        """Directions divided by the standard deviation along them."""
        return self.directions / np.sqrt(self.variances)


def _minres(multiply: Callable, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column, solved side by side."""
    tiny = np.finfo(float).tiny
    size = np.linalg.norm(right, axis=0)
    last, now = np.zeros_like(right), right / np.maximum(size, tiny)
    older, old, solution = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left, beta = size.copy(), np.zeros_like(size)
    cos = cos_old = np.ones_like(size)
    sin = sin_old = np.zeros_like(size)
    for _ in range(steps):
        image = multiply(now)
        alpha = (now * image).sum(axis=0)
        image = image - alpha * now - beta * last
        beta_next = np.linalg.norm(image, axis=0)
        diagonal = cos * alpha - cos_old * sin * beta
        above = sin * alpha + cos_old * cos * beta
        above_that = sin_old * beta
        length = np.maximum(np.hypot(diagonal, beta_next), tiny)
        cos_old, sin_old, cos, sin = cos, sin, diagonal / length, beta_next / length
        older, old = old, (now - above_that * older - above * old) / length
        solution = solution + cos * left * old
        left = -sin * left
        last, now, beta = now, image / np.maximum(beta_next, tiny), beta_next
    return solution


def _orthonormal(new: np.ndarray, *spaces: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to orthonormal ``spaces``."""
    basis = np.hstack(spaces)
    scale = np.linalg.norm(new, axis=0)
    new = new[:, scale > 0] / scale[scale > 0]
    for _ in range(2):
        kept = []
        for column in new.T:
            known = np.column_stack([basis, *kept])
            for _ in range(2):
                column = column - known @ (known.T @ column)
            norm = np.linalg.norm(column)
            if norm > 1e-10:
                kept.append(column / norm)
        new = np.column_stack(kept) if kept else np.empty((len(basis), 0))
    return new


def largest_eigenpairs(multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int
                       ) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix.

    ``multiply`` returns the positive semidefinite matrix times a block of columns.
    """
    count = min(count, size)
    most = min(size, 16 * count)
    random = np.random.default_rng(1)
    locked, values = np.empty((size, 0)), np.empty(0)
    space = _orthonormal(random.standard_normal((size, min(size, 8 * count))), locked)
    images = multiply(space)
    largest = 0.0
    for _ in range(MOST_ROUNDS):
        product = space.T @ images
        ritz, turn = np.linalg.eigh((product + product.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        largest = max(largest, ritz[0], *values)
        wanted = min(count - locked.shape[1], len(ritz))
        residual = images[:, :wanted] - space[:, :wanted] * ritz[:wanted]
        residual -= locked @ (locked.T @ residual)
        good = np.linalg.norm(residual, axis=0) <= ROUNDING * largest
        done = wanted if good.all() else int(np.argmin(good))
        if done:
            locked = np.hstack([locked, space[:, :done]])
            values = np.append(values, ritz[:done])
            space, images, ritz = space[:, done:], images[:, done:], ritz[done:]
            residual, wanted = residual[:, done:], wanted - done
        if locked.shape[1] == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        if space.shape[1] + wanted > most - locked.shape[1] and most < size:
            keep = max(wanted, min(space.shape[1], 8 * count))
            space, images = space[:, :keep], images[:, :keep]
        shift = ritz[:wanted]

        def projected(columns: np.ndarray) -> np.ndarray:
            # Each column keeps away from what is locked and from its own approximation.
            def away(x):
                x = x - locked @ (locked.T @ x)
                return x - space[:, :wanted] * (space[:, :wanted] * x).sum(axis=0)

            columns = away(columns)
            return away(multiply(columns) - shift * columns)

        added = _orthonormal(_minres(projected, -residual, INNER_STEPS), locked, space)
        if not added.shape[1]:
            added = _orthonormal(random.standard_normal((size, 1)), locked, space)
        if added.shape[1]:
            space, images = np.hstack([space, added]), np.hstack([images, multiply(added)])
    raise ArithmeticError(f"residuals stay above rounding after {MOST_ROUNDS} rounds")


def _blocks(length: int):
    """Pack vectors of whole numbers into matrices of the narrowest type that holds them."""
    rows = max(1, BLOCK_NUMBERS // length)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                block = np.stack(batch["vector"].iloc[at:at + rows]).astype(np.int64)
                kind = np.result_type(*map(np.min_scalar_type, (block.min(), block.max())))
                kind = kind if kind.kind in "iu" else np.dtype(np.int64)
                yield pd.DataFrame({"rows": [len(block)], "kind": [kind.str],
                                    "numbers": [block.astype(kind).tobytes()],
                                    "sums": [block.sum(axis=0)]})

    return pack


def _summed(blocks: DataFrame, mean: np.ndarray, part: Callable[[np.ndarray], np.ndarray]
            ) -> np.ndarray:
    """The sum over all blocks of ``part(centred block)``, flat; ``part`` gives a small array."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for rows, kind, numbers in batch.itertuples(index=False):
                value = part(np.frombuffer(numbers, kind).reshape(rows, -1) - mean)
                total = value if total is None else total + value
        if total is not None:
            yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    found = blocks.select("rows", "kind", "numbers").mapInPandas(
        sums, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(found.collect(), key=lambda r: r["place"])])


def fit_whitening(df: DataFrame, components: int = 4, embedding: str = "embedding"
                  ) -> Whitening | None:
    """The leading components of the distinct whole-number vectors, or None without vectors."""
    vectors = df.select(whole_components(embedding).alias("vector")).where("size(vector) > 0")
    length = vectors.groupBy(F.size("vector").alias("length")).count().agg(
        F.max_by("length", F.struct("count", "length"))).first()[0]
    if length is None:
        return None
    distinct = vectors.where(F.size("vector") == length).distinct()
    blocks = stored(distinct.mapInPandas(
        _blocks(length), "rows long, kind string, numbers binary, sums array<long>"),
        "whole-vectors")
    n = blocks.agg(F.sum("rows")).first()[0]
    sums = blocks.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    sums = [int(r["value"]) for r in sorted(sums.collect(), key=lambda r: r["place"])]
    mean = np.array([s / n for s in sums])

    total = float(_summed(blocks, mean, lambda x: np.array([(x * x).sum()]))[0]) / n

    def multiply(directions: np.ndarray) -> np.ndarray:
        product = _summed(blocks, mean, lambda x: x.T @ (x @ directions))
        return product.reshape(directions.shape) / n

    values, directions = largest_eigenpairs(multiply, length, components)
    real = values > 1e-12 * max(total, np.finfo(float).tiny)
    values, directions = values[real], directions[:, real]
    scaled = directions / np.sqrt(values)
    if not len(values):
        return Whitening(n, sums, directions, values, total, 0.0)
    centre = _summed(blocks, mean, lambda x: (x @ scaled).sum(axis=0)) / n

    def products(x: np.ndarray) -> np.ndarray:
        white = x @ scaled - centre
        return white.T @ white

    covariance = _summed(blocks, mean, products).reshape(len(values), -1) / n
    error = float(np.abs(covariance - np.eye(len(values))).max())
    return Whitening(n, sums, directions, values, total, error)


def whiten(df: DataFrame, model: Whitening, embedding: str = "embedding") -> DataFrame:
    """``df`` with ``whitened``, one number for each component, and ``deviation``.

    ``deviation`` is the exact sum over dimensions of ``(n x - sum)^2``, null beyond 64 bits. Rows
    that take no part are left out. Existing columns of those names are replaced.
    """
    kept = df.drop("whitened", "deviation")
    n, sums, mean, scaled = model.n, model.sums, model.mean, model.scaled
    squares = sum(s * s for s in sums)
    halves = np.array([[s >> 24, s & (2 ** 24 - 1)] for s in sums], dtype=np.int64)
    whole = unused_name(kept, "_whole")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch[whole]).astype(np.int64)
            high, low = (x @ halves).T.tolist()
            deviation = [n * n * q - 2 * n * ((h << 24) + l) + squares for q, h, l in zip(
                (x * x).sum(axis=1).tolist(), high, low)]
            yield batch.drop(columns=whole).assign(
                whitened=list((x - mean) @ scaled),
                deviation=pd.array([d if d < 2 ** 63 else None for d in deviation], "Int64"))

    schema = T.StructType([*kept.schema.fields, T.StructField("whitened", T.ArrayType(
        T.DoubleType())), T.StructField("deviation", T.LongType())])
    usable = kept.withColumn(whole, whole_components(embedding)).where(
        F.size(whole) == len(sums))
    return usable.mapInPandas(rows, schema)
