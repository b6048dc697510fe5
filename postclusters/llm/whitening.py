"""Whitening of vectors along their leading principal components.

The covariance matrix is never formed. A pass over all vectors multiplies it by
a few directions at once, centring each vector before multiplying. Block
Jacobi-Davidson finds the components: Rayleigh-Ritz picks the best directions
in a growing subspace; for each that is not yet exact, a correction equation,
kept orthogonal to those found, is solved roughly by a few steps of MINRES, and
the correction joins the subspace. A component is locked when its residual is
down to rounding errors. The number of passes depends on the vectors' length
and spectrum, not on how many there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from postclusters.llm.sums import summed
from postclusters.session import materialize

PRECISION = 2.0**-46   # a locked component's residual, as a share of the largest eigenvalue
LEAST = 2.0**-40       # share of the largest eigenvalue below which a component counts as without variance
INNER_STEPS = 4        # of MINRES for each correction
SUBSPACE = 8           # largest subspace, in blocks of the wanted number of components
BLOCK = 1024           # vectors stored in one row
LARGEST = 2**31        # whole numbers from here on are not taken


def whole_numbers(vector: Column, scale: int = 1024, shift: int = 100_000) -> Column:
    """``floor(scale * c) + shift`` of every component; null if one is null, not finite or beyond 32 bits."""
    scaled = F.transform(vector, lambda c: c.cast("double") * scale)
    sound = F.forall(scaled, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST - shift - 1))
    return F.when(sound & (F.size(vector) > 0), F.transform(scaled, lambda c: F.floor(c) + shift))


def minres(apply, right: np.ndarray, steps: int) -> np.ndarray:
    """Rough solutions of symmetric systems, one per column of ``right``; ``apply`` multiplies all columns at once."""
    size = lambda v: np.linalg.norm(v, axis=0)
    beta = eta = size(right)
    tiny = 1e-300 + 1e-15 * beta
    v, v_old = right / np.maximum(beta, tiny), np.zeros_like(right)
    w, w_old, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    c, c_old, s, s_old = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        y = apply(v)
        alpha = (v * y).sum(0)
        y = y - alpha * v - beta * v_old
        following = size(y)
        turned = c * alpha - c_old * s * beta
        length = np.maximum(np.hypot(turned, following), tiny)
        w, w_old = (v - s_old * beta * w_old - (s * alpha + c_old * c * beta) * w) / length, w
        c, c_old, s, s_old = turned / length, c, following / length, s
        x = x + c * eta * w
        eta = -s * eta
        v, v_old, beta = np.where(following > tiny, y / np.maximum(following, tiny), 0), v, following
    return x


def orthonormal(new: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Orthonormal directions that ``new`` adds to the orthonormal ``others``; fewer if it adds fewer."""
    for _ in range(2):  # the second time takes out what rounding left
        lengths = np.linalg.norm(new, axis=0)
        new = new[:, lengths > 0] / lengths[lengths > 0]
        new = new - others @ (others.T @ new)
        kept, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = kept[:, sizes > 1e-10]
    return new


def leading_eigenpairs(multiply, width: int, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric positive matrix, falling, and their unit eigenvectors as columns.

    ``multiply`` returns the matrix times an array of columns.
    """
    wanted = min(wanted, width)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    basis = orthonormal(np.random.default_rng(seed).normal(size=(width, min(width, 2 * wanted))), locked)
    images = multiply(basis)
    scale = 0.0
    while len(values) < wanted and basis.shape[1]:
        inner = basis.T @ images
        found, mix = np.linalg.eigh((inner + inner.T) / 2)
        found, mix = found[::-1], mix[:, ::-1]
        basis, images = basis @ mix, images @ mix
        scale = max(scale, found[0])
        open_ = min(wanted - len(values), len(found))
        rest = images[:, :open_] - basis[:, :open_] * found[:open_]
        rest -= locked @ (locked.T @ rest)
        exact = np.linalg.norm(rest, axis=0) <= PRECISION * scale
        done = open_ if exact.all() else int(exact.argmin())
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, found[:done])
        if len(values) == wanted:
            break
        directions, rest, shifts = basis[:, done:open_], rest[:, done:], found[done:open_]
        basis, images = basis[:, done:], images[:, done:]
        if basis.shape[1] + len(shifts) > SUBSPACE * wanted:
            basis, images = basis[:, : 3 * wanted], images[:, : 3 * wanted]
        near = np.hstack([locked, directions])
        across = lambda y: y - near @ (near.T @ y)
        correction = minres(lambda v: across(multiply(v) - v * shifts), -across(rest), INNER_STEPS)
        new = orthonormal(correction, np.hstack([locked, basis]))
        if not new.shape[1]:  # nothing is left to add: rounding alone keeps the residuals up
            new = orthonormal(rest, np.hstack([locked, basis]))
        if not new.shape[1]:
            locked, values = np.hstack([locked, directions]), np.append(values, shifts)
            break
        basis, images = np.hstack([basis, new]), np.hstack([images, multiply(new)])
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]


@dataclass(frozen=True)
class Whitening:
    """Means, components and their variances, as found over ``n`` vectors."""

    n: int
    sums: np.ndarray        # of whole numbers, per dimension
    components: np.ndarray  # columns
    variances: np.ndarray
    explained: np.ndarray   # share of each component in the total variance
    identity_error: float   # of the whitened vectors' covariance

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        whole, part = np.divmod(self.sums, self.n)
        return (vectors - whole) - part / self.n

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """The summed squares of ``n * x - sum``, exact; None beyond 64 bits."""
        apart = self.n * vectors - self.sums
        fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-12)
        return [total if ok else None for total, ok in zip((apart * apart).sum(1).tolist(), fits.tolist())]


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Fit on all rows of ``vectors`` (column ``x``, whole numbers, one length); None without rows."""
    def pack(batches):
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                yield pd.DataFrame({"block": [np.stack(batch["x"].iloc[at : at + BLOCK]).astype("<i4").tobytes()],
                                    "n": [len(batch.iloc[at : at + BLOCK])]})

    blocks = materialize(vectors.select("x").mapInPandas(pack, "block binary, n bigint"))
    read = lambda row, n: np.frombuffer(row, dtype="<i4").reshape(n, -1).astype("int64")

    def add_up(batches):
        for batch in batches:
            total = sum(read(*row).sum(0) for row in zip(batch["block"], batch["n"]))
            yield pd.DataFrame({"dimension": np.arange(len(total)), "total": total})

    n = blocks.agg(F.sum("n")).first()[0]
    if not n:
        return None
    totals = blocks.mapInPandas(add_up, "dimension int, total bigint").groupBy("dimension").agg(F.sum("total"))
    sums = np.array([total for _, total in sorted(map(tuple, totals.collect()))])  # one row per dimension
    model = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0), 0.0)

    def over_vectors(of_block) -> np.ndarray:
        return summed(blocks, lambda batch: sum(of_block(read(*row)).ravel() for row in zip(batch["block"], batch["n"]))) / n

    def multiply(directions: np.ndarray) -> np.ndarray:
        def product(block: np.ndarray) -> np.ndarray:
            x = model.centred(block)
            return x.T @ (x @ directions)
        return over_vectors(product).reshape(directions.shape)

    values, found = leading_eigenpairs(multiply, len(sums), components)
    varied = values > LEAST * max(values.max(), 1e-300)
    values, found = values[varied], found[:, varied]
    fitted = Whitening(n, sums, found, values, values, 0.0)

    def moments(block: np.ndarray) -> np.ndarray:
        x = fitted.whiten(block)
        return np.concatenate([[(fitted.centred(block) ** 2).sum()], x.sum(0), (x.T @ x).ravel()])

    k = len(values)
    total, mean, products = np.split(over_vectors(moments), [1, 1 + k])
    error = np.abs(products.reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max(initial=0.0)
    return Whitening(n, sums, found, values, values / total, float(error))


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row of ``vectors`` and component: ``<id_col>, component, n, deviation, whitened, explained, identity_error``.

    Vectors are turned into whole numbers (see ``whole_numbers``). Those that
    can't be, and those of another length than most (the shorter of two equally
    frequent ones counts as most), take no part. Every other row counts,
    repeated ones and those with a null id too. There are as many components
    as vectors have dimensions with variance, and ``components`` at most:
    equal vectors alone give no rows. ``deviation`` is null beyond 64 bits.
    """
    rows = vectors.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col)).alias("x")).where("x IS NOT NULL")
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("x") == (usual["width"] if usual else 0))
    fitted = fit_whitening(rows, components)
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    def project(batches):
        model = shared.value
        for batch in batches:
            m, k = len(batch), len(model.variances)
            if m and k:
                x = batch.column("x").flatten().to_numpy().reshape(m, -1)
                row = np.repeat(np.arange(m), k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype="int32"), m)),
                     pa.array(np.full(m * k, model.n)), pa.array(model.deviations(x), pa.int64()).take(pa.array(row)),
                     pa.array(model.whiten(x).ravel()), pa.array(np.tile(model.explained, m)),
                     pa.array(np.full(m * k, model.identity_error))], names=names)

    names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kind = vectors.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(project, f"id {kind}, component int, n bigint, deviation bigint, whitened double, "
                                    "explained double, identity_error double").withColumnRenamed("id", id_col)
