"""Array<double> vector expressions: dot products, norms, cosine, one-hot, scaling.

Vectors are plain ``array<double>`` columns so they stay in SQL expressions; ``dot_literal``
writes a product with a small known weight vector as an unrolled sum, which keeps model
scoring inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dot(a, b) -> Column:
    """Sum of element-wise products of two equal-length arrays."""
    prods = F.zip_with(_c(a), _c(b), lambda x, y: x * y)
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def dot_fixed(a: str, b: str, size: int) -> Column:
    """dot(a, b) for arrays of a known length, unrolled so it runs in generated code."""
    if size <= 0:
        return F.lit(0.0)
    return F.expr(" + ".join(f"{a}[{j}] * {b}[{j}]" for j in range(size)))


def l2_norm(a) -> Column:
    """Euclidean norm of an array."""
    return F.sqrt(F.aggregate(_c(a), F.lit(0.0).cast("double"), lambda acc, x: acc + x * x))


def cosine(a, b) -> Column:
    """dot(a, b) / (|a| |b|); NULL when either norm is 0."""
    den = l2_norm(a) * l2_norm(b)
    return F.when(den != 0, dot(a, b) / den)


def double_literal(v: float) -> str:
    """SQL text of a double literal that parses back to exactly ``v``."""
    v = float(v)
    if math.isnan(v):
        return "double('NaN')"
    if math.isinf(v):
        return "double('Infinity')" if v > 0 else "double('-Infinity')"
    return f"{v!r}D"


def dot_literal_sql(features: str, weights: Sequence[float]) -> str:
    """SQL text of w . x for a known weight vector, unrolled over ``features[j]``."""
    if not len(weights):
        return "0.0D"
    return "(" + " + ".join(f"{features}[{j}] * {double_literal(w)}" for j, w in enumerate(weights)) + ")"


def dot_literal(features: str, weights: Sequence[float]) -> Column:
    """w . x for a known weight vector, as an unrolled expression over ``features[j]``.

    The expression is written as SQL text and parsed once on the JVM side, which is much
    cheaper than building a wide expression tree call by call.
    """
    return F.expr(dot_literal_sql(features, weights))


def one_hot(index, size) -> Column:
    """Array of ``size`` doubles with 1.0 at ``index`` (0-based), all zeros for a NULL index.

    Built from ``array_repeat`` and ``concat`` (no lambda), so ``size`` may be a scalar subquery.
    """
    idx = _c(index).cast("int")
    n = (size if isinstance(size, Column) else F.lit(size)).cast("int")

    def zeros(m: Column) -> Column:
        return F.array_repeat(F.lit(0.0), m)

    return F.when(idx.isNull(), zeros(n)).otherwise(F.concat(zeros(idx), F.array(F.lit(1.0)), zeros(n - idx - 1)))


def scale(a, factor) -> Column:
    """Every element multiplied by ``factor``."""
    f = factor if isinstance(factor, Column) else F.lit(factor)
    return F.transform(_c(a), lambda x: x * f)
