"""Vector expressions over fixed-width array columns.

Model parameters are tiny (a few dozen rows), so they are read once and
folded into the plan as literal weights: a dot product becomes a sum of
``x[i] * w_i`` terms that whole-stage code generation compiles, with no
per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def element(arr: Column, i: int) -> Column:
    return F.get(arr, i).cast("double")


def dot_literal(arr: Column, weights, bias=None) -> Column:
    """weights . arr (+ bias), with literal weights."""
    expr = None
    for i, w in enumerate(weights):
        term = element(arr, i) * F.lit(float(w))
        expr = term if expr is None else expr + term
    if expr is None:
        expr = F.lit(0.0)
    if bias is not None:
        expr = expr + F.lit(float(bias))
    return expr


def softplus(z: Column) -> Column:
    """log(1 + exp(z)) without overflow."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def norm(values: list[Column]) -> Column:
    s = None
    for v in values:
        s = v * v if s is None else s + v * v
    return F.sqrt(s)


def float_array(values: list[Column]) -> Column:
    return F.array(*[v.cast("float") for v in values])


def mean_entropy(probabilities: list[Column]) -> Column:
    """Mean over classes of the entropy, in bits, of each yes-or-no prediction."""
    total = F.lit(0.0)
    for p in probabilities:
        for share in (p, 1 - p):
            total = total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)
    return total / len(probabilities)
