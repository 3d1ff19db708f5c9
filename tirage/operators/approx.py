"""Approximate distinct counts that stay exact for small groups.

Each group gets an HLL sketch (mergeable, built map-side, a few KB per group).
Groups whose estimate is below ``exact_below`` are counted again exactly: only
their (group, value) pairs are de-duplicated, map-side first, so that second
pass moves at most ``exact_below`` pairs per group and task. With
``lg_k = 14`` the sketch's relative error is about 0.8%, so no group with a
true count of 100 or less can be estimated at ``exact_below`` or more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirage.session import materialize


def _null_safe(left: DataFrame, right: DataFrame, group: list[str]):
    return [left[c].eqNullSafe(right[f"_g_{c}"]) for c in group]


def approx_distinct(df: DataFrame, group: list[str], col: str, out: str, lg_k: int = 14,
                    exact_below: int = 1000) -> DataFrame:
    """One row per group of ``df`` with ``out``: the approximate distinct count of ``col``.

    Group keys may be null; a null key is a group of its own, as in ``groupBy``. Only the
    keys and values are kept between the two passes, so what they come from is computed once.
    """
    df = materialize(df.select(*group, col))
    est = df.groupBy(*group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).alias("_est"))
    small = est.filter(F.col("_est") < exact_below).select(*[F.col(c).alias(f"_g_{c}") for c in group])
    pairs = (df.join(small, _null_safe(df, small, group), "left_semi").select(*group, col)
             .filter(F.col(col).isNotNull()).distinct())
    exact = pairs.groupBy(*group).agg(F.count(F.lit(1)).alias("_exact"))
    exact = exact.select(*[F.col(c).alias(f"_g_{c}") for c in group], "_exact")
    joined = est.join(exact, _null_safe(est, exact, group), "left")
    return joined.select(*[est[c] for c in group],
                         F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias(out))
