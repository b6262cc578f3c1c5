"""Equi-joins whose keys treat null as a value of its own (a null product is one product)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on null-safe equality of keys, keeping one copy of each key column.

    Keys come from the left side; inner, left, left_semi and left_anti joins are supported.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    lt, rt = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    joined = lt.join(rt, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.select([F.col(f"_l.{c}").alias(c) for c in left.columns])
    cols = [F.col(f"_l.{c}").alias(c) for c in left.columns]
    cols += [F.col(f"_r.{c}").alias(c) for c in right.columns if c not in keys]
    return joined.select(cols)
