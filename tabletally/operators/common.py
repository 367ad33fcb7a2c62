"""Small helpers shared by the operators: date parameters, null-safe joins, ranking."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DateLike = Column | dt.date | str


def as_date(d: DateLike) -> Column:
    """A date parameter as a Column: a ``date``, an ISO string, or a Column
    (for example a scalar subquery such as ``bounds.select('last_day').scalar()``)."""
    if isinstance(d, Column):
        return d.cast("date")
    if isinstance(d, dt.datetime):
        d = d.date()
    if isinstance(d, dt.date):
        return F.lit(d)
    return F.to_date(F.lit(str(d)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` where null equals null, keeping one copy of each key.

    Grouping keys such as ``outlet_id`` or ``customer`` may be null and still
    form a group, so plain equality would drop those groups.
    """
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys],
        *[F.col(c) for c in right.columns if c not in keys],
    )
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else (cond & c)
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        joined = joined.select(
            *[F.coalesce(left[k], renamed[f"__r_{k}"]).alias(k) for k in keys],
            *[c for c in joined.columns if c not in keys and not c.startswith("__r_")],
        )
    else:
        joined = joined.drop(*[f"__r_{k}" for k in keys])
    return joined


def rank_within(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Add a 1-based ``row_number`` (as BIGINT) within each partition.

    The ordering must be total (it ends with a unique tie-break), so the
    numbers do not depend on partitioning or task order.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))
