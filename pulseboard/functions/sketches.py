"""Mergeable distinct-count sketches.

Theta sketches are exact while a sketch holds fewer values than its nominal
size and keep a relative standard error of about ``1 / sqrt(2^lg)`` beyond it.
Their union is order independent, so estimates do not depend on how rows are
partitioned or batched. Values are hashed with ``xxhash64`` first, because the
sketch would otherwise skip empty strings, which are real ids here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^16 nominal entries: exact up to 65,536 distinct values, then ~0.4% error.
DEFAULT_LG_NOM_ENTRIES = 16


def theta_sketch(col: str | Column, lg_nom_entries: int = DEFAULT_LG_NOM_ENTRIES) -> Column:
    """Aggregate: a theta sketch of the distinct values of ``col``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.theta_sketch_agg(F.xxhash64(c), lg_nom_entries)


def merge_sketches(col: str | Column, lg_nom_entries: int = DEFAULT_LG_NOM_ENTRIES) -> Column:
    """Aggregate: the union of stored theta sketches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.theta_union_agg(c, lg_nom_entries)


def estimate(sketch: Column) -> Column:
    """Distinct count estimate of a sketch, as a whole number."""
    return F.round(F.theta_sketch_estimate(sketch)).cast("bigint")


def approx_distinct(col: str | Column, lg_nom_entries: int = DEFAULT_LG_NOM_ENTRIES) -> Column:
    """Aggregate: estimated number of distinct values of ``col``."""
    return estimate(theta_sketch(col, lg_nom_entries))
