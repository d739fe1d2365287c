"""Evaluate an expensive column once per row.

Catalyst pushes a filter below the projection that defines the columns it
tests, inlining their expressions into the filter.  For a JSON parse that
means parsing twice: once in the filter, once in the projection.  A
one-element ``inline`` turns the definition into a Generate node, which
filters do not cross, so the parse runs once and both the filter and the
projection read its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` plus column ``name`` = ``expr``, evaluated once per row even under later filters."""
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
