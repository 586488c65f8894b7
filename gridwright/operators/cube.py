"""Hierarchical cube queries as one grouping-sets aggregate.

A cube is a base table, a list of hierarchies (each an ordered list of level columns)
and measures.  The query groups by every combination of hierarchy prefixes, so each
hierarchy contributes its levels 0..k; a level number per hierarchy tells which
prefix a row belongs to.  Spark evaluates this as a single Expand + aggregate with
map-side partial aggregation, so subtotals never re-read the base.
Means are computed from base rows, never as means of sub-means.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cube(base: DataFrame, hierarchies: Sequence[tuple[str, Sequence[str]]],
         measures: Sequence[Column]) -> DataFrame:
    """Aggregate `measures` over the product of hierarchy prefixes.

    hierarchies: [(level_column_name, [col1, col2, ...]), ...]; the output carries one
    level column per hierarchy (number of its columns in the grouping set) followed by
    every hierarchy column (NULL outside the set) and the measures.
    """
    all_cols = [c for _, cols in hierarchies for c in cols]
    prefix_choices = [[list(cols[:k]) for k in range(len(cols) + 1)] for _, cols in hierarchies]
    sets = [[c for part in combo for c in part] for combo in itertools.product(*prefix_choices)]
    grouped = base.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in all_cols])
    levels = []
    for name, cols in hierarchies:
        lvl = sum((F.lit(1) - F.grouping(c)) for c in cols)
        levels.append(lvl.cast("int").alias(name))
    out = grouped.agg(*levels, *measures)
    return out.select(*[n for n, _ in hierarchies], *all_cols,
                      *[c for c in out.columns if c not in all_cols and c not in [n for n, _ in hierarchies]])
