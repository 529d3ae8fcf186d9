"""Measures under every choice of a dashboard's filters."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def under_every_filter(df: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Each row once for every subset of the columns ``filters``.

    ``filters`` of a row names its subset, joined by commas; the columns outside the
    subset are NULL. Grouping by that text and the filter columns then tells a NULL value
    from a filter that is not set. Rows multiply by ``2 ** len(filters)``, so aggregate
    them first where the measures allow it.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    subsets = [chosen for size in range(len(filters) + 1) for chosen in combinations(filters, size)]
    choices = [
        F.struct(
            F.lit(",".join(chosen)).alias("filters"),
            *[(F.col(f) if f in chosen else F.lit(None).cast(types[f])).alias(f) for f in filters],
        )
        for chosen in subsets
    ]
    return df.select(*[c for c in df.columns if c not in filters], F.inline(F.array(*choices)))
