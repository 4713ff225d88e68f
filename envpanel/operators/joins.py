"""The full join of the annual panels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anchored_full_join(anchor: DataFrame, others: list[DataFrame], keys: list[str]) -> DataFrame:
    """Full outer joins whose every condition and output key uses the anchor's keys.

    An unmatched row of another table keeps NULL keys, so such rows never meet each other.
    """
    a = anchor.select(*[F.col(k).alias(f"__k_{k}") for k in keys], *[c for c in anchor.columns if c not in keys])
    for o in others:
        renamed = o.select(*[F.col(k).alias(f"__o_{k}") for k in keys], *[c for c in o.columns if c not in keys])
        cond = reduce(lambda x, y: x & y, [F.col(f"__k_{k}") == F.col(f"__o_{k}") for k in keys])
        a = a.join(renamed, cond, "full").drop(*[f"__o_{k}" for k in keys])
    return a.select(*[F.col(f"__k_{k}").alias(k) for k in keys], *[c for c in a.columns if not c.startswith("__k_")])
