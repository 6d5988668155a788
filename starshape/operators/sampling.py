"""Sampling for review sets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, stratum: str, fraction: float,
                      fractions: Mapping[object, float] | None = None, seed: int = 42) -> DataFrame:
    """Keep each row independently with its stratum's probability (Bernoulli sampling).

    Every stratum uses ``fraction`` unless ``fractions`` names its own. Each row,
    repeats included, gets its own seeded draw, so a rerun over the same input
    files keeps the same rows. Rows are copied, never invented or capped.
    """
    p = F.lit(float(fraction))
    if fractions:
        chosen = F.lit(None).cast("double")
        for value, share in fractions.items():
            chosen = F.when(F.col(stratum) == F.lit(value), F.lit(float(share))).otherwise(chosen)
        p = F.coalesce(chosen, p)
    return df.where(F.rand(seed) < p)
