"""Train/test splits and folds that depend only on (site_id, day) and a seed.

A row's draw is the MD5 of its key and the seed, read as a number in [0, 1),
so the split is the same for any row order or partitioning and any rerun.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 5
_HEX_DIGITS = 13


def unit_draw(salt: str, seed: int, *cols: str) -> Column:
    """A uniform number in [0, 1) from the MD5 of salt, seed and the key columns."""
    text = F.concat_ws("|", F.lit(salt), F.lit(str(seed)), *[F.col(c).cast("string") for c in cols])
    digits = F.substring(F.md5(text), 1, _HEX_DIGITS)
    return F.conv(digits, 16, 10).cast("double") / F.lit(float(16 ** _HEX_DIGITS))


def holdout_split(df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Adds ``split``: 'test' for a seeded share of (site_id, day) keys, else 'train'."""
    draw = unit_draw("holdout", seed, "site_id", "day")
    return df.withColumn("split", F.when(draw < F.lit(test_fraction), "test").otherwise("train"))


def date_cutoff_split(df: DataFrame, cutoff: dt.date = dt.date(2025, 4, 8)) -> DataFrame:
    """Adds ``split``: 'train' before the cut-off day, 'test' from it on."""
    return df.withColumn("split", F.when(F.col("day") < F.lit(cutoff), "train").otherwise("test"))


def with_folds(df: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Adds ``fold`` in 0 .. n_folds - 1 from a seeded draw of (site_id, day)."""
    draw = unit_draw("fold", seed, "site_id", "day")
    return df.withColumn("fold", F.least(F.floor(draw * n_folds), F.lit(n_folds - 1)).cast("int"))
