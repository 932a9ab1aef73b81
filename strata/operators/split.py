"""Seeded, partitioning-independent train/test assignment.

Each record gets ``u`` = the first 8 hex digits of md5('<seed>:<key>') read as
an unsigned 32-bit integer and divided by 2^32. A record goes to train when
``u < train / (train + test)``. The assignment depends only on the key and
the seed, never on partitioning or row order, so it is reproducible on any
cluster and under recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


def split_weights(train_size: float, test_size: float) -> float:
    """The train share after normalising the weights; both must be positive."""
    try:
        train, test = float(train_size), float(test_size)
    except (TypeError, ValueError) as exc:
        raise ValueError("train and test sizes must be numbers") from exc
    if not (train > 0 and test > 0):
        raise ValueError("train and test sizes must be positive")
    return train / (train + test)


def uniform_hash(key: Column, seed: int) -> Column:
    """A value in [0, 1) from md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def split_label(key: Column, train_size: float = 0.8, test_size: float = 0.2, seed: int = 123) -> Column:
    """'train' or 'test' for a key, from normalised weights and a seeded hash."""
    share = split_weights(train_size, test_size)
    return F.when(uniform_hash(key, seed) < F.lit(share), F.lit(TRAIN)).otherwise(F.lit(TEST))


def assign_split(df: DataFrame, key: str = "record_id", train_size: float = 0.8, test_size: float = 0.2, seed: int = 123) -> DataFrame:
    """Add a ``split`` column ('train' or 'test')."""
    return df.withColumn("split", split_label(F.col(key), train_size, test_size, seed))
