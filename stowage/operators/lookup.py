"""Key lookups as equi-joins, NULL-safe where keys may be NULL.

``eqNullSafe`` keys still plan as hash or sort-merge equi-joins, so Catalyst can
pick broadcast from file statistics and adaptive execution can split a skewed
key on the big side.  Long text keys are looked up by a hash of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the result keeps one copy of each key column."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


_HASH = "__stowage_hash"


def key_hash(keys: list[str]) -> Column:
    """One number per key of several columns; hashes skip NULLs, so each column's NULL flag is hashed beside it."""
    return F.xxhash64(*[x for k in keys for x in (F.col(k).isNull(), F.col(k))])


def hashed_keys(frames: list[DataFrame], keys: list[str], distinct: DataFrame) -> tuple[list[DataFrame], list[str]]:
    """The frames with a hash in place of their text ``keys``, so that joins don't shuffle texts, and the name of the new key.

    ``distinct`` holds every key of the frames once.  While all its hashes differ, each
    stands for exactly one key; where two are equal, the frames keep the keys themselves.
    """
    if not distinct.groupBy(key_hash(keys)).count().where("count > 1").isEmpty():
        return frames, keys
    return [df.withColumn(_HASH, key_hash(keys)).drop(*keys) for df in frames], [_HASH]


def text_key_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on text keys, NULL equal to NULL, without the key columns; ``right`` holds every key of ``left``, each once."""
    (left, right), short = hashed_keys([left, right], keys, right)
    return null_safe_join(left, right, short).drop(*short)
