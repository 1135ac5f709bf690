"""Weighted rendezvous hashing: assign each record to the shard with the highest score for its key.

A score depends only on the key, the shard id and its weight. Adding a shard or increasing its
weight therefore moves records only into that shard, and removing one moves only its own records.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import column
from tableferry.operators.numbering import with_group_row_index

# Number of hash bits a double can represent exactly, leaving room for the 0.5 offset.
_HASH_BITS = 52


def equal_weights(n_shards: int) -> dict[int, float]:
    """Return uniform weights for shards 0 to ``n_shards - 1``."""
    return dict.fromkeys(range(n_shards), 1.0)


def rendezvous_shard(
    key: Column, weights: Mapping[int, float], seed: int = 0
) -> Column:
    """Return the shard for ``key``, chosen with probability proportional to the shard's weight.

    Keys are hashed as strings, so widening the key type does not change assignments. Null is
    treated as a regular key, and shards with weight 0 receive no records.
    """
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError("shard weights must be finite, not negative and not all 0")
    shard_structs = ", ".join(
        f"struct({int(shard)} AS shard, {float(weight)}D AS weight)"
        for shard, weight in weights.items()
        if weight
    )

    def score_shard(candidate: Column) -> Column:
        hash_value = F.xxhash64(F.lit(seed), key.cast("string"), candidate["shard"])
        uniform = (
            F.shiftrightunsigned(hash_value, 64 - _HASH_BITS) + 0.5
        ) / 2.0**_HASH_BITS
        score = candidate["weight"] / -F.log(uniform)
        return F.struct(score.alias("score"), candidate["shard"].alias("shard"))

    return F.array_max(F.transform(F.expr(f"array({shard_structs})"), score_shard))[
        "shard"
    ]


def assign_shards(
    df: DataFrame,
    weights: Mapping[int, float],
    *,
    key_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add a ``shard`` column and a ``slot``, the zero-based index within the shard in key order.

    Rows with equal keys, including nulls, share a shard and get consecutive slots in arbitrary
    order. Existing ``shard`` and ``slot`` columns are replaced; all others pass through unchanged.
    Empty input returns no rows.
    """
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    sharded_df = df.select(
        *(column(name).alias(f"column_{i}") for i, name in enumerate(passthrough_cols)),
        column(key_col).alias("key"),
        rendezvous_shard(column(key_col), weights, seed).alias("shard"),
    )
    return with_group_row_index(sharded_df, "slot", by=["shard"], order=["key"]).select(
        *(F.col(f"column_{i}").alias(name) for i, name in enumerate(passthrough_cols)),
        "shard",
        "slot",
    )
