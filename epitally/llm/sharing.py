"""Find duplicate keys in a corpus with a single shuffle and no hot keys.

Only one representative per key and batch is shuffled. The batch's other entries for that key get
the result through a join, which adaptive query execution can split if it is skewed.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.llm.frames import Materializer
from epitally.llm.texts import run_start_mask

# Roles within a batch: a duplicate, the only occurrence, and the first of several occurrences.
# A key's roles sum to more than 1 if and only if the key occurs more than once.
_ECHO, _ALONE, _ECHOED = 0, 1, 2


def assign_key_roles(keys: np.ndarray) -> np.ndarray:
    """Return the role of each entry in a batch. A key's first occurrence is its representative."""
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    counts = np.diff(starts, append=len(keys))
    roles = np.full(len(keys), _ECHO, np.int8)
    roles[np.minimum.reduceat(order, starts)] = np.where(counts > 1, _ECHOED, _ALONE)
    return roles


def assign_shared_key_leaders(
    entries: DataFrame, owner: Column, materialize: Materializer
) -> DataFrame:
    """Return entries with a non-unique ``key``, replacing ``key`` and ``role`` with ``leader``.

    All entries for a key get the same leader: the ``owner`` of one of them. Owners that share many
    keys are therefore grouped under a few leaders instead of once per key. ``entries`` must be
    materialized because it is read twice and roles depend on batch boundaries.
    """
    by_key = Window.partitionBy("key")
    representatives = materialize(
        entries.where(F.col("role") != _ECHO)
        .withColumns(
            {"leader": F.min(owner).over(by_key), "roles": F.sum("role").over(by_key)}
        )
        .where(F.col("roles") > _ALONE)
        .drop("roles")
    )
    key_leaders = (
        representatives.where(F.col("role") == _ECHOED)
        .select("key", "leader")
        .distinct()
    )
    duplicates = entries.where(F.col("role") == _ECHO).join(key_leaders, "key")
    return representatives.unionByName(duplicates).drop("key", "role")
