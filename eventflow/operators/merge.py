"""Insert-only merge: add rows whose key is not yet in the target; never update.

Without a table format, a merge is an anti join followed by an append. The
target is usually far larger than the batch, so its key column is first
narrowed by a semi join to the keys that the batch has. Spark picks the join
strategy from the sizes it sees: a small batch is broadcast and the target is
scanned in place, a large one is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _match(left: str, right: str, keys: Sequence[str], null_safe: bool):
    pairs = [(F.col(f"{left}.{k}"), F.col(f"{right}.{k}")) for k in keys]
    return reduce(lambda a, b: a & b, [l.eqNullSafe(r) if null_safe else l == r for l, r in pairs])


def anti_join(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    locate_by: Sequence[str] | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``source`` that no target row matches on ``keys``.

    ``locate_by`` is a narrow subset of ``keys`` that narrows the target (for
    example the message position when a key also holds a long payload).
    ``probe`` holds those columns, by default taken from ``source``; a cheaper
    superset (the batch's keys before dedup, say) saves computing ``source``
    twice.
    """
    keys = list(keys)
    locate = list(locate_by or keys)
    wanted = (probe if probe is not None else source).select(*locate)
    candidates = target.select(*keys).alias("c").join(wanted.alias("p"), _match("c", "p", locate, null_safe), "left_semi")
    return source.alias("s").join(candidates.alias("t"), _match("s", "t", keys, null_safe), "left_anti")


def insert_only(source: DataFrame, target: DataFrame, key: str = "event_id", *, probe: DataFrame | None = None) -> DataFrame:
    """Rows of a deduplicated ``source`` whose ``key`` is absent from ``target``.

    A key already loaded stays as it is, even when it arrives again with other
    values, so merging the same source twice inserts nothing the second time.
    """
    return anti_join(source, target, [key], probe=probe)
