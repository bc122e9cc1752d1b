"""Joins on keys with few values, such as the trajectory, that would put all rows of a key into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pseudotrail.session import keep

#: Largest row count of a side that is broadcast.
BROADCAST_ROW_LIMIT = 2_000_000

#: Parts that the rows of a key are spread over when the other side is too large to broadcast.
SPREAD = 64


def spread_join(large: DataFrame, small: DataFrame, on: str | list[str], max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Inner join that broadcasts ``small`` after counting it.

    Beyond ``max_rows`` the rows of ``large`` are dealt over ``SPREAD`` parts of each key, and ``small`` is
    repeated for every part. The small side is persisted first, so the count is not paid twice.
    """
    kept, keys = keep(small), [on] if isinstance(on, str) else on
    if kept.count() <= max_rows:
        return large.join(F.broadcast(kept), keys)
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    dealt = large.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int"))
    return dealt.join(kept.withColumn("_part", parts), [*keys, "_part"]).drop("_part")
