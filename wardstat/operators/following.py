"""The next event after a moment, for every row at once.

Rows and events of a key are put in order of time together, and each row takes the event that a
backward sweep has met last: no pairs are built, however the two interleave. A key may be long, so the
sweep runs within time slabs; a small table with each slab's first event gives the next one when the
row's own slab has none left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLAB_MICROS = 86_400 * 1_000_000


def next_event(
    rows: DataFrame, at: str, events: DataFrame, time: str, keys: Sequence[str], ties: str, later: bool = False,
    alias: str = "next", slab_micros: int = SLAB_MICROS,
) -> DataFrame:
    """``rows`` with the struct ``alias``: the same key's event with the earliest ``time`` at or after ``at``.

    Equal times are decided by the lowest ``ties``. With ``later``, events at ``at`` itself don't
    count. The struct holds ``time``, ``ties`` and the other columns of ``events`` but the keys; it is null when no
    event follows. Events with a null key or time are left out.
    """
    keys = list(keys)
    payload = [time, ties, *(c for c in events.columns if c not in (*keys, time, ties))]
    event = F.struct(*payload)
    # Going backwards in time, what comes first at an equal time is seen by what comes after it.
    order = {"event": int(not later), "row": int(later)}
    known = events.dropna(subset=[*keys, time]).select(
        *keys, F.col(time).alias("_at"), F.lit(order["event"]).alias("_side"), event.alias("_event"), F.lit(None).cast(rows.select(F.struct("*")).schema[0].dataType).alias("_row")
    )
    asked = rows.select(
        *keys, F.col(at).alias("_at"), F.lit(order["row"]).alias("_side"), F.lit(None).cast(events.select(event).schema[0].dataType).alias("_event"), F.struct("*").alias("_row")
    )
    both = known.unionByName(asked).withColumn("_slab", F.floor(F.unix_micros(F.col("_at").cast("timestamp")) / F.lit(slab_micros)))
    slabs = Window.partitionBy(*keys).orderBy(F.desc("_slab")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = both.groupBy(*keys, "_slab").agg(F.min("_event").alias("_first"))
    beyond = beyond.select(*keys, "_slab", F.last("_first", ignorenulls=True).over(slabs).alias("_beyond"))
    sweep = Window.partitionBy(*keys, "_slab").orderBy(F.desc("_at"), F.desc("_side"), F.desc(f"_event.{ties}"))
    seen = F.last("_event", ignorenulls=True).over(sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("_seen", seen).where("_row is not null").join(beyond, [*keys, "_slab"], "left")
    return found.select("_row.*", F.coalesce("_seen", "_beyond").alias(alias))
