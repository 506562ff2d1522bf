"""Global row positions in a sort order, without moving all rows into one task.

``row_number()`` over an unpartitioned window would do that. :func:`with_position` cuts the
sort order into slots of bounded size instead: a sample of the keys gives the slots' limits, a
count per slot gives the number of rows before it, and rows are numbered within their slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a slot, about, and keys that are sampled for each.
SLOT_ROWS, SAMPLED = 1_000_000, 50


def with_position(df: DataFrame, keys: list[str], name: str = "position") -> tuple[DataFrame, int]:
    """Number the rows from 1 by descending ``keys`` (nulls last), which no two rows may share.

    Returns the numbered rows, delivered in position order, and the row count.
    """
    key = F.struct(*keys)
    n_slots = -(-df.count() // SLOT_ROWS)
    limits = []
    if n_slots > 1:
        share = min(SAMPLED / SLOT_ROWS, 1.0)
        sampled = df.select(key.alias("k")).sample(share, seed=1).orderBy(F.desc("k")).collect()
        limits = [r.k for r in sampled[SAMPLED::SAMPLED]]
    # A key's slot is the number of limits that come before it.
    kinds = {f.name: f.dataType for f in df.select(*keys).schema}
    literals = [F.struct(*(F.lit(x[k]).cast(kinds[k]).alias(k) for k in keys)) for x in limits]
    slot = F.size(F.filter(F.array(*literals), lambda x: x > key)) if limits else F.lit(0)
    slotted = df.withColumn("__slot", slot)
    counts = dict(slotted.groupBy("__slot").count().collect())
    before, offsets = 0, []
    for slot in range(len(limits) + 1):
        offsets.append(before)
        before += counts.get(slot, 0)
    place = F.row_number().over(Window.partitionBy("__slot").orderBy(*(F.desc(k) for k in keys)))
    offset = F.get(F.array(*map(F.lit, offsets)).cast("array<bigint>"), F.col("__slot"))
    return (slotted.repartitionByRange("__slot").withColumn(name, place + offset).drop("__slot")), before
