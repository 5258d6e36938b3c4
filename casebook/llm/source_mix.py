"""Interleaving of sources by target weights, as Pfair scheduling.

A source's documents are dealt into blocks of about equal size. Time passes
in slots of one block each. Block k of a source with weight w is released at
slot floor(k / w) and due by slot ceil((k + 1) / w); every slot takes the
released block that is due first. As the weights add up to 1, no block is
late, so at every slot a source is less than one block away from its share.

Weights are whole numbers of slots in a cycle, so the schedule repeats after
a cycle. Only that cycle is worked out in one place; it grows with the number
of sources, so that small ones hardly take from the others. Each document
then finds its own turn by arithmetic, and no task needs a source as a whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.corpus import documents

CYCLE = 4096
# A source of tiny weight still gets a slot; with so many for each source, all of these are 1/64 of a cycle at most.
SLOTS_A_SOURCE = 64
# Sources with a place of their own. Their plan, the only thing broadcast, has two million slots at most.
MOST_SOURCES = 1 << 15


def cycle_slots(weights: list[float], cycle: int = CYCLE) -> list[int]:
    """Slots of each weight in a cycle: at least one, in all ``cycle``, as near to the weights as can be."""
    if len(weights) > cycle:
        raise ValueError("more weights than slots")
    # Whole numbers, so that shares add up exactly.
    total = sum(weights)
    parts = [max(1, int(w / total * (1 << 60))) for w in weights]
    order = sorted(range(len(parts)), key=parts.__getitem__)
    left, total, small = cycle, sum(parts), 0
    while small < len(order) and parts[order[small]] * left <= total:
        left, total, small = left - 1, total - parts[order[small]], small + 1
    slots = [1] * len(parts)
    for i in order[small:]:
        slots[i] = parts[i] * left // total
    # What rounding left over goes to those that it cut most.
    for i in sorted(order[small:], key=lambda i: -(parts[i] * left % total))[:cycle - sum(slots)]:
        slots[i] += 1
    return slots


def schedule(slots: list[int]) -> list[list[int]]:
    """The slot of every block of one cycle, by source: earliest deadline first among released blocks."""
    cycle = sum(slots)
    released = sorted((k * cycle // n, -(-(k + 1) * cycle // n), i) for i, n in enumerate(slots) for k in range(n))
    turns: list[list[int]] = [[] for _ in slots]
    ready: list[tuple[int, int]] = []
    at = 0
    for slot in range(cycle):
        while at < len(released) and released[at][0] <= slot:
            heapq.heappush(ready, released[at][1:])
            at += 1
        turns[heapq.heappop(ready)[1]].append(slot)
    return turns


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.7,
                block_bytes: int = 1 << 20, cycle: int | None = None, most_sources: int = MOST_SOURCES) -> DataFrame:
    """All columns of ``docs``, and ``mix_block`` and ``mix_turn``; the mixed corpus is in order of ``mix_turn``.

    ``weights`` gives target weights by source. Without it a source weighs
    its size to the power ``flatten``, which raises small sources. Sources
    without a weight, and those beyond the ``most_sources`` heaviest, share one
    place in the schedule, with the weight of their joint size. A null source
    is a source of its own. Every document is kept: when a source has no
    blocks left, the others go on in their proportions. ``cycle`` is the number
    of slots after which the schedule repeats, by default 64 for each source
    and 4,096 at least. Columns ``mix_block`` and ``mix_turn`` of ``docs`` are
    replaced.
    """
    docs = docs.drop("mix_block", "mix_turn")
    spark = docs.sparkSession
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    sizes = docs.groupBy(F.col("source").alias("mix_source")).agg(F.sum(size).alias("bytes"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("bytes", F.lit(flatten)))
    else:
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items() if w > 0], "source string, weight double")
        sizes = sizes.join(F.broadcast(given), F.col("mix_source") == F.col("source"), "left").drop("source")
    named = sizes.filter("weight is not null").orderBy(F.desc("weight"), "mix_source").limit(
        most_sources if cycle is None else min(most_sources, cycle - 1)).collect()
    everything, = sizes.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()
    held = [(r.mix_source, r.bytes, r.weight) for r in named]
    rest = everything - sum(n for _, n, _ in held)
    if rest > 0:
        known = sum(n for _, n, _ in held)
        held.append((None, rest, sum(w for *_, w in held) * rest / known if known else 1.0))
    cycle = cycle or max(CYCLE, SLOTS_A_SOURCE * len(held))
    turns = schedule(cycle_slots([w for *_, w in held], cycle)) if held else []
    # At most one row for each slot of a cycle.
    plan = spark.createDataFrame(
        [(s, rest > 0 and i == len(held) - 1, -(-n // block_bytes), t) for i, ((s, n, _), t) in enumerate(zip(held, turns))],
        "plan_source string, plan_rest boolean, plan_blocks long, plan_slots array<int>")
    own = F.broadcast(plan.filter("not plan_rest").drop("plan_rest"))
    # A document's block is drawn by a hash, so blocks need no running totals.
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    joined = docs.select(F.struct("*").alias("row"), "source", draw.alias("draw")).join(
        own, F.col("source").eqNullSafe(F.col("plan_source")), "left")
    last = plan.filter("plan_rest").select("plan_blocks", "plan_slots").first()
    blocks, slots = F.col("plan_blocks"), F.col("plan_slots")
    if last:
        blocks = F.coalesce(blocks, F.lit(last.plan_blocks))
        slots = F.coalesce(slots, F.split(F.lit(" ".join(map(str, last.plan_slots))), " ").cast("array<int>"))
    block = F.floor(F.col("draw") * blocks)
    turn = F.floor(block / F.size(slots)) * cycle + F.element_at(slots, (block % F.size(slots) + 1).cast("int"))
    return joined.select("row.*", block.cast("long").alias("mix_block"), turn.cast("long").alias("mix_turn"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The turn of every document in a mix that raises small sources, in blocks of 64 KiB."""
    return mix_sources(documents(spark, folder), block_bytes=1 << 16).select("doc_id", "source", "mix_block", "mix_turn")
