"""Shards of a corpus cut along a Hilbert curve through its metadata.

Several metadata columns are quantised to a few bits each, and a document's
cell is numbered along the Hilbert curve through all cells. Neighbours on the
curve are close in every dimension, so a shard cut from a run of the curve
spans a narrow range of each column, and filters on any of them skip most
files. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.corpus import documents, partitions
from casebook.sources.storage import snapshot

BITS = 5


def text_rank(column: str | Column) -> Column:
    """A number that keeps the byte order of short texts: their first seven bytes in base 256."""
    raw = F.rpad(F.hex(F.substring(F.encode(F.coalesce(column, F.lit("")), "utf-8"), 1, 7)), 14, "0")
    return F.conv(raw, 16, 10).cast("long")


def quantised(df: DataFrame, columns: Sequence[Column], bits: int = BITS) -> DataFrame:
    """Add ``cells``: for each column the number of its range, of about equally many rows each.

    Range borders are approximate quantiles over all rows; equal values share
    a range, and nulls come first.
    """
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    borders = df.agg(*(F.percentile_approx(c, shares, 10_000).alias(f"b{i}") for i, c in enumerate(columns))).first()

    def cell(column: Column, steps: list) -> Column:
        below = F.filter(F.array(*map(F.lit, steps)), lambda border: border < column)
        return F.when(column.isNull(), 0).otherwise(F.size(below))

    cells = [cell(c, sorted(set(b))) if b else F.lit(0) for c, b in zip(columns, borders)]
    return df.withColumn("cells", F.array(*(c.cast("int") for c in cells)))


def hilbert_index(cells: str | Column, dimensions: int, bits: int = BITS) -> Column:
    """The place of a cell on the Hilbert curve, from its coordinates of ``bits`` bits each.

    Works down the bits from the highest: where a coordinate's bit is set, the
    lower bits of the first coordinate are inverted, else exchanged with that
    coordinate's. The Gray code of what results, read across the dimensions,
    is the place.
    """
    def at(x: Column, i: int) -> Column:
        return F.element_at(x, i + 1)

    def turn(i: int, bit: Column):
        def step(x: Column) -> Column:
            low = bit - 1
            swap = at(x, 0).bitwiseXOR(at(x, i)).bitwiseAND(low)
            is_set = at(x, i).bitwiseAND(bit) != 0
            first = F.when(is_set, at(x, 0).bitwiseXOR(low)).otherwise(at(x, 0).bitwiseXOR(swap))
            own = F.when(is_set, at(x, i)).otherwise(at(x, i).bitwiseXOR(swap))
            return F.array(*(first if k == 0 else own if k == i else at(x, k) for k in range(dimensions)))
        return step

    def each_bit(x: Column, bit: Column) -> Column:
        # Each turn works on the result of the one before, held as a lambda's variable.
        for i in range(dimensions):
            x = F.element_at(F.transform(F.array(x), turn(i, bit)), 1)
        return x

    high = F.array(*(F.lit(1 << b) for b in range(bits - 1, 0, -1))) if bits > 1 else F.expr("array(1)").cast("array<int>")
    turned = F.aggregate(high, F.col(cells) if isinstance(cells, str) else cells, each_bit)

    def number(x: Column) -> Column:
        gray = [at(x, 0)]
        for i in range(1, dimensions):
            gray.append(gray[-1].bitwiseXOR(at(x, i)))
        last = gray[-1]
        flips = F.lit(0)
        for b in range(bits - 1, 0, -1):
            flips = flips.bitwiseXOR(F.when(last.bitwiseAND(F.lit(1 << b)) != 0, (1 << b) - 1).otherwise(0))
        total = F.lit(0).cast("long")
        for b in range(bits - 1, -1, -1):
            for g in gray:
                bit = F.shiftright(g.bitwiseXOR(flips), b).bitwiseAND(F.lit(1))
                total = total * 2 + bit
        return total

    return F.element_at(F.transform(F.array(turned), number), 1)


def hilbert_shards(docs: DataFrame, dimensions: Sequence[Column], shards: int = 16, bits: int = BITS) -> DataFrame:
    """Deal all rows into ``shards`` runs of the Hilbert curve, counts at most one apart.

    Returns the columns of ``docs``, and ``shard`` and ``slot``, the place
    within the shard from 0. Rows of one cell follow by a hash of the whole row and
    then by their place in the input, so that even equal rows spread. An empty
    table gives an empty result.
    """
    spark, names = docs.sparkSession, docs.columns
    row = F.struct(*(F.col(c).alias(f"c{i}") for i, c in enumerate(names)))
    cells = quantised(docs.select(row.alias("row"), *(d.alias(f"d{i}") for i, d in enumerate(dimensions))),
                      [F.col(f"d{i}") for i in range(len(dimensions))], bits)
    placed = cells.select("row", hilbert_index("cells", len(dimensions), bits).alias("place"),
                          F.xxhash64("row").alias("tie"), F.monotonically_increasing_id().alias("input_place"))
    order = ("place", "tie", "input_place")
    # Stored once: which partition a row came to, and its place there, must not change between reads.
    runs = snapshot(spark, placed.repartitionByRange(partitions(spark), *order).sortWithinPartitions(*order)
                    .select("row", F.monotonically_increasing_id().alias("n")), "hilbert")
    part, within = F.shiftright("n", 33), F.col("n").bitwiseAND(F.lit((1 << 33) - 1))
    # One row for each partition.
    sizes = runs.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    bases = sizes.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("base"),
                         F.sum("rows").over(Window.partitionBy()).alias("total"))
    rank = (runs.select("row", part.alias("part"), within.alias("within")).join(bases, "part")
            .select("row", (F.col("base") + F.col("within")).alias("rank"), "total"))
    # Shard k starts at rank ceil(k * total / shards).
    shard = F.expr(f"(rank * {shards}) div total")
    start = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return (rank.withColumn("shard", shard).withColumn("slot", F.col("rank") - start)
            .select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(names)),
                    F.col("shard").cast("int").alias("shard"), F.col("slot").alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """16 shards of ``documents`` by source, language, size and id, with sizes and checksums of the texts."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        "source", "lang")
    dealt = hilbert_shards(docs, [text_rank("source"), text_rank("lang"), F.col("size"), F.col("doc_id")], bits=4)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "source", "lang")
