"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal cells. Each shard owns the cells up to each of its many
points on the ring. A document falls into a cell by a hash of its id and text. No shard
takes more than its bound: cells that find their shard full continue clockwise
to the next with room. A further shard takes over its own cells and relieves full
ones, so most documents stay where they are.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.sources.workspace import fresh_folder

CELLS = 1 << 16
POINTS_PER_SHARD = 256
#: A cell with more than this share of a shard's bound is split.
HEAVY_CELL = 1 / 64
#: Parts of a heavy cell. Heavy cells are at most 64 a shard, so parts stay few as well.
PARTS = 64
_MASK = (1 << 64) - 1


def _point(shard: int, copy: int) -> int:
    """The cell in which a shard's virtual node lies."""
    x = (shard * 0x9E3779B97F4A7C15 + (copy + 1) * 0xD1B54A32D192ED03) & _MASK
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = ((x ^ x >> 30) * factor) & _MASK
    return (x ^ x >> 31) % CELLS


def place_on_ring(loads: dict[tuple[int, int], int], n_shards: int, slack: float) -> dict[tuple[int, int], int]:
    """The shard of each (cell, part), given their loads.

    A shard's bound is ``1 + slack`` times the mean load. The heaviest cells settle
    first, as light ones fit into what is left. What fits nowhere goes to the shard
    with the least load.
    """
    ring = sorted((_point(shard, copy), shard) for shard in range(n_shards) for copy in range(POINTS_PER_SHARD))
    bound = (1 + slack) * sum(loads.values()) / n_shards
    taken = [0] * n_shards
    placed = {}
    for cell, load in sorted(loads.items(), key=lambda item: (-item[1], item[0])):
        shard = min(range(n_shards), key=taken.__getitem__)
        if taken[shard] + load <= bound:
            at = bisect_left(ring, (cell[0], -1))
            clockwise = (ring[(at + step) % len(ring)][1] for step in range(len(ring)))
            shard = next(s for s in clockwise if taken[s] + load <= bound)
        taken[shard] += load
        placed[cell] = shard
    return placed


def shard_documents(documents: DataFrame, n_shards: int, row_bytes: int = 16, slack: float = 0.0001) -> DataFrame:
    """The shard of each document, and its slot there.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. ``size`` is
    the text's UTF-8 bytes (none for null) plus ``row_bytes``, and ``text_crc32`` the
    unsigned checksum of these bytes. Shards are numbered from 0; their sizes stay within
    ``1 + slack`` times the mean, unless single documents are too large for that. ``slot``
    numbers a shard's documents without gaps from 0. Null and repeated ids are
    documents like others; copies of one row spread over shards if they are many.

    The texts are read once. The driver sees the loads of the ring's 65,536 cells, whatever the
    number of documents, and those of heavy cells' parts. Slots are counted within what each
    reading task found, so no task sorts a whole shard.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    folder = fresh_folder(spark, "document-sizes")
    documents.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col("doc_id").cast("long"), text), F.lit(CELLS)).cast("int").alias("cell"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(folder)
    sizes = spark.read.parquet(folder)
    loads = {row["cell"]: row["load"] for row in sizes.groupBy("cell").agg(F.sum("size").alias("load")).collect()}
    most = HEAVY_CELL * sum(loads.values()) / n_shards
    heavy = [cell for cell, load in loads.items() if load > most]
    part = F.when(F.col("cell").isin(heavy), F.pmod(F.xxhash64("row"), F.lit(PARTS))).otherwise(0).cast("int")
    sizes = sizes.withColumn("part", part)
    parts = {(cell, 0): load for cell, load in loads.items() if load <= most}
    if heavy:
        split = sizes.where(F.col("cell").isin(heavy)).groupBy("cell", "part").agg(F.sum("size").alias("load"))
        parts |= {(row["cell"], row["part"]): row["load"] for row in split.collect()}
    placed = spark.createDataFrame(
        [(*cell, shard) for cell, shard in place_on_ring(parts, n_shards, slack).items()], "cell int, part int, shard int")
    # The upper bits of a row's id number the task that read it.
    sharded = sizes.join(F.broadcast(placed), ["cell", "part"]).withColumn("task", F.shiftright("row", 33))
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = sharded.groupBy("shard", "task").count()
    offsets = counts.select("shard", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    in_task = Window.partitionBy("shard", "task").orderBy("row")
    numbered = sharded.withColumn("place", F.row_number().over(in_task) - 1)
    return numbered.join(offsets, ["shard", "task"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot"))
