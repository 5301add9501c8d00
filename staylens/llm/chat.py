"""Chat conversations as training text, with logged snapshots collapsed.

A chat service logs a conversation again after every turn, so most logged
conversations are the beginning of a longer one. Running hashes over the turns
identify every beginning; a conversation whose own hash is the beginning of a
longer one is dropped, and of equal conversations the lowest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """The turns of conversations that begin no longer one, each with its
    ``position`` from 1. See :func:`format_conversations`."""
    clean = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).where("conv_id IS NOT NULL").distinct()
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    to_here = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Each turn is hashed with its position, so the running XOR over the turns is
    # a hash of the ordered beginning; two of them give 128 bits.
    placed = clean.withColumn("position", F.row_number().over(in_order))
    hashed = placed.select(
        "*", F.xxhash64("position", "role", "text").alias("a"), F.xxhash64("text", "role", "position").alias("b"),
    )
    running = hashed.select(
        "conv_id", "position", F.bit_xor("a").over(to_here).alias("a"), F.bit_xor("b").over(to_here).alias("b"),
        F.lead("position").over(in_order).isNull().alias("last"),
    )
    beginnings = running.where("NOT last").select("position", "a", "b").distinct()
    complete = running.where("last").groupBy("position", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    kept = complete.join(beginnings, ["position", "a", "b"], "left_anti").select("conv_id")
    return placed.join(kept, "conv_id", "left_semi")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that begins no longer one: ``conv_id``, ``n_turns``
    and the rendered ``text``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Exact repeats of a turn count once; turns with the same number follow
    by role and text, those without a number come first. A null role or text is
    empty. Turns without a ``conv_id`` belong to no conversation and are left out.
    """
    rendered = F.struct("position", render_turn(F.col("role"), F.col("text")).alias("text"))
    return longest_conversations(turns).groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.array_join(F.transform(F.sort_array(F.collect_list(rendered)), lambda turn: turn["text"]), "").alias("text"),
    )
