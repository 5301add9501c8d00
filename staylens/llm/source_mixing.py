"""Mixing sources to target weights.

Each source gets a word budget from its weight. Complete epochs over the source
come first; what remains of the budget is filled by weighted sampling without
replacement after Efraimidis and Spirakis: a document's key is an exponential
variate divided by its quality weight, and documents enter in key order until
their sizes fill the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.sources.workspace import fresh_folder

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that share a step of the key order, on average, within a source.
ROWS_PER_STEP = 2_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_weight(text: Column) -> Column:
    """A quality weight between 0.2 and 1: the share of letters and spaces."""
    plain = F.length(F.regexp_replace(text, r"[^\p{L} ]+", "")) / F.greatest(F.length(text), F.lit(1))
    return F.lit(0.2) + F.coalesce(plain, F.lit(0.0)) * 0.8


def source_targets(sources: DataFrame, share: float, most_epochs: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with a ``target`` each.

    Targets are proportional to the weights and sum to ``share`` of all sizes, but
    none is above ``most_epochs`` times its source: what is cut there goes to the
    others by weight. A source is full when its limit for each unit of weight is
    at most the level that the sources after it can still reach, so running sums in
    that order settle all targets at once. The table has one row per source.
    """
    everything = Window.partitionBy()
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * min(share, most_epochs)
    settled = (
        sources.withColumn("limit", F.col("source_size") * most_epochs)
        .withColumn("level", (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("place", F.row_number().over(by_need))
        .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    )
    # All sources after the last full one share the level of the first of them.
    shared = F.min(F.when(~F.col("full"), F.struct("place", "level"))).over(everything)["level"]
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * shared)
    return settled.withColumn("target", target).drop("limit", "level", "place", "full")


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...], share: float = 1.5, most_epochs: float = 2.0,
    quality: Column | None = None, seed: int = 0,
) -> DataFrame:
    """How many words a mix takes from every document.

    ``documents`` needs ``doc_id``, ``source`` and ``text``. Sources in code-point
    order, the null source last, take the ``weights`` in turn. ``quality`` is a
    positive weight of each document (by default :func:`letter_weight`).

    Returns ``doc_id``, ``size`` (words of the text; 0 for null), ``source_size``,
    ``target`` and ``taken``. A source's taken words add up to its target, rounded
    down: the last sampled document is taken up to the word that fills the budget.
    Keys come from the seed and ``doc_id``, so reruns agree; equal keys are ordered
    by ``doc_id`` and size, and rows equal in both are interchangeable.

    No source is sorted as a whole. Word sums by steps of the key order show where
    the budget ends; only the documents of that one step are put in order.
    """
    spark = documents.sparkSession
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    weight = F.greatest(quality if quality is not None else letter_weight(F.col("text")), F.lit(1e-6))
    sizes = fresh_folder(spark, "mix-sizes")
    documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), (-F.log(uniform) / weight).alias("key"),
    ).write.parquet(sizes)
    sized = spark.read.parquet(sizes)

    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows"), F.avg("key").alias("mean_key"),
    )
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    weight_of = F.element_at(F.array(*[F.lit(float(weight)) for weight in weights]), turn.cast("int"))
    budgets = (
        source_targets(totals.withColumn("weight", weight_of), share, most_epochs)
        .withColumn("epochs", F.coalesce(F.expr("CAST(floor(try_divide(target, source_size)) AS BIGINT)"), F.lit(0)))
        .withColumn("rest", F.floor("target") - F.col("epochs") * F.col("source_size"))
    )
    # With exponential keys of this mean, 1 - exp(-key / mean) is spread evenly.
    step = F.floor((1 - F.exp(-F.col("key") / F.col("mean_key"))) * F.ceil(F.col("rows") / ROWS_PER_STEP))
    placed = _with_source(sized, budgets).withColumn("step", step)
    in_order = Window.partitionBy("source").orderBy("step")
    cuts = (
        placed.where("rest > 0").groupBy("source", "rest", "step").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        .where("before < rest").groupBy("source").agg(F.max_by(F.struct("step", "before"), "step").alias("cut"))
    )
    cut = _with_source(placed, cuts, "left")
    whole = F.when(F.col("step") < F.col("cut.step"), F.col("size")).otherwise(0)
    ahead = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1))
    room = F.col("rest") - F.col("cut.before") - F.coalesce(ahead, F.lit(0))
    partly = F.greatest(F.lit(0), F.least(F.col("size"), room))
    on_cut = F.coalesce(F.col("step") == F.col("cut.step"), F.lit(False))
    mixed = cut.where(~on_cut).withColumn("extra", whole).unionByName(cut.where(on_cut).withColumn("extra", partly))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("extra")).alias("taken"),
    )


def _with_source(rows: DataFrame, by_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table of one row per source, the null source included."""
    keyed = by_source.withColumnRenamed("source", "of_source")
    return rows.join(keyed, F.col("source").eqNullSafe(F.col("of_source")), how).drop("of_source")


def first_words(text: Column, count: Column) -> Column:
    """A text up to its ``count``-th word. Possessive matching takes any number of words."""
    pattern = F.concat(F.lit(r"^[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+){"), count, F.lit("}+"))
    return F.call_function("regexp_extract", text, pattern, F.lit(0))


def repeat_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: ``documents`` with a row for every time the mix takes one.

    A document taken partly ends after its last word taken; one not taken goes.
    Each ``doc_id`` must be in ``documents`` and ``mix`` once.
    """
    words = F.explode(F.transform(
        F.sequence(F.lit(0), F.expr("(taken - 1) div size")),
        lambda turn: F.least(F.col("size"), F.col("taken") - turn * F.col("size"))))
    turns = mix.where("taken > 0").select(
        F.col("doc_id").alias("mixed_doc_id"), F.col("size").alias("mixed_size"), words.alias("mixed_words"))
    text = F.when(F.col("mixed_words") < F.col("mixed_size"), first_words(F.col("text"), F.col("mixed_words").cast("string")))
    mixed = documents.join(turns, documents["doc_id"] == F.col("mixed_doc_id"))
    columns = [text.otherwise(F.col("text")).alias("text") if name == "text" else documents[name] for name in documents.columns]
    return mixed.select(*columns)
