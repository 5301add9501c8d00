"""How travelled guests lead from listing to listing, and where such a walk spends its time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.skew import spread_join
from ..sources.workspace import fresh_folder


def linking_stays(guests: DataFrame) -> DataFrame:
    """The (listing_id, reviewer_id) pairs of guests who stayed at two or more listings.

    ``guests`` is the result of ``stays.listing_guests``. ``weight`` is the chance of each of
    the guest's other listings to be the next one.
    """
    travelled = guests.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("_listings")).where("_listings > 1")
    return guests.join(travelled, "reviewer_id").select(
        "listing_id", "reviewer_id", (F.lit(1.0) / (F.col("_listings") - 1)).alias("weight"))


def listing_authority(listings: DataFrame, links: DataFrame, follow: float = 0.85, tolerance: float = 2e-5) -> DataFrame:
    """The share of its steps that an endless walk along shared guests spends at each listing.

    With probability ``follow`` the walk takes one of the listing's guests in ``links`` (from
    :func:`linking_stays`, best written out first) and goes to another listing of that guest;
    otherwise, and always from a listing without such guests, it goes to any listing. Scores
    add up to 1, each within ``tolerance`` of its exact value in relative terms.

    Two listings are never paired: a step adds up the listings of each guest and passes the sums
    back, so a guest who stayed everywhere costs one row per stay. Guests lead as often from one
    listing to another as back, which lets conjugate gradients choose the steps: each one passes all
    stays twice, and few are needed. Each one is written to the shared work folder, so a lost executor
    costs one step.
    """
    spark = listings.sparkSession
    every = listings.select(F.col("id").alias("listing_id"))
    folder = fresh_folder(spark, "authority")
    links.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("linking_guests"), F.sum("weight").alias("_own")).write.parquet(folder)
    linked = spark.read.parquet(folder)
    total = every.count()
    found = linked.agg(F.count(F.lit(1)), F.sum("linking_guests")).first()
    if not total or not found[0]:
        return every.select(F.col("listing_id").alias("id"), F.lit(0).cast("bigint").alias("linking_guests"),
                            F.lit(1.0 / max(total, 1)).alias("score"))
    # What every listing gets from jumps. Those without links get nothing else, so it is known from the start.
    jumps = (1 - follow) / (total - follow * (total - found[0]))
    share = 1 - jumps * (total - found[0])
    # ``rate`` is a listing's score per linking guest: what each of these guests carries on. ``_off`` is how
    # much one more step of the walk would change it, known from the start while all rates are equal.
    start = share / found[1]
    state = linked.select(
        "*", F.lit(start).alias("rate"), (F.lit(jumps) / F.col("linking_guests") - (1 - follow) * start).alias("_off"))
    state, before = state.withColumn("_way", F.col("_off")), None
    moved = F.col("rate") + F.col("_off")
    while True:
        off, least, reached, size = state.agg(
            F.max(F.abs("_off")), F.min(moved), F.sum(moved * F.col("linking_guests")),
            F.sum(F.col("_off") * F.col("_off") * F.col("linking_guests"))).first()
        # A step shrinks the largest error of a rate to ``follow`` of it, which bounds what is left.
        if off * follow / (1 - follow) <= tolerance / 2 * least:
            break
        if before:
            state = state.withColumn("_way", F.col("_off") + F.col("_way") * (size / before))
        carried = spread_join(links, state.select("listing_id", "_way"), "listing_id", spread_by="reviewer_id")
        sums = carried.groupBy("reviewer_id").agg(F.sum("_way").alias("_carried"))
        led = links.join(sums, "reviewer_id").groupBy("listing_id").agg(F.sum(F.col("weight") * F.col("_carried")).alias("_led"))
        followed = (F.col("_led") - F.col("_own") * F.col("_way")) * follow / F.col("linking_guests")
        folder = fresh_folder(spark, "authority")
        state.join(led, "listing_id").withColumn("_kept", F.col("_way") - followed).drop("_led").write.parquet(folder)
        state = spark.read.parquet(folder)
        length = size / state.agg(F.sum(F.col("_way") * F.col("_kept") * F.col("linking_guests"))).first()[0]
        state = state.withColumn("rate", F.col("rate") + F.col("_way") * length).withColumn(
            "_off", F.col("_off") - F.col("_kept") * length).drop("_kept")
        before = size
    scores = state.select("listing_id", "linking_guests", (moved * F.col("linking_guests") * (share / reached)).alias("score"))
    return every.join(scores, "listing_id", "left").select(
        F.col("listing_id").alias("id"), F.coalesce("linking_guests", F.lit(0).cast("bigint")).alias("linking_guests"),
        F.coalesce("score", F.lit(jumps)).alias("score"))
