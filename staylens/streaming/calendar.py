"""Streaming booked-night counts over calendar files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.schemas import CALENDAR_RAW
from .common import increment_writer, read_parquet_stream, run_until_caught_up, state_partitions, sum_increments


def count_booked_nights_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, partitions: int | None = None) -> None:
    """Add each batch's newly booked nights per listing to ``table``.

    A night counts once, the first time any row marks it 'f'; repeats and
    later 't' rows for it change nothing.
    """
    booked = (
        read_parquet_stream(spark, source, CALENDAR_RAW, max_files_per_trigger)
        .where(F.col("available") == "f")
        .select("listing_id", "date")
        .dropDuplicates(["listing_id", "date"])
    )

    def per_listing(batch: DataFrame) -> DataFrame:
        return batch.groupBy("listing_id").agg(F.count(F.lit(1)).alias("nights"))

    with state_partitions(spark, partitions):
        query = (
            booked.writeStream.foreachBatch(increment_writer(table, per_listing))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    run_until_caught_up(query)


def booked_nights(spark: SparkSession, table: str) -> DataFrame:
    """Booked nights per listing over everything streamed so far."""
    return sum_increments(spark, table, StructType.fromDDL("listing_id bigint, nights bigint"), ["listing_id"], "nights")
