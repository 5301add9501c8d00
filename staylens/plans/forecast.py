"""How likely each coming night of a listing is to be booked."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shares are kept this far from 0 and 1 before they are turned into odds.
MARGIN = 0.001


def _log_odds(share: float) -> float:
    share = min(max(share, MARGIN), 1 - MARGIN)
    return math.log(share / (1 - share))


def occupancy_forecast(nights: DataFrame, cut_off: dt.date) -> DataFrame:
    """The chance that each night of ``nights`` on or after ``cut_off`` is booked.

    ``nights`` is the typed calendar; of the coming nights only listing and date are read. A listing's
    booked share so far is drawn towards the share of all listings, the more so the fewer nights it
    has and the less listings differ from each other beyond chance. The weekday then raises or
    lowers the odds. Without any known night before the cut-off every chance is a half.
    """
    known = nights.where((F.col("date") < F.lit(cut_off)) & F.col("booked").isNotNull())
    weekday = F.dayofweek("date")
    rates = known.groupBy("listing_id").agg(
        F.count(F.lit(1)).cast("double").alias("_nights"), F.avg(F.col("booked").cast("double")).alias("_share"))
    n, share = F.col("_nights"), F.col("_share")
    listings, total, squares, booked, within, spread = rates.agg(
        F.count(F.lit(1)), F.sum(n), F.sum(n * n), F.sum(n * share), F.sum(n * share * (1 - share)), F.sum(n * share * share)).first()
    overall, steadiness = (booked / total, total) if listings else (0.5, 1.0)
    if listings and total > listings > 1:
        # Variance within listings against variance between them, which chance alone would also cause.
        within /= total - listings
        between = ((spread - total * overall ** 2) / (listings - 1) - within) / ((total - squares / total) / (listings - 1))
        steadiness = within / between if between > 0 else total
    by_weekday = {row[0]: row[1] for row in known.groupBy(weekday).agg(F.avg(F.col("booked").cast("double"))).collect()}
    shifts = F.array(*[F.lit(_log_odds(by_weekday.get(day, overall)) - _log_odds(overall)) for day in range(1, 8)])
    expected = rates.select("listing_id", ((n * share + steadiness * overall) / (n + steadiness)).alias("_expected"))
    coming = nights.where(F.col("date") >= F.lit(cut_off)).select("listing_id", "date").join(expected, "listing_id", "left")
    bounded = F.least(F.greatest(F.coalesce("_expected", F.lit(overall)), F.lit(MARGIN)), F.lit(1 - MARGIN))
    odds = F.ln(bounded / (1 - bounded)) + F.get(shifts, weekday - 1)
    return coming.select("listing_id", "date", (1 / (1 + F.exp(-odds))).alias("booked_probability"))


def forecast_errors(forecast: DataFrame, nights: DataFrame, cut_off: dt.date) -> DataFrame:
    """Mean squared error of a forecast, beside that of guessing the booked share before ``cut_off`` for all nights."""
    actual = F.col("booked").cast("double")
    guess = nights.where(F.col("date") < F.lit(cut_off)).agg(F.avg(actual)).first()[0]
    return forecast.join(nights.where("booked IS NOT NULL").select("listing_id", "date", "booked"), ["listing_id", "date"]).agg(
        F.count(F.lit(1)).alias("nights"), F.avg(F.pow(F.col("booked_probability") - actual, 2)).alias("forecast_error"),
        F.avg(F.pow(F.lit(guess).cast("double") - actual, 2)).alias("plain_error"))
