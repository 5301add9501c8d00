"""End-to-end jobs that read the raw tables, write their outputs and report.

Run from the command line::

    python -m staylens.jobs ingest         TABLES OUT
    python -m staylens.jobs reports        TABLES OUT
    python -m staylens.jobs exports        EXPORTS OUT
    python -m staylens.jobs refresh        TABLES OUT [EARLIER_OUT]
    python -m staylens.jobs neighbourhoods TABLES OUT
    python -m staylens.jobs amenities      TABLES OUT
    python -m staylens.jobs saved-map      TABLES MAP
    python -m staylens.jobs prices         TABLES OUT
    python -m staylens.jobs trips          TABLES OUT
    python -m staylens.jobs authority      TABLES OUT
    python -m staylens.jobs map-tiles      TABLES OUT
    python -m staylens.jobs duplicates     TABLES OUT
    python -m staylens.jobs forecast       TABLES OUT [FIRST_DAY]
    python -m staylens.jobs alternatives   TABLES OUT LISTING_ID DATE X_PERCENT Y_KM N

``EXPORTS`` holds tab-separated exports as ``<name>.tsv``.
``TABLES`` holds the raw tables as ``<name>.parquet``; ``OUT`` must be a
shared folder and is created by the job. ``refresh`` merges the tables into those
that an earlier refresh left in ``EARLIER_OUT``, which must be kept. ``MAP`` is an existing
listing-to-neighbourhood file, from which ``saved-map`` lists amenities.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .plans import (
    authority, duplicates, forecast, guests, income, ingest, market, neighbourhoods, pricing, profile, recommend, stays,
    tiles,
)
from .refresh import TypedTables, city_market, merge_delivery
from .sources.delimited import export_lines, fields_as_columns, read_header, read_report, write_report
from .sources.tables import RentalTables, typed_columns
from .sources.workspace import fresh_folder

# File names of the map extracts: every candidate, those free on the date, and the anchor listing itself.
CANDIDATES_EXTRACT = "alternatives_map.tsv"
FREE_EXTRACT = "alternatives_free_on_date_map.tsv"
ANCHOR_EXTRACT = "anchor_map.tsv"

# Tables that arrive as tab-separated exports.
EXPORTED = ("listings", "reviews", "calendar", "neighbourhood_labels")

# Reports written concurrently by rental_reports_run.
REPORT_WRITERS = 8

MAP_SCHEMA = StructType([StructField("listings_id", LongType()), StructField("neighbourhood", StringType())])


def _staged(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table once and read it back, cutting the lineage."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ingest_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every typed table once: current listings, distinct reviews, the
    resolved calendar, flagged labels, polygon summaries, the
    listing-to-neighbourhood map and the all-listings alternatives.

    Later jobs read these instead of the raw scrapes. Returns (table, rows).
    """
    out = out or fresh_folder(spark, "typed-tables")
    tables = RentalTables.read(spark, folder)
    current = _staged(spark, ingest.current_listings(tables.listings), f"{out}/listings")
    plans = {
        "reviews": ingest.distinct_reviews(tables.reviews),
        "calendar": ingest.typed_calendar(tables.calendar),
        "neighbourhood_labels": ingest.flagged_labels(tables.labels, tables.listings),
        "neighbourhoods": ingest.neighbourhood_summary(tables.neighbourhoods),
        "listing_neighbourhood": neighbourhoods.assign_neighbourhood(current, tables.neighbourhoods),
        "alternatives": recommend.alternatives_for_all_listings(current),
    }
    # Independent of each other once current listings are written.
    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        written = dict(zip(plans, pool.map(lambda item: _staged(spark, item[1], f"{out}/{item[0]}"), plans.items())))
    staged = {"listings": current, **written}
    counts = [(name, df.count()) for name, df in staged.items()]
    return spark.createDataFrame(counts, "table string, rows bigint")


# Reference SQL (DuckDB): the row count of every typed table.
INGEST_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", (SELECT count(*) FROM ({sql})) AS rows"
    for name, sql in [
        ("listings", ingest.INGEST_LISTINGS_SQL),
        ("reviews", ingest.INGEST_REVIEWS_SQL),
        ("calendar", ingest.INGEST_CALENDAR_SQL),
        ("neighbourhood_labels", ingest.INGEST_LABELS_SQL),
        ("neighbourhoods", ingest.INGEST_NEIGHBOURHOODS_SQL),
        ("listing_neighbourhood", neighbourhoods.ASSIGN_NEIGHBOURHOOD_SQL),
        ("alternatives", recommend.ALTERNATIVES_FOR_ALL_LISTINGS_SQL),
    ]
)


def rental_reports_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The thirteen listing, host and guest reports, each written as one CSV file.

    The raw tables are read once; current listings and the distinct guest
    columns of the reviews are staged once and shared by every report.
    Returns (report, file, rows).
    """
    out = out or fresh_folder(spark, "rental-reports")
    return _rental_reports(spark, RentalTables.read(spark, folder), out)


def _rental_reports(spark: SparkSession, tables: RentalTables, out: str) -> DataFrame:
    """Write the thirteen reports. Raw listings are staged once, as two reports need them differently."""
    raw = _staged(spark, tables.listings, f"{out}/_stage/scrapes")
    current = _staged(spark, ingest.current_listings(raw), f"{out}/_stage/listings")
    reviews = _staged(spark, guests.guest_reviews(tables.reviews), f"{out}/_stage/reviews")
    profiled = ("column_distinct_counts", "2b.csv", profile.column_distinct_counts(raw), ["column"])
    return _write_reports(spark, [profiled, *_market_reports(current, reviews, tables.calendar)], out)


def export_reports_run(spark: SparkSession, files: dict[str, str], out: str | None = None) -> DataFrame:
    """Typed tables and all reports from the scraper's tab-separated exports.

    ``files`` names the export of each table: listings, reviews, calendar and
    neighbourhood_labels. Lines without the header's number of fields are kept whole in
    ``rejected``, with their file, and take no part in the rest. Writes the typed tables and
    ``reports`` too. Returns per table the lines found, accepted and rejected, and the typed rows.
    """
    out = out or fresh_folder(spark, "export-reports")
    raw, rejected, counts = {}, [], {}
    for name, path in files.items():
        lines = _staged(spark, export_lines(spark, path), f"{out}/_stage/lines/{name}")
        fields = fields_as_columns(lines.where("accepted"), read_header(spark, path))
        raw[name] = _staged(spark, typed_columns(fields, name), f"{out}/_stage/raw/{name}")
        rejected.append(lines.where("NOT accepted").select(F.lit(path).alias("file"), "line"))
        counts[name] = lines.agg(F.count(F.lit(1)), F.count_if("accepted")).first()
    reduce(DataFrame.unionByName, rejected).write.parquet(f"{out}/rejected")
    typed = {
        "listings": ingest.current_listings(raw["listings"]),
        "reviews": ingest.distinct_reviews(raw["reviews"]),
        "calendar": ingest.typed_calendar(raw["calendar"]),
        "neighbourhood_labels": ingest.flagged_labels(raw["neighbourhood_labels"], raw["listings"]),
    }
    rows = {name: _staged(spark, table, f"{out}/{name}").count() for name, table in typed.items()}
    _rental_reports(spark, RentalTables(raw["listings"], raw["reviews"], raw["calendar"]), f"{out}/reports")
    return spark.createDataFrame(
        [(name, lines, accepted, lines - accepted, rows[name]) for name, (lines, accepted) in counts.items()],
        "table string, lines bigint, accepted bigint, rejected bigint, typed_rows bigint")


def _market_reports(current: DataFrame, reviews: DataFrame, calendar: DataFrame) -> list[tuple]:
    """Every report that typed listings and distinct reviews can answer."""
    # Each report with the file name it is published under.
    return [
        ("city_count", "2c_p1.csv", market.city_count(current), None),
        ("city_names", "2c_p2.csv", market.city_names(current), ["city"]),
        ("avg_price_by_city", "3a.csv", market.avg_price_by_city(current), None),
        ("avg_price_by_city_room", "3b.csv", market.avg_price_by_city_room(current), ["city", "room_type"]),
        ("avg_reviews_by_city", "3c.csv", market.avg_reviews_by_city(current), ["city"]),
        ("nights_booked_by_city", "3d.csv", market.nights_booked_by_city(current), ["city"]),
        ("annual_spend_by_city", "3e.csv", market.annual_spend_by_city(current), ["city"]),
        ("listings_per_host", "4a.csv", market.listings_per_host(current), None),
        ("multi_listing_host_pct", "4b.csv", market.multi_listing_host_pct(current), None),
        ("top_hosts_by_income", "4c.csv", income.top_hosts_by_income(current, calendar), None),
        ("top_reviewers_by_city", "5a.csv", guests.top_reviewers_by_city(reviews, current, already_distinct=True),
         ["city"]),
        ("top_spending_guest", "5b.csv", guests.top_spending_guest(reviews, current, already_distinct=True), None),
    ]


def _write_reports(spark: SparkSession, reports: list[tuple], out: str) -> DataFrame:
    """Write (name, file, rows, order) reports below ``out`` and count what the files hold."""

    def write_one(report: tuple) -> tuple[str, str, int]:
        name, file_name, df, order = report
        path = f"{out}/{file_name}"
        write_report(df, path, order=order)
        return name, file_name, read_report(spark, path, df.schema).count()

    # The reports are small and independent: submitting them from several
    # threads lets the scheduler run their jobs side by side.
    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        written = list(pool.map(write_one, reports))
    return spark.createDataFrame(written, "report string, file string, rows bigint")


# Reference SQL (DuckDB): one row per report, with its file name and the row
# count of its query.
_REPORT_SQL = [
    ("column_distinct_counts", "2b.csv", profile.COLUMN_DISTINCT_COUNTS_SQL),
    ("city_count", "2c_p1.csv", market.CITY_COUNT_SQL),
    ("city_names", "2c_p2.csv", market.CITY_NAMES_SQL),
    ("avg_price_by_city", "3a.csv", market.AVG_PRICE_BY_CITY_SQL),
    ("avg_price_by_city_room", "3b.csv", market.AVG_PRICE_BY_CITY_ROOM_SQL),
    ("avg_reviews_by_city", "3c.csv", market.AVG_REVIEWS_BY_CITY_SQL),
    ("nights_booked_by_city", "3d.csv", market.NIGHTS_BOOKED_BY_CITY_SQL),
    ("annual_spend_by_city", "3e.csv", market.ANNUAL_SPEND_BY_CITY_SQL),
    ("listings_per_host", "4a.csv", market.LISTINGS_PER_HOST_SQL),
    ("multi_listing_host_pct", "4b.csv", market.MULTI_LISTING_HOST_PCT_SQL),
    ("top_hosts_by_income", "4c.csv", income.TOP_HOSTS_BY_INCOME_SQL),
    ("top_reviewers_by_city", "5a.csv", guests.TOP_REVIEWERS_BY_CITY_SQL),
    ("top_spending_guest", "5b.csv", guests.TOP_SPENDING_GUEST_SQL),
]
RENTAL_REPORTS_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, '{file_name}' AS file, (SELECT count(*) FROM ({sql})) AS rows"
    for name, file_name, sql in _REPORT_SQL
)


def market_refresh_run(spark: SparkSession, deliveries: Iterable[RentalTables], out: str | None = None) -> DataFrame:
    """Merge deliveries of raw rows into typed tables, then report from those alone.

    Version i of the tables is written to ``<out>/tables/v<i>`` and the market
    reports to ``<out>/reports``. Returns the market figures of every city.
    """
    out = out or fresh_folder(spark, "market-refresh")
    stored = None
    for step, delivery in enumerate(deliveries, start=1):
        stored = merge_delivery(spark, delivery, f"{out}/tables/v{step:05d}", stored)
    if stored is None:
        raise ValueError("no delivery was given")
    reports_from_typed(spark, stored, f"{out}/reports")
    return city_market(stored)


def refresh_run(spark: SparkSession, folder: str, out: str, earlier: str | None = None) -> DataFrame:
    """Merge the raw tables in ``folder`` into the typed tables of an ``earlier`` run, if any, and report from them.

    Writes the changed parts of the tables to ``<out>/tables`` and the market reports to
    ``<out>/reports``. Returns the market figures of every city.
    """
    stored = TypedTables.read_merged(spark, f"{earlier}/tables") if earlier else None
    merged = merge_delivery(spark, RentalTables.read(spark, folder), f"{out}/tables", stored)
    reports_from_typed(spark, merged, f"{out}/reports")
    return city_market(merged)


def reports_from_typed(spark: SparkSession, tables: TypedTables, out: str) -> DataFrame:
    """The listing, host and guest reports from stored typed tables.

    The column profile is left out: it describes raw rows. Returns (report, file, rows).
    """
    return _write_reports(spark, _market_reports(tables.listings, tables.reviews, tables.booked_calendar()), out)


def guests_also_stayed_run(spark: SparkSession, folder: str, out: str | None = None, n: int = 5,
                           min_shared: int = 2) -> DataFrame:
    """Write the table of listings that share guests, best first, and read it back."""
    out = out or fresh_folder(spark, "guests-also-stayed")
    tables = RentalTables.read(spark, folder)
    pairs = stays.listing_guests(tables.reviews, ingest.current_listings(tables.listings))
    guest_lists = _staged(spark, pairs, f"{out}/_stage/guests")
    return _staged(spark, stays.guests_also_stayed(guest_lists, n, min_shared), f"{out}/recommendations")


def _write_map(assignments: DataFrame, path: str) -> None:
    # One row per listing: written in parallel, not funnelled into one file.
    write_report(assignments.selectExpr("id AS listings_id", "neighbourhood"), path, single_file=False)


def neighbourhood_assignment_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Assign every placed current listing, save the map, score it against the labels."""
    out = out or fresh_folder(spark, "neighbourhood-assignment")
    tables = RentalTables.read(spark, folder)
    current = ingest.current_listings(tables.listings)
    assigned = _staged(spark, neighbourhoods.assign_neighbourhood(current, tables.neighbourhoods), f"{out}/assignments")
    _write_map(assigned, f"{out}/listing_neighbourhood.csv")
    comparison = neighbourhoods.label_assignment_comparison(tables.labels, current, assigned)
    return neighbourhoods.assignment_accuracy(comparison)


def amenities_by_neighbourhood_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the listing-to-neighbourhood map, read it back, list amenities per name."""
    out = out or fresh_folder(spark, "amenities-by-neighbourhood")
    tables = RentalTables.read(spark, folder)
    current = ingest.current_listings(tables.listings)
    path = f"{out}/listing_neighbourhood.csv"
    _write_map(neighbourhoods.assign_neighbourhood(current, tables.neighbourhoods), path)
    return amenities_from_saved_map(spark, folder, path)


def amenities_from_saved_map(spark: SparkSession, folder: str, map_path: str) -> DataFrame:
    """Amenities per name of an existing listing-to-neighbourhood file.

    The file has the columns listings_id and neighbourhood, as the jobs here write
    it. A listing recorded under several names counts for each of them.
    """
    saved = read_report(spark, map_path, MAP_SCHEMA).withColumnRenamed("listings_id", "id")
    current = ingest.current_listings(RentalTables.read(spark, folder).listings)
    return neighbourhoods.amenities_by_neighbourhood(saved.join(current.select("id", "amenities"), "id"))


def price_model_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """What the market says each priced listing should cost, beside its own price.

    Writes ``expected_prices`` and ``errors``: the model's mean error beside that of
    guessing the median price of the room type. Returns the expected prices.
    """
    out = out or fresh_folder(spark, "price-model")
    current = _staged(spark, ingest.current_listings(RentalTables.read(spark, folder).listings), f"{out}/_stage/listings")
    expected = pricing.expected_prices(current, pricing.learn_prices(current))
    expected = _staged(spark, expected, f"{out}/expected_prices")
    write_report(pricing.price_errors(expected), f"{out}/errors")
    return expected.drop("room_type")


def guest_trips_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Guests' stays joined into trips. Writes ``trips`` and ``city_moves``; returns the trips."""
    out = out or fresh_folder(spark, "guest-trips")
    tables = RentalTables.read(spark, folder)
    days = stays.guest_days(tables.reviews, ingest.current_listings(tables.listings))
    days = _staged(spark, days, f"{out}/_stage/days")
    write_report(stays.city_moves(days), f"{out}/city_moves", order=["origin", "destination"])
    return _staged(spark, stays.guest_trips(days), f"{out}/trips")


def listing_authority_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rank listings by how travelled guests lead to them. Writes ``scores`` and reads them back."""
    out = out or fresh_folder(spark, "listing-authority")
    tables = RentalTables.read(spark, folder)
    current = _staged(spark, ingest.current_listings(tables.listings).select("id"), f"{out}/_stage/listings")
    links = _staged(spark, authority.linking_stays(stays.listing_guests(tables.reviews, current)), f"{out}/_stage/links")
    return _staged(spark, authority.listing_authority(current, links), f"{out}/scores")


def duplicate_properties_run(spark: SparkSession, listings: DataFrame, out: str | None = None) -> DataFrame:
    """Find flats that are listed more than once among typed ``listings``, also under different hosts.

    Writes ``weights``, which tell how much each likeness counts, and ``properties``, which is returned.
    """
    out = out or fresh_folder(spark, "duplicate-properties")
    compared = _staged(spark, duplicates.profiles(listings), f"{out}/_stage/profiles")
    levels = _staged(spark, duplicates.likeness(duplicates.nearby_pairs(compared), compared), f"{out}/_stage/pairs")
    weights, start = duplicates.learn_weights(levels, compared)
    write_report(spark.createDataFrame(weights), f"{out}/weights", order=["likeness", "level"])
    return _staged(spark, duplicates.same_flats(levels, weights, start), f"{out}/properties")


def price_map_tiles_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Listings and prices per map tile. Writes ``tiles`` and a map extract ``zoom_<level>.tsv`` per zoom level."""
    out = out or fresh_folder(spark, "map-tiles")
    found = _staged(spark, tiles.price_map_tiles(ingest.current_listings(RentalTables.read(spark, folder).listings)), f"{out}/tiles")
    first, last = tiles.ZOOM_LEVELS

    def write(zoom: int) -> None:
        write_report(found.where(F.col("zoom") == zoom), f"{out}/zoom_{zoom}.tsv", sep="\t", single_file=False)

    with ThreadPoolExecutor(REPORT_WRITERS) as pool:
        list(pool.map(write, range(first, last + 1)))
    return found


def occupancy_forecast_run(spark: SparkSession, folder: str, out: str | None = None,
                           first_day: dt.date = dt.date(2017, 1, 1)) -> DataFrame:
    """The chance of each night from ``first_day`` on to be booked, learned from the nights before.

    Writes ``forecast`` and ``errors``: the mean error beside that of a plain guess, for the
    nights whose outcome is known. Returns the forecast.
    """
    out = out or fresh_folder(spark, "occupancy-forecast")
    nights = _staged(spark, ingest.typed_calendar(RentalTables.read(spark, folder).calendar), f"{out}/_stage/nights")
    chances = _staged(spark, forecast.occupancy_forecast(nights, first_day), f"{out}/forecast")
    write_report(forecast.forecast_errors(chances, nights, first_day), f"{out}/errors")
    return chances


@dataclass(frozen=True)
class AlternativesRequest:
    """The recommender's five command-line arguments, checked."""

    listing_id: int
    date: dt.date
    x_percent: float
    radius_km: float
    n: int

    @classmethod
    def parse(cls, args: Sequence[str]) -> "AlternativesRequest":
        if len(args) != 5:
            raise ValueError("expected: listing_id date(yyyy-mm-dd) x_percent y_km n")
        listing_id, date, x, y, n = args
        request = cls(int(listing_id), dt.date.fromisoformat(date), float(x), float(y), int(n))
        if request.x_percent < 0 or request.radius_km < 0 or request.n < 1:
            raise ValueError("x_percent and y_km must be non-negative and n at least 1")
        return request


def alternatives_run(spark: SparkSession, folder: str, args: Sequence[str] = ("100003", "2016-12-15", "10", "2", "20"),
                     out: str | None = None) -> DataFrame:
    """The command-line recommender: top-n alternatives free on the date.

    Writes every candidate, the candidates free on the date and the anchor's own
    row as tab-separated map extracts. An unknown listing id fails before anything is written.
    """
    request = AlternativesRequest.parse(args)
    tables = RentalTables.read(spark, folder)
    current = ingest.current_listings(tables.listings)
    recommend.find_anchor(current, request.listing_id)
    out = out or fresh_folder(spark, "alternatives")
    search = (current, request.listing_id, request.x_percent, request.radius_km)
    every = recommend.alternatives_map_extract(*search)
    free = recommend.alternatives_map_extract(*search, calendar=tables.calendar, date=request.date)
    write_report(every, f"{out}/{CANDIDATES_EXTRACT}", sep="\t", order=["id"])
    write_report(free, f"{out}/{FREE_EXTRACT}", sep="\t", order=["id"])
    write_report(recommend.anchor_map_extract(current, request.listing_id), f"{out}/{ANCHOR_EXTRACT}", sep="\t")
    return recommend.alternative_listings(
        current, request.listing_id, request.x_percent, request.radius_km, request.n,
        calendar=tables.calendar, date=request.date,
    )


def main(argv: Sequence[str]) -> int:
    from .session import build_session

    if len(argv) < 3:
        print(__doc__)
        return 2
    job, folder, out, *rest = argv
    runs = {
        "ingest": lambda s: ingest_run(s, folder, out),
        "reports": lambda s: rental_reports_run(s, folder, out),
        "exports": lambda s: export_reports_run(s, {name: f"{folder}/{name}.tsv" for name in EXPORTED}, out),
        "refresh": lambda s: refresh_run(s, folder, out, *rest),
        "neighbourhoods": lambda s: neighbourhood_assignment_run(s, folder, out),
        "amenities": lambda s: amenities_by_neighbourhood_run(s, folder, out),
        "saved-map": lambda s: amenities_from_saved_map(s, folder, out),
        "prices": lambda s: price_model_run(s, folder, out),
        "trips": lambda s: guest_trips_run(s, folder, out),
        "authority": lambda s: listing_authority_run(s, folder, out),
        "map-tiles": lambda s: price_map_tiles_run(s, folder, out),
        "duplicates": lambda s: duplicate_properties_run(s, ingest.current_listings(RentalTables.read(s, folder).listings), out),
        "forecast": lambda s: occupancy_forecast_run(s, folder, out, *map(dt.date.fromisoformat, rest)),
        "alternatives": lambda s: alternatives_run(s, folder, rest, out),
    }
    if job not in runs:
        print(__doc__)
        return 2
    spark = build_session(f"staylens-{job}")
    try:
        runs[job](spark).show(truncate=False)
    except (recommend.UnknownListingError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def cli() -> int:
    """Console entry point: ``staylens JOB TABLES OUT [ARGS...]``."""
    return main(sys.argv[1:])


if __name__ == "__main__":
    sys.exit(cli())
