"""Every analysis as a ``(spark, folder) -> DataFrame`` entry point.

``folder`` holds the five raw tables as ``<name>.parquet``. Each entry reads
them with declared schemas, derives the current listings where needed, and
returns the lazy result; nothing runs until the caller acts on it (the
recommender's anchor lookup excepted, which must fail fast on an unknown id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import jobs
from .plans import (
    borders, comparables, ingest, market, neighbourhoods, portfolio, pricing,
    recommend, sites,
)
from .sources.tables import RentalTables, read_table

# Parameters of the recommender's default search.
DEFAULT_ANCHOR = 100003
DEFAULT_DATE = "2016-12-15"


def _tables(spark: SparkSession, folder: str) -> RentalTables:
    return RentalTables.read(spark, folder)


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.current_listings(_tables(spark, folder).listings)


def _assignments(spark: SparkSession, folder: str, *carry: str) -> DataFrame:
    t = _tables(spark, folder)
    return neighbourhoods.assign_neighbourhood(ingest.current_listings(t.listings), t.neighbourhoods, carry=carry)


# Typed tables

def ingest_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings: the newest scrape of every id, typed and cleaned."""
    return _current(spark, folder)


def ingest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """One row per review id, all columns unchanged."""
    return ingest.distinct_reviews(_tables(spark, folder).reviews)


def ingest_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listing and night: booked flag and largest parsable price."""
    return ingest.typed_calendar(_tables(spark, folder).calendar)


def ingest_neighbourhood_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every label row, flagged when blank and when its listing exists."""
    t = _tables(spark, folder)
    return ingest.flagged_labels(t.labels, t.listings)


def ingest_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Per polygon feature: geometry type, part, ring and position counts, bounding box."""
    return ingest.neighbourhood_summary(_tables(spark, folder).neighbourhoods)


def neighbourhood_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Per ring: part and ring position, hole flag, positions, area and direction."""
    return ingest.neighbourhood_rings(_tables(spark, folder).neighbourhoods)


# City and host reports

def city_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct non-blank cities among current listings."""
    return market.city_count(_current(spark, folder))


def city_names(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct non-blank cities of current listings."""
    return market.city_names(_current(spark, folder))


def city_names_including_blank(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct cities of current listings, the blank city included."""
    return market.city_names(_current(spark, folder), drop_blank=False)


def avg_price_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price of priced listings per city (2 dp), highest first."""
    return market.avg_price_by_city(_current(spark, folder))


def avg_price_by_city_including_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per city (2 dp) with zero prices included."""
    return market.avg_price_by_city(_current(spark, folder), positive_only=False)


def avg_price_by_city_room(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded mean price of priced listings per city and room type."""
    return market.avg_price_by_city_room(_current(spark, folder))


def price_quantiles_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Price quartiles and median of priced listings per city and room type (sketched)."""
    return market.price_quantiles_by_city(_current(spark, folder))


def avg_reviews_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Mean reviews per month per city (2 dp), listings without a rate skipped."""
    return market.avg_reviews_by_city(_current(spark, folder))


def nights_booked_by_city(spark: SparkSession, folder: str, review_rate: float = market.REVIEW_RATE,
                          nights_per_stay: float = market.NIGHTS_PER_STAY) -> DataFrame:
    """Estimated yearly booked nights per city from review rates (2 dp)."""
    return market.nights_booked_by_city(_current(spark, folder), review_rate, nights_per_stay)


def annual_spend_by_city(spark: SparkSession, folder: str, review_rate: float = market.REVIEW_RATE,
                         nights_per_stay: float = market.NIGHTS_PER_STAY) -> DataFrame:
    """Estimated yearly accommodation spend per city (2 dp)."""
    return market.annual_spend_by_city(_current(spark, folder), review_rate, nights_per_stay)


def listings_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings per distinct host (2 dp)."""
    return market.listings_per_host(_current(spark, folder))


def multi_listing_host_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of hosts declaring more than one listing (2 dp)."""
    return market.multi_listing_host_pct(_current(spark, folder))


def multi_listing_host_pct_by_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of hosts holding two or more current listings (2 dp)."""
    return market.multi_listing_host_pct_by_rows(_current(spark, folder))


def multi_listing_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts declaring more than one listing, with the largest declared count."""
    return market.multi_listing_hosts(_current(spark, folder))


def host_listing_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts whose declared listing count is missing or differs from their listings."""
    return market.host_listing_count_mismatch(_current(spark, folder))


def host_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Per host: listings, cities, room-type mix and mean price."""
    return portfolio.host_portfolio(_current(spark, folder))


def price_changes_by_rescrape(spark: SparkSession, folder: str) -> DataFrame:
    """Listings scraped more than once: first and newest price and the change."""
    return portfolio.price_changes_by_rescrape(_tables(spark, folder).listings)


# Profiling and sampling


# Data quality


# Bookings and income


# Guests


# Neighbourhoods

def assign_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Each contained current listing with its first containing feature in file order."""
    return _assignments(spark, folder)


def listing_polygon_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every (listing, feature) pair where the feature contains the listing."""
    t = _tables(spark, folder)
    hits = neighbourhoods.listing_polygon_hits(ingest.current_listings(t.listings), t.neighbourhoods)
    return hits.select("id", "feature_idx", "neighbourhood")


def unassigned_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings with usable coordinates that no feature contains."""
    t = _tables(spark, folder)
    return neighbourhoods.unassigned_listings(ingest.current_listings(t.listings), t.neighbourhoods)


def label_assignment_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each label of a current listing beside its assignment and the outcome."""
    t = _tables(spark, folder)
    current = ingest.current_listings(t.listings)
    assigned = neighbourhoods.assign_neighbourhood(current, t.neighbourhoods)
    return neighbourhoods.label_assignment_comparison(t.labels, current, assigned)


def assignment_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, matches, match percentage and newly labelled listings of the assignment."""
    return neighbourhoods.assignment_accuracy(label_assignment_comparison(spark, folder))


def amenities_by_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct amenity tokens per assigned neighbourhood name."""
    return neighbourhoods.amenities_by_neighbourhood(_assignments(spark, folder, "amenities"))


def avg_price_by_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Priced listings and their mean price per assigned feature."""
    return neighbourhoods.avg_price_by_neighbourhood(_assignments(spark, folder, "price"))


def neighbourhood_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Price quartiles of priced listings per assigned feature, from a quantile sketch."""
    return neighbourhoods.neighbourhood_price_quantiles(_assignments(spark, folder, "price"))


def neighbourhood_review_terms(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The words that set each neighbourhood's reviews apart from all others."""
    return neighbourhoods.neighbourhood_review_terms(_tables(spark, folder).reviews, _assignments(spark, folder), n)


def neighbourhood_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated yearly nights and spend per assigned feature."""
    return neighbourhoods.neighbourhood_demand(_assignments(spark, folder, "price", "reviews_per_month"))


# Amenities


# Recommender

def alternative_listings(spark: SparkSession, folder: str, anchor_id: int = DEFAULT_ANCHOR, x_percent: float = 10,
                         radius_km: float = 2, n: int = 20) -> DataFrame:
    """Top n (20) alternatives to a listing (100003) within radius_km (2) and x_percent (10%) dearer."""
    return recommend.alternative_listings(_current(spark, folder), anchor_id, x_percent, radius_km, n)


def alternative_listings_including_anchor(spark: SparkSession, folder: str, anchor_id: int = DEFAULT_ANCHOR,
                                          x_percent: float = 10, radius_km: float = 2, n: int = 20) -> DataFrame:
    """The same search with the listing itself allowed as a candidate."""
    return recommend.alternative_listings(_current(spark, folder), anchor_id, x_percent, radius_km, n, exclude_self=False)


def alternative_listings_available_on_date(spark: SparkSession, folder: str, anchor_id: int = DEFAULT_ANCHOR,
                                           x_percent: float = 10, radius_km: float = 2, n: int = 20,
                                           date: str = DEFAULT_DATE) -> DataFrame:
    """The same search without listings booked on the date (2016-12-15)."""
    t = _tables(spark, folder)
    return recommend.alternative_listings(
        ingest.current_listings(t.listings), anchor_id, x_percent, radius_km, n, calendar=t.calendar, date=date
    )


def alternatives_map_extract(spark: SparkSession, folder: str, anchor_id: int = DEFAULT_ANCHOR,
                             x_percent: float = 10, radius_km: float = 2) -> DataFrame:
    """Every candidate of the search in the map extract's columns."""
    return recommend.alternatives_map_extract(_current(spark, folder), anchor_id, x_percent, radius_km)


def anchor_map_extract(spark: SparkSession, folder: str, anchor_id: int = DEFAULT_ANCHOR) -> DataFrame:
    """The listing (100003) in the map extract's columns."""
    return recommend.anchor_map_extract(_current(spark, folder), anchor_id)


def listing_distances_from_anchor(spark: SparkSession, folder: str, anchor_id: int = DEFAULT_ANCHOR) -> DataFrame:
    """Distance from the listing (100003) to every listing with usable coordinates."""
    return recommend.listing_distances_from_anchor(_current(spark, folder), anchor_id)


def alternatives_for_all_listings(spark: SparkSession, folder: str, x_percent: float = 10, radius_km: float = 1,
                                  n: int = 5) -> DataFrame:
    """Top n (5) alternatives within radius_km (1) and x_percent (10%) dearer for every listing."""
    return recommend.alternatives_for_all_listings(_current(spark, folder), x_percent, radius_km, n)


# End-to-end jobs (outputs go to a fresh folder under spark.checkpoint.dir)

def ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every typed table once; returns their row counts."""
    return jobs.ingest_run(spark, folder)


def rental_reports_run(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the thirteen reports as CSV files; returns their row counts."""
    return jobs.rental_reports_run(spark, folder)


def neighbourhood_assignment_run(spark: SparkSession, folder: str) -> DataFrame:
    """Assigns listings, writes the map, returns the accuracy row."""
    return jobs.neighbourhood_assignment_run(spark, folder)


def amenities_by_neighbourhood_run(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the map file, reads it back, returns amenities per neighbourhood."""
    return jobs.amenities_by_neighbourhood_run(spark, folder)


def alternatives_run(spark: SparkSession, folder: str) -> DataFrame:
    """The command-line recommender with its default arguments."""
    return jobs.alternatives_run(spark, folder, (str(DEFAULT_ANCHOR), DEFAULT_DATE, "10", "2", "20"))


# Prices in their market

def comparable_prices(spark: SparkSession, folder: str, radius_km: float = 1.0) -> DataFrame:
    """Each listing's price beside the median of similar listings within radius_km (1)."""
    return comparables.comparable_prices(_current(spark, folder), radius_km)


def price_model_run(spark: SparkSession, folder: str) -> DataFrame:
    """The price that the market lets expect for each listing, beside its own."""
    return jobs.price_model_run(spark, folder)


def price_at_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Each stay with the price that its listing asked at the time."""
    t = _tables(spark, folder)
    return pricing.price_at_stay(t.reviews, read_table(spark, folder, "price_history"), t.listings)


def market_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Listings, hosts, prices and demand by city, room type and host size, with all subtotals."""
    return market.market_cube(_current(spark, folder))


# Stays and sites


def guest_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each guest's stays joined into trips, with the cities seen and the moves between them."""
    return jobs.guest_trips_run(spark, folder)


def nearest_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbourhood of each listing that lies in none, and its distance."""
    return neighbourhoods.nearest_neighbourhood(_current(spark, folder), _tables(spark, folder).neighbourhoods)


def neighbourhood_borders(spark: SparkSession, folder: str, reach_km: float = 0.2) -> DataFrame:
    """Neighbourhoods that lie side by side, with the length of their common border."""
    return borders.neighbourhood_borders(_tables(spark, folder).neighbourhoods, reach_km)


def listing_authority(spark: SparkSession, folder: str) -> DataFrame:
    """How well travelled guests lead to each listing; written as a table."""
    return jobs.listing_authority_run(spark, folder)


def price_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and prices per map tile and zoom level; written as map extracts."""
    return jobs.price_map_tiles_run(spark, folder)


def occupancy_forecast_run(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of each coming night to be booked; written with its error."""
    return jobs.occupancy_forecast_run(spark, folder)


def guests_also_stayed(spark: SparkSession, folder: str, n: int = 5, min_shared: int = 2) -> DataFrame:
    """For each listing, the listings that its guests also stayed at; written as a table."""
    return jobs.guests_also_stayed_run(spark, folder, n=n, min_shared=min_shared)


def host_sites(spark: SparkSession, folder: str, link_km: float = 0.2) -> DataFrame:
    """Listings that one host runs side by side, with their site."""
    return sites.host_sites(_current(spark, folder), link_km)


# Reference SQL (DuckDB over the raw tables as views) for every query whose
# result SQL can state; the approximate queries have none.
REFERENCE_SQL = {
    "city_count": market.CITY_COUNT_SQL,
    "city_names": market.CITY_NAMES_SQL,
    "city_names_including_blank": market.CITY_NAMES_INCLUDING_BLANK_SQL,
    "avg_price_by_city": market.AVG_PRICE_BY_CITY_SQL,
    "avg_price_by_city_including_zero": market.AVG_PRICE_BY_CITY_INCLUDING_ZERO_SQL,
    "avg_price_by_city_room": market.AVG_PRICE_BY_CITY_ROOM_SQL,
    "avg_reviews_by_city": market.AVG_REVIEWS_BY_CITY_SQL,
    "nights_booked_by_city": market.NIGHTS_BOOKED_BY_CITY_SQL,
    "annual_spend_by_city": market.ANNUAL_SPEND_BY_CITY_SQL,
    "listings_per_host": market.LISTINGS_PER_HOST_SQL,
    "multi_listing_host_pct": market.MULTI_LISTING_HOST_PCT_SQL,
    "multi_listing_host_pct_by_rows": market.MULTI_LISTING_HOST_PCT_BY_ROWS_SQL,
    "multi_listing_hosts": market.MULTI_LISTING_HOSTS_SQL,
    "host_listing_count_mismatch": market.HOST_LISTING_COUNT_MISMATCH_SQL,
    "ingest_listings": ingest.INGEST_LISTINGS_SQL,
    "ingest_reviews": ingest.INGEST_REVIEWS_SQL,
    "ingest_calendar": ingest.INGEST_CALENDAR_SQL,
    "ingest_neighbourhood_labels": ingest.INGEST_LABELS_SQL,
    "ingest_neighbourhoods": ingest.INGEST_NEIGHBOURHOODS_SQL,
    "neighbourhood_rings": ingest.NEIGHBOURHOOD_RINGS_SQL,
    "host_portfolio": portfolio.HOST_PORTFOLIO_SQL,
    "price_changes_by_rescrape": portfolio.PRICE_CHANGES_BY_RESCRAPE_SQL,
    "assign_neighbourhood": neighbourhoods.ASSIGN_NEIGHBOURHOOD_SQL,
    "listing_polygon_hits": neighbourhoods.LISTING_POLYGON_HITS_SQL,
    "unassigned_listings": neighbourhoods.UNASSIGNED_LISTINGS_SQL,
    "label_assignment_comparison": neighbourhoods.LABEL_ASSIGNMENT_COMPARISON_SQL,
    "assignment_accuracy": neighbourhoods.ASSIGNMENT_ACCURACY_SQL,
    "amenities_by_neighbourhood": neighbourhoods.AMENITIES_BY_NEIGHBOURHOOD_SQL,
    "avg_price_by_neighbourhood": neighbourhoods.AVG_PRICE_BY_NEIGHBOURHOOD_SQL,
    "neighbourhood_demand": neighbourhoods.NEIGHBOURHOOD_DEMAND_SQL,
    "alternative_listings": recommend.ALTERNATIVE_LISTINGS_SQL,
    "alternative_listings_including_anchor": recommend.ALTERNATIVE_LISTINGS_INCLUDING_ANCHOR_SQL,
    "alternative_listings_available_on_date": recommend.ALTERNATIVE_LISTINGS_AVAILABLE_ON_DATE_SQL,
    "alternatives_map_extract": recommend.ALTERNATIVES_MAP_EXTRACT_SQL,
    "anchor_map_extract": recommend.ANCHOR_MAP_EXTRACT_SQL,
    "listing_distances_from_anchor": recommend.LISTING_DISTANCES_FROM_ANCHOR_SQL,
    "alternatives_for_all_listings": recommend.ALTERNATIVES_FOR_ALL_LISTINGS_SQL,
    "comparable_prices": comparables.COMPARABLE_PRICES_SQL,
    "price_at_stay": pricing.PRICE_AT_STAY_SQL,
    "market_cube": market.MARKET_CUBE_SQL,
    "nearest_neighbourhood": neighbourhoods.NEAREST_NEIGHBOURHOOD_SQL,
    "host_sites": sites.HOST_SITES_SQL,
    "neighbourhood_review_terms": neighbourhoods.NEIGHBOURHOOD_REVIEW_TERMS_SQL,
    "ingest_run": jobs.INGEST_RUN_SQL,
    "rental_reports_run": jobs.RENTAL_REPORTS_RUN_SQL,
    "neighbourhood_assignment_run": neighbourhoods.ASSIGNMENT_ACCURACY_SQL,
    "amenities_by_neighbourhood_run": neighbourhoods.AMENITIES_BY_NEIGHBOURHOOD_SQL,
    "alternatives_run": recommend.ALTERNATIVE_LISTINGS_AVAILABLE_ON_DATE_SQL,
}
