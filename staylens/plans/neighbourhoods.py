"""Neighbourhood assignment by polygon containment, its accuracy, and
neighbourhood-level summaries.

A listing belongs to the first feature in file order whose shape contains it,
by even-odd ray casting over every ring of every part, holes included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import usable_coordinates
from ..functions.geo import feature_edges
from ..functions.numeric import exact_decimal, floor_percent, round_ratio
from ..operators.nearest import nearest_edges
from ..operators.ranking import first_per_key, top_n_per_group
from ..operators.skew import spread_join
from ..operators.spatial import DEFAULT_CELL_DEG, points_in_polygons
from .ingest import distinct_reviews, neighbourhood_shapes
from .market import NIGHTS_PER_STAY, QUANTILE_ACCURACY, REVIEW_RATE, nights_numerator
from .sqltext import ASSIGNMENT_CTE, DISTINCT_REVIEWS_CTE, cents, half_up_hundredths


def placed_listings(listings: DataFrame) -> DataFrame:
    """Current listings whose coordinates parse (not NULL, not NaN)."""
    return listings.where(usable_coordinates(F.col("latitude"), F.col("longitude")))


def listing_polygon_hits(listings: DataFrame, neighbourhoods: DataFrame, cell_deg: float = DEFAULT_CELL_DEG,
                         carry: Sequence[str] = ()) -> DataFrame:
    """Every (listing, feature) pair where the feature contains the listing.

    ``carry`` names columns of ``listings`` to keep beside the pair.
    """
    points = placed_listings(listings).select("id", "longitude", "latitude", *carry)
    hits = points_in_polygons(points, neighbourhood_shapes(neighbourhoods), cell_deg=cell_deg)
    return hits.select("id", "feature_idx", "neighbourhood", "neighbourhood_group", *carry)


def assign_neighbourhood(listings: DataFrame, neighbourhoods: DataFrame, cell_deg: float = DEFAULT_CELL_DEG,
                         carry: Sequence[str] = ()) -> DataFrame:
    """Each contained listing with its first containing feature in file order.

    Reports per neighbourhood ``carry`` the listing columns they need, so the
    listings are read once.
    """
    hits = listing_polygon_hits(listings, neighbourhoods, cell_deg, carry)
    return first_per_key(hits, ["id"], [F.col("feature_idx").asc()])


def unassigned_listings(listings: DataFrame, neighbourhoods: DataFrame,
                        cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Listings with usable coordinates that no feature contains."""
    hits = listing_polygon_hits(listings, neighbourhoods, cell_deg).select("id")
    return placed_listings(listings).select("id", "latitude", "longitude").join(hits, "id", "left_anti")


def nearest_neighbourhood(listings: DataFrame, neighbourhoods: DataFrame,
                          cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Each listing that no feature contains, with the feature whose border is nearest.

    Equal distances go to the first feature in file order. Each edge is taken from its
    lower end, so neighbours that share a border lie at exactly equal distances.
    """
    edges = neighbourhood_shapes(neighbourhoods).select(
        "feature_idx", "neighbourhood", F.explode(feature_edges(F.col("parts"))).alias("edge"))
    ends = [F.struct(F.col(f"edge.lon{end}").alias("lon"), F.col(f"edge.lat{end}").alias("lat")) for end in (1, 2)]
    first, last = F.least(*ends), F.greatest(*ends)
    edges = edges.withColumn("edge", F.struct(
        first["lon"].alias("lon1"), first["lat"].alias("lat1"), last["lon"].alias("lon2"), last["lat"].alias("lat2")))
    nearest = nearest_edges(unassigned_listings(listings, neighbourhoods, cell_deg), edges, rank="feature_idx")
    return nearest.select("id", "feature_idx", "neighbourhood", "distance_km")


def label_assignment_comparison(labels: DataFrame, listings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each label row of a current listing beside the listing's assigned name.

    outcome is 'match', 'new' (assigned, label blank), 'mismatch' or 'unassigned'.
    """
    current_ids = listings.select("id")
    labelled = labels.join(current_ids, "id", "left_semi").select("id", F.col("neighbourhood").alias("label"))
    named = assignments.select("id", F.col("neighbourhood").alias("assigned"))
    joined = labelled.join(named, "id", "left")
    outcome = (
        F.when(F.col("assigned") == F.col("label"), "match")
        .when(F.col("assigned").isNotNull() & (F.col("label") == ""), "new")
        .when(F.col("assigned").isNotNull(), "mismatch")
        .otherwise("unassigned")
    )
    return joined.select("id", "label", "assigned", outcome.alias("outcome"))


def assignment_accuracy(comparison: DataFrame) -> DataFrame:
    """Totals, matches, truncated match percentage and newly labelled rows."""
    totals = comparison.agg(
        F.count(F.lit(1)).alias("total"),
        F.countDistinct(F.when(F.col("assigned").isNotNull(), F.col("id"))).alias("assigned"),
        F.count_if(F.col("assigned") == F.col("label")).alias("matched"),
        F.count_if(F.col("assigned").isNotNull() & (F.col("label") == "")).alias("newly_labelled"),
    )
    return totals.select(
        "total", "assigned", "matched",
        floor_percent(F.col("matched"), F.col("total")).alias("match_pct"),
        "newly_labelled",
    )


def amenities_by_neighbourhood(assigned: DataFrame) -> DataFrame:
    """Sorted distinct amenity tokens per neighbourhood name, from rows with both.

    Tokens are made distinct per name before they are gathered, so each
    group's list is bounded by the amenity vocabulary.
    """
    named = assigned.select("neighbourhood", F.explode("amenities").alias("amenity")).distinct()
    return named.groupBy("neighbourhood").agg(F.sort_array(F.collect_list("amenity")).alias("amenities"))


def avg_price_by_neighbourhood(assigned: DataFrame) -> DataFrame:
    """Priced listing count and mean price (2 dp) per feature, from assignments with ``price``."""
    grouped = assigned.where(F.col("price") > 0).groupBy("feature_idx", "neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("price").alias("_sum")
    )
    return grouped.select(
        "feature_idx", "neighbourhood", "listings", round_ratio(F.col("_sum"), F.col("listings")).alias("avg_price")
    )


def neighbourhood_price_quantiles(assigned: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Count and price quartiles of priced listings per feature, from assignments with ``price``.

    A mergeable sketch gives the quartiles; each is one of the prices, its rank
    within n / accuracy of the exact one.
    """
    grouped = assigned.where(F.col("price") > 0).groupBy("feature_idx", "neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"), F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return grouped.select(
        "feature_idx", "neighbourhood", "listings",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )


def neighbourhood_review_terms(reviews: DataFrame, assignments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words that set the reviews of each feature apart from all others.

    A word scores p x ln(p / q): p is the share of the feature's reviews that use
    it, q its share over all features. Only positive scores are kept.
    """
    features = assignments.select(F.col("id").alias("listing_id"), "feature_idx", "neighbourhood")
    words = F.array_distinct(F.regexp_extract_all(F.lower("comments"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    # A missing word beside the words of each review counts the reviews themselves.
    listed = F.explode(F.array_append(F.coalesce(words, F.array().cast("array<string>")), F.lit(None)))
    placed = spread_join(distinct_reviews(reviews, ["listing_id", "comments"]), features, "listing_id", spread_by="id")
    used = placed.select("feature_idx", "neighbourhood", listed.alias("word")).groupBy(
        "feature_idx", "neighbourhood", "word"
    ).agg(F.count(F.lit(1)).alias("reviews"))
    sizes = used.where(F.col("word").isNull()).select("feature_idx", F.col("reviews").alias("_size"))
    # One row per feature, so a single window over them stays small.
    sizes = sizes.withColumn("_all", F.sum("_size").over(Window.partitionBy(F.lit(0))))
    shares = used.where(F.col("word").isNotNull()).withColumn(
        "_everywhere", F.sum("reviews").over(Window.partitionBy("word"))
    ).join(sizes, "feature_idx")
    p, q = F.col("reviews") / F.col("_size"), F.col("_everywhere") / F.col("_all")
    scored = shares.withColumn("score", p * F.ln(p / q)).where("score > 0")
    return top_n_per_group(scored, ["feature_idx"], [F.col("score").desc(), F.col("word").asc()], n).select(
        "feature_idx", "neighbourhood", "word", F.col("rank").cast("int").alias("rank"), "reviews", "score"
    )


def neighbourhood_demand(assigned: DataFrame, review_rate: float = REVIEW_RATE,
                         nights_per_stay: float = NIGHTS_PER_STAY) -> DataFrame:
    """Estimated yearly nights and spend per feature, by the city formulas.

    ``assigned`` is assignments with ``price`` and ``reviews_per_month``.
    """
    grouped = assigned.groupBy("feature_idx").agg(
        F.sum("reviews_per_month").alias("_rates"),
        F.sum("price").alias("_price_sum"),
        F.count("price").alias("_priced"),
    )
    nights = nights_numerator(F.col("_rates"), nights_per_stay)
    return grouped.select(
        "feature_idx",
        round_ratio(nights, exact_decimal(review_rate)).alias("nights_per_year"),
        round_ratio(nights * F.col("_price_sum"), exact_decimal(review_rate) * F.col("_priced")).alias("spend_per_year"),
    )


# Reference SQL (DuckDB) stating each result over the raw tables, by brute
# force over every listing and every polygon edge.

ASSIGN_NEIGHBOURHOOD_SQL = f"WITH {ASSIGNMENT_CTE}\nSELECT * FROM assignments"

LISTING_POLYGON_HITS_SQL = f"WITH {ASSIGNMENT_CTE}\nSELECT id, feature_idx, neighbourhood FROM hits"

UNASSIGNED_LISTINGS_SQL = f"""WITH {ASSIGNMENT_CTE}
SELECT id, latitude, longitude FROM placed WHERE id NOT IN (SELECT id FROM hits)"""

COMPARISON_CTE = ASSIGNMENT_CTE + """,
comparison AS (
    SELECT l.id, l.neighbourhood AS label, a.neighbourhood AS assigned,
        CASE WHEN a.neighbourhood = l.neighbourhood THEN 'match'
             WHEN a.neighbourhood IS NOT NULL AND l.neighbourhood = '' THEN 'new'
             WHEN a.neighbourhood IS NOT NULL THEN 'mismatch'
             ELSE 'unassigned' END AS outcome
    FROM neighbourhood_labels l LEFT JOIN assignments a ON a.id = l.id
    WHERE l.id IN (SELECT id FROM current_listings)
)"""

LABEL_ASSIGNMENT_COMPARISON_SQL = f"WITH {COMPARISON_CTE}\nSELECT * FROM comparison"

ASSIGNMENT_ACCURACY_SQL = f"""WITH {COMPARISON_CTE}
SELECT count(*) AS total,
    count(DISTINCT CASE WHEN assigned IS NOT NULL THEN id END) AS assigned,
    count(CASE WHEN assigned = label THEN 1 END) AS matched,
    CAST(100 * count(CASE WHEN assigned = label THEN 1 END) // NULLIF(count(*), 0) AS INT) AS match_pct,
    count(CASE WHEN assigned IS NOT NULL AND label = '' THEN 1 END) AS newly_labelled
FROM comparison"""

AMENITIES_BY_NEIGHBOURHOOD_SQL = f"""WITH {ASSIGNMENT_CTE},
tokens AS (
    SELECT a.neighbourhood, unnest(l.amenities) AS amenity
    FROM assignments a JOIN current_listings l USING (id)
)
SELECT neighbourhood, list_sort(list(DISTINCT amenity)) AS amenities FROM tokens GROUP BY neighbourhood"""

AVG_PRICE_BY_NEIGHBOURHOOD_SQL = f"""WITH {ASSIGNMENT_CTE}
SELECT a.feature_idx, any_value(a.neighbourhood) AS neighbourhood, count(*) AS listings,
    {half_up_hundredths(cents('sum(l.price)'), 'count(*)')} AS avg_price
FROM assignments a JOIN current_listings l USING (id) WHERE l.price > 0 GROUP BY a.feature_idx"""

NEIGHBOURHOOD_DEMAND_SQL = f"""WITH {ASSIGNMENT_CTE}
SELECT a.feature_idx,
    {half_up_hundredths(cents('sum(l.reviews_per_month)') + ' * 360', '7')} AS nights_per_year,
    {half_up_hundredths(cents('sum(l.reviews_per_month)') + ' * ' + cents('sum(l.price)') + ' * 18', '35 * count(l.price)')} AS spend_per_year
FROM assignments a JOIN current_listings l USING (id) GROUP BY a.feature_idx"""

NEIGHBOURHOOD_REVIEW_TERMS_SQL = f"""WITH {ASSIGNMENT_CTE},
{DISTINCT_REVIEWS_CTE},
placed_reviews AS (
    SELECT r.id, a.feature_idx, a.neighbourhood,
        list_distinct(regexp_extract_all(lower(coalesce(r.comments, '')), '[\\p{{L}}\\p{{M}}]+')) AS words
    FROM distinct_reviews r JOIN assignments a ON a.id = r.listing_id
),
sizes AS (SELECT feature_idx, count(*) AS n FROM placed_reviews GROUP BY feature_idx),
used AS (SELECT feature_idx, neighbourhood, unnest(words) AS word FROM placed_reviews),
everywhere AS (SELECT word, count(*) AS n FROM used GROUP BY word),
counts AS (SELECT feature_idx, neighbourhood, word, count(*) AS reviews FROM used GROUP BY ALL),
scored AS (
    SELECT c.*, (c.reviews / s.n) * ln((c.reviews / s.n) / (e.n / (SELECT count(*) FROM placed_reviews))) AS score
    FROM counts c JOIN sizes s USING (feature_idx) JOIN everywhere e USING (word)
)
SELECT feature_idx, neighbourhood, word,
    CAST(row_number() OVER (PARTITION BY feature_idx ORDER BY score DESC, word) AS INT) AS rank, reviews, score
FROM scored WHERE score > 0 QUALIFY rank <= 10"""

# Every unassigned listing against every edge, on the plane around the listing.
NEAREST_NEIGHBOURHOOD_SQL = f"""WITH {ASSIGNMENT_CTE},
flat AS (
    SELECT p.id, e.feature_idx, e.neighbourhood, radians(6371.0) AS k,
        (e.lon1 - p.longitude) * cos(radians(p.latitude)) * k AS x1, (e.lat1 - p.latitude) * k AS y1,
        (e.lon2 - p.longitude) * cos(radians(p.latitude)) * k AS x2, (e.lat2 - p.latitude) * k AS y2
    FROM placed p, edges e WHERE p.id NOT IN (SELECT id FROM assignments)
),
shares AS (
    SELECT *, coalesce(least(greatest(-(x1 * (x2 - x1) + y1 * (y2 - y1))
        / nullif(pow(x2 - x1, 2) + pow(y2 - y1, 2), 0), 0), 1), 0) AS share
    FROM flat
),
distances AS (
    SELECT id, feature_idx, any_value(neighbourhood) AS neighbourhood,
        min(sqrt(pow(x1 + share * (x2 - x1), 2) + pow(y1 + share * (y2 - y1), 2))) AS distance_km
    FROM shares GROUP BY id, feature_idx
)
SELECT id, feature_idx, neighbourhood, distance_km FROM distances
QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(distance_km, 9), feature_idx) = 1"""
