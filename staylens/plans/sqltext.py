"""Shared fragments of the DuckDB reference SQL that states what each query returns.

The reference SQL reads the raw tables as views named ``listings``,
``reviews``, ``calendar``, ``neighbourhood_labels`` and ``neighbourhoods``,
and computes each result independently of the Spark plans, so tests can
compare the two. Rounded metrics use exact integer arithmetic on cents.
"""

from __future__ import annotations


def half_up_hundredths(num: str, den: str) -> str:
    """SQL for round(num / den / 100, 2) half away from zero, num and den
    non-negative integers (so num / den is a value in hundredths)."""
    return f"CAST((2 * ({num}) + ({den})) // NULLIF(2 * ({den}), 0) AS DOUBLE) / 100"


def cents(decimal_sum: str) -> str:
    """SQL turning an exact 2-decimal value into integer hundredths."""
    return f"CAST(({decimal_sum}) * 100 AS HUGEINT)"


PRICE_SQL = "TRY_CAST(regexp_replace({col}, '[$,]', '', 'g') AS DECIMAL(12,2))"
DOUBLE_SQL = "CASE WHEN NOT isnan(TRY_CAST({col} AS DOUBLE)) THEN TRY_CAST({col} AS DOUBLE) END"
TOKENS_SQL = (
    "list_sort(list_distinct(list_filter(list_transform(string_split(lower({col}), ','), "
    "lambda t: trim(regexp_replace(t, '[[:punct:]]', '', 'g'))), lambda t: t <> '')))"
)

LATEST_CTE = """latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings
    ) WHERE rn = 1
)"""

CURRENT_CTE = LATEST_CTE + f""",
current_listings AS (
    SELECT id, name, host_id, host_name,
        {DOUBLE_SQL.format(col='host_listings_count')} AS host_listings_count,
        coalesce(trim(city), '') AS city,
        room_type,
        {PRICE_SQL.format(col='price')} AS price,
        TRY_CAST(reviews_per_month AS DECIMAL(12,2)) AS reviews_per_month,
        {DOUBLE_SQL.format(col='latitude')} AS latitude,
        {DOUBLE_SQL.format(col='longitude')} AS longitude,
        {TOKENS_SQL.format(col='amenities')} AS amenities,
        beds, square_feet, last_scraped
    FROM latest
)"""

DISTINCT_REVIEWS_CTE = """distinct_reviews AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM reviews
    ) WHERE rn = 1
)"""

SHAPES_CTE = """shapes AS (
    SELECT feature_idx, neighbourhood, neighbourhood_group,
        json_extract_string(geometry, '$.type') AS geometry_type,
        CASE json_extract_string(geometry, '$.type')
            WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
        END AS parts
    FROM neighbourhoods
)"""

RINGS_CTE = SHAPES_CTE + """,
part_rows AS (
    SELECT feature_idx, neighbourhood, neighbourhood_group, p - 1 AS part, parts[p] AS rings
    FROM shapes, LATERAL (SELECT unnest(generate_series(1, len(parts))) AS p)
),
ring_rows AS (
    SELECT feature_idx, neighbourhood, neighbourhood_group, part, r - 1 AS ring, rings[r] AS positions
    FROM part_rows, LATERAL (SELECT unnest(generate_series(1, len(rings))) AS r)
)"""

# Brute force containment: every placed current listing against every edge.
ASSIGNMENT_CTE = CURRENT_CTE + ",\n" + RINGS_CTE + """,
edges AS (
    SELECT feature_idx, neighbourhood, neighbourhood_group,
        positions[i][1] AS lon1, positions[i][2] AS lat1,
        positions[i % len(positions) + 1][1] AS lon2, positions[i % len(positions) + 1][2] AS lat2
    FROM ring_rows, LATERAL (SELECT unnest(generate_series(1, len(positions))) AS i)
),
placed AS (
    SELECT id, latitude, longitude FROM current_listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
crossings AS (
    SELECT p.id, e.feature_idx, e.neighbourhood, e.neighbourhood_group
    FROM placed p JOIN edges e ON (e.lon1 > p.longitude) <> (e.lon2 > p.longitude)
    WHERE p.latitude < (e.lat2 - e.lat1) * (p.longitude - e.lon1) / (e.lon2 - e.lon1) + e.lat1
),
hits AS (
    SELECT id, feature_idx, any_value(neighbourhood) AS neighbourhood,
        any_value(neighbourhood_group) AS neighbourhood_group
    FROM crossings GROUP BY id, feature_idx HAVING count(*) % 2 = 1
),
assignments AS (
    SELECT id, min(feature_idx) AS feature_idx,
        arg_min(neighbourhood, feature_idx) AS neighbourhood,
        arg_min(neighbourhood_group, feature_idx) AS neighbourhood_group
    FROM hits GROUP BY id
)"""

HAVERSINE_SQL = (
    "2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) "
    "+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"
)
