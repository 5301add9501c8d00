"""Read a GeoJSON FeatureCollection of neighbourhoods into the polygon table.

The collection is one JSON document, so one task parses it; the resulting
table is small and fixed in size. Features keep their file order in
``feature_idx``, and each geometry stays GeoJSON text for the parsers in
``functions.geo``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLLECTION_SCHEMA = (
    "type string, features array<struct<type: string, "
    "properties: struct<neighbourhood: string, neighbourhood_group: string>, "
    "geometry: struct<type: string, coordinates: string>>>"
)


def read_geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature: feature_idx, neighbourhood, neighbourhood_group, geometry text."""
    collection = spark.read.schema(COLLECTION_SCHEMA).option("multiLine", True).json(path)
    features = collection.select(F.posexplode("features").alias("feature_idx", "feature"))
    geometry = F.concat(
        F.lit('{"type":"'), F.col("feature.geometry.type"), F.lit('","coordinates":'),
        F.col("feature.geometry.coordinates"), F.lit("}"),
    )
    return features.select(
        F.col("feature_idx").cast("int").alias("feature_idx"),
        F.col("feature.properties.neighbourhood").alias("neighbourhood"),
        F.col("feature.properties.neighbourhood_group").alias("neighbourhood_group"),
        geometry.alias("geometry"),
    )
