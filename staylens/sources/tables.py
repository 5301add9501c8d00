"""Read the rental tables from Parquet with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema; no inference, full pushdown."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def typed_columns(text: DataFrame, name: str) -> DataFrame:
    """All-text columns in the declared schema of table ``name``; what doesn't parse or is missing is NULL."""
    return text.select([
        (F.col(field.name).try_cast(field.dataType) if field.name in text.columns else F.lit(None).cast(field.dataType)).alias(field.name)
        for field in TABLE_SCHEMAS[name].fields])


class RentalTables:
    """The five raw inputs, each a lazy DataFrame.

    Built from DataFrames, or by ``read`` from a folder, in which case each
    table is opened (and its files listed) only when first used.
    """

    _NAMES = {
        "listings": "listings",
        "reviews": "reviews",
        "calendar": "calendar",
        "labels": "neighbourhood_labels",
        "neighbourhoods": "neighbourhoods",
    }

    def __init__(self, listings: DataFrame | None = None, reviews: DataFrame | None = None,
                 calendar: DataFrame | None = None, labels: DataFrame | None = None,
                 neighbourhoods: DataFrame | None = None,
                 loader: Callable[[str], DataFrame] | None = None) -> None:
        self._frames = {
            "listings": listings, "reviews": reviews, "calendar": calendar,
            "labels": labels, "neighbourhoods": neighbourhoods,
        }
        self._loader = loader

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RentalTables":
        return cls(loader=lambda name: read_table(spark, folder, name))

    def _table(self, key: str) -> DataFrame:
        if self._frames[key] is None:
            if self._loader is None:
                raise ValueError(f"no {key} table was given")
            self._frames[key] = self._loader(self._NAMES[key])
        return self._frames[key]

    @property
    def listings(self) -> DataFrame:
        return self._table("listings")

    @property
    def reviews(self) -> DataFrame:
        return self._table("reviews")

    @property
    def calendar(self) -> DataFrame:
        return self._table("calendar")

    @property
    def labels(self) -> DataFrame:
        return self._table("labels")

    @property
    def neighbourhoods(self) -> DataFrame:
        return self._table("neighbourhoods")

    @classmethod
    def from_exports(cls, spark: SparkSession, listings: str, reviews: str, calendar: str, labels: str,
                     neighbourhoods_geojson: str, sep: str = "\t") -> "RentalTables":
        """The tables from the scraper's delimited exports and a GeoJSON file.

        Each export is read with every column as text (see
        ``read_delimited_text``) and cast to the declared schema; unparsable
        keys, dates and timestamps become NULL and columns an export lacks
        are NULL.
        """
        from .delimited import read_delimited_text
        from .geojson import read_geojson_features

        def typed(path: str, name: str) -> DataFrame:
            return typed_columns(read_delimited_text(spark, path, sep=sep), name)

        return cls(
            listings=typed(listings, "listings"),
            reviews=typed(reviews, "reviews"),
            calendar=typed(calendar, "calendar"),
            labels=typed(labels, "neighbourhood_labels"),
            neighbourhoods=read_geojson_features(spark, neighbourhoods_geojson),
        )

    def sampled(self, fraction: float, seed: int = 7) -> "RentalTables":
        """A repeatable sample of whole listings across all tables.

        Every table is filtered on its listing key with the same seeded key
        hash, so a sampled listing keeps all its scrapes, reviews, nights and
        labels and the joins between tables stay complete. Polygons are kept.
        """
        from ..functions.hashing import in_sample

        def keep(df: DataFrame, key: str) -> DataFrame:
            return df.where(in_sample(F.col(key), fraction, seed))

        return RentalTables(
            listings=keep(self.listings, "id"),
            reviews=keep(self.reviews, "listing_id"),
            calendar=keep(self.calendar, "listing_id"),
            labels=keep(self.labels, "id"),
            neighbourhoods=self.neighbourhoods,
        )

    def register_views(self, typed: bool = True) -> None:
        """Name the raw tables as temporary views for ad-hoc SQL, plus
        ``current_listings`` (the typed newest scrapes) when ``typed``."""
        self.listings.createOrReplaceTempView("listings")
        self.reviews.createOrReplaceTempView("reviews")
        self.calendar.createOrReplaceTempView("calendar")
        self.labels.createOrReplaceTempView("neighbourhood_labels")
        self.neighbourhoods.createOrReplaceTempView("neighbourhoods")
        if typed:
            from ..plans.ingest import current_listings

            current_listings(self.listings).createOrReplaceTempView("current_listings")
