"""staylens: Spark-native analytics for short-term rental listings.

From scraped listings, guest reviews, a booking calendar, neighbourhood
polygons and a hand-labelled neighbourhood set, staylens builds the typed
tables, city price and demand reports, host and guest leaderboards, a
distributed point-in-polygon neighbourhood assignment with its accuracy score,
amenity summaries and a nearby-alternatives recommender.

Every analysis is a function from DataFrames to a DataFrame written with
Spark's built-in expressions, so Catalyst plans, prunes and pushes down the
whole job. `staylens.queries` wraps each analysis as ``(spark, folder)`` for
tables stored as Parquet in one folder.
"""

__version__ = "0.1.0"
