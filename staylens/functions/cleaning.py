"""Typing and cleaning of the scraper's text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(12,2)"
RATE_TYPE = "decimal(12,2)"

# Characters removed from a price before it is read as a number.
PRICE_SYMBOLS = "[$,]"

# ASCII punctuation, the same set as Python's string.punctuation:
# ! " # $ % & ' ( ) * + , - . / : ; < = > ? @ [ \ ] ^ _ ` { | } ~
ASCII_PUNCTUATION = r"\p{Punct}"
# The same set without the comma, which separates amenities.
PUNCTUATION_BUT_COMMA = f"[{ASCII_PUNCTUATION}&&[^,]]"
# A comma with the spaces around it.
TOKEN_SEPARATOR = " *, *"


def trimmed_city(city: Column) -> Column:
    """City without surrounding spaces; NULL becomes the blank city ''."""
    return F.coalesce(F.trim(city), F.lit(""))


def stripped_price(price: Column) -> Column:
    """Price text with every '$' and ',' removed, not yet cast."""
    return F.regexp_replace(price, PRICE_SYMBOLS, "")


def parse_decimal(text: Column, decimal_type: str = PRICE_TYPE) -> Column:
    """Text read as a decimal; NULL when it is NULL, blank or not a number."""
    return text.try_cast(decimal_type)


def parse_price(price: Column) -> Column:
    """Money text like '$1,250.00' as decimal(12,2), NULL when it does not parse."""
    return parse_decimal(stripped_price(price), PRICE_TYPE)


def parse_double(text: Column) -> Column:
    """Text read as a double; NULL for NULL, '', 'NaN' and anything unparsable."""
    value = text.try_cast("double")
    return F.when(~F.isnan(value), value)


def amenity_tokens(amenities: Column) -> Column:
    """The sorted distinct amenity tokens of a '{a,"b c",...}' list.

    Lower-cases (Unicode aware), splits on commas, deletes ASCII punctuation
    (braces and quotes included), trims and drops empty tokens. '' and '{}'
    give an empty array, NULL stays NULL.

    Punctuation other than the comma is deleted before splitting, and the
    split consumes the spaces around each comma, which gives the same tokens
    as splitting first and cleaning each piece, without per-element lambdas.
    """
    text = F.trim(F.regexp_replace(F.lower(amenities), PUNCTUATION_BUT_COMMA, ""))
    tokens = F.split(text, TOKEN_SEPARATOR)
    return F.sort_array(F.array_distinct(F.array_remove(tokens, "")))


def usable_coordinates(latitude: Column, longitude: Column) -> Column:
    """True when both parsed coordinates are present (not NULL, not NaN)."""
    return latitude.isNotNull() & longitude.isNotNull()
