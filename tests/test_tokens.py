"""Amenity tokens equal a plain-Python tokenizer on arbitrary text."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.functions.cleaning import amenity_tokens

PIECES = st.sampled_from(list('{}",. ()/-!ab') + ["TV", "Cat(s)", "Wi-Fi", "Café", "ÉLAN", "  ", "\t", "24-Hour"])


def python_tokens(text):
    if text is None:
        return None
    table = str.maketrans("", "", string.punctuation)
    cleaned = [piece.translate(table).strip(" ") for piece in text.lower().split(",")]
    return sorted({t for t in cleaned if t})


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(PIECES, max_size=12).map("".join)), min_size=1, max_size=25))
def test_tokens_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "amenities string")
    got = [r.tokens for r in df.select(amenity_tokens(F.col("amenities")).alias("tokens")).collect()]
    expected = [python_tokens(t) for t in texts]
    assert [None if g is None else sorted(g, key=lambda s: s.encode("utf-8")) for g in got] == [
        None if e is None else sorted(e, key=lambda s: s.encode("utf-8")) for e in expected
    ]
    assert all(g is None or g == sorted(g, key=lambda s: s.encode("utf-8")) for g in got)
