"""Edges of text parsing; all texts are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.functions import  text


def test_words_are_split_before_lower_case(spark):
    row = spark.range(1).select(text.word_match(F.lit("\u0130eric"), "Eric"), text.word_match(F.lit("ERIC!"), "eric")).first()
    assert tuple(row) == (False, True)
