"""Replies, headcounts and templates at the edges of their rules; all replies are made up for the test."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pipewright.functions.text import fill_template, headcount

REPLIES = [
    ('{"icp_score": 74.99999999999}', Decimal("74.9999999999"), None),
    ('{"icp_score": 10000000000}', None, "score_out_of_range"),
    ('{"icp_score": 100.00000000001}', None, "score_out_of_range"),
    ('{"icp_score": 100.0}', Decimal(100), None),
    ('{"icp_score": -0.5}', None, "score_out_of_range"),
    ('{"icp_score": "８７"}', None, "bad_score"),
    ('{"icp_score": "1e2"}', None, "bad_score"),
    ('{"icp_score": "87\\n"}', None, "bad_score"),
    ('{"icp_score": "74.996"}', Decimal("74.996"), None),
    ("{'icp_score': 5}", None, "bad_json"),
]


@pytest.mark.parametrize("text, count", [("240\n", None), ("240", 240), ("100-500", 100), ("２４", None), (None, 50), ("", 50)])
def test_headcount_takes_ascii_digits_only(spark, text, count):
    assert spark.createDataFrame([(text,)], "t string").select(headcount(F.col("t"), 50)).first()[0] == count


def test_inserted_values_are_not_filled_again(spark):
    row = spark.createDataFrame([("{company} in {industry}, {other}{industry}", "Acme {industry}", None)], "t string, c string, i string")
    got = row.select(fill_template(F.col("t"), {"company": F.col("c"), "industry": F.col("i")})).first()[0]
    assert got == "Acme {industry} in , {other}"
