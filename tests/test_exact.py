"""Exact half-away-from-zero rounding against Python fractions, negatives included."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pipewright.functions import exact


def reference(p: int, q: int, places: int) -> Decimal:
    value = Fraction(p, q)
    scaled = abs(value) * 10**places
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    signed = -whole if value < 0 else whole
    return Decimal(signed).scaleb(-places)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6).filter(lambda q: q != 0)),
                min_size=1, max_size=40),
       st.sampled_from([0, 1, 2, 6]))
def test_ratio_matches_fractions(spark, pairs, places):
    df = spark.createDataFrame(pairs, "p long, q long")
    got = [r.r for r in df.select(exact.ratio(F.col("p"), F.col("q"), places, 30).alias("r")).collect()]
    assert got == [reference(p, q, places) for p, q in pairs]


def test_halves_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 2), (-1, 2), (3, 2), (-3, 2), (23, 80), (1, 0)], "p long, q long")
    got = [r.r for r in df.select(exact.ratio(F.col("p"), F.col("q"), 0).alias("r")).collect()]
    assert got == [Decimal(1), Decimal(-1), Decimal(2), Decimal(-2), Decimal(0), None]
    pct = df.select(exact.percent(F.col("p"), F.col("q")).alias("r")).collect()
    assert pct[4].r == Decimal("28.8")  # 100 * 23/80 = 28.75, not the double-rounded 28.7


def test_mean_of_decimals(spark):
    df = spark.createDataFrame([(Decimal("0.4999997"),)], "x decimal(20,7)")
    got = df.agg(exact.mean(F.sum("x"), F.count("x"), 7, 0).alias("m")).collect()[0].m
    assert got == Decimal(0)
    assert Decimal("0.4999997").quantize(Decimal(1), ROUND_HALF_UP) == got
