"""Column functions against exact arithmetic and hand-computed cases."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F

from metagame.functions import (all_digits_to_int, half_up_rate, page_key, parse_start_time,
                                percent_label, round_half_even, set_code_of_url, winner)
from metagame.operators.decks import deck_signature


def test_half_up_rate_is_exact(spark):
    pairs = spark.range(1, 201).select(F.col("id").alias("n")).crossJoin(
        spark.range(0, 201).select(F.col("id").alias("w"))).where("w <= n")
    got = {(r.w, r.n): r.r for r in pairs.select("w", "n", half_up_rate("w", "n").alias("r")).collect()}
    for (w, n), r in got.items():
        exact = Fraction(w, n) * 100
        expected = int(exact) + (1 if exact - int(exact) >= Fraction(1, 2) else 0)
        assert round(r * 100) == expected, (w, n, r)
    assert spark.range(1).select(half_up_rate(F.lit(0), F.lit(0))).first()[0] is None


def test_round_half_even_and_label(spark):
    row = spark.range(1).select(
        round_half_even(F.lit(1 / 16), 3).alias("a"),        # 0.0625 -> 0.062
        round_half_even(F.lit(0.0635), 3).alias("b"),
        percent_label(F.lit(0.575)).alias("c"),
        percent_label(F.lit(1.0)).alias("d"),
        percent_label(F.lit(0.0)).alias("e")).first()
    assert row.a == 0.062
    assert row.c == "57.5%" and row.d == "100.0%" and row.e == "0.0%"


def test_start_time_and_counts(spark):
    df = spark.createDataFrame(
        [("2025-01-02T03:04:05.000Z", "12"), ("2025-01-02T03:04:05Z", "n/a"), ("", ""),
         (None, None), ("2025-02-30T00:00:00.000Z", "007")], "d string, n string")
    rows = df.select(parse_start_time("d").alias("t"), all_digits_to_int("n").alias("i")).collect()
    assert rows[0].t == dt.datetime(2025, 1, 2, 3, 4, 5) and rows[0].i == 12
    assert rows[1].t is None and rows[1].i is None
    assert rows[2].t is None and rows[2].i is None
    assert rows[3].t is None and rows[3].i is None
    assert rows[4].t is None and rows[4].i == 7


def test_winner_page_key_and_set_code(spark):
    row = spark.range(1).select(
        winner(F.lit("a"), F.lit(2), F.lit("b"), F.lit(1)).alias("w1"),
        winner(F.lit("a"), F.lit(1), F.lit("b"), F.lit(1)).alias("w2"),
        page_key(F.lit("https://play.example/tournament/x/player/ab_c1/decklist?x=1")).alias("k1"),
        page_key(F.lit("https://play.example/tournament/x/player/abc1/decklist")).alias("k2"),
        set_code_of_url(F.lit("https://cards.example/cards/A1a/12")).alias("s1"),
        set_code_of_url(F.lit("https://cards.example/other/12")).alias("s2")).first()
    assert row.w1 == "a" and row.w2 is None
    assert row.k1 == "https//playexample/tournament/x/player/abc1/decklistx1"
    assert row.k2 == "https//playexample/tournament/x/player/abc1/decklist"
    assert row.s1 == "A1a" and row.s2 is None


def test_deck_signature_orders_by_name_then_count(spark):
    lines = spark.createDataFrame(
        [("t", "p", "Ward Charm", 1), ("t", "p", "Ward", 2), ("t", "p", "Red Card", 1),
         ("t", "p", "Red", 2), ("t", "p", "Red", 1)],
        "tournament_id string, player_id string, card_name string, card_count int")
    row = deck_signature(lines, ["tournament_id", "player_id"]).first()
    assert row.deck == "Red x1, Red x2, Red Card x1, Ward x2, Ward Charm x1"
    assert row.n_cards == 7
