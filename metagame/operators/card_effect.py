"""What each card itself adds to a deck's chance of winning, apart from the cards that it is usually played with."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRECISION = 0.0005
"""Relative error that a weight may have."""


def deck_meetings(matches: DataFrame, decks: DataFrame, seasons: DataFrame) -> DataFrame:
    """Matches in which both players have a deck, summed per season and pair of decks by their distinct card names.

    The smaller list of names comes first, so exchanging a match's players changes nothing. ``score`` is what the first
    deck scored in the ``n`` matches, with a draw as half.
    """
    side = lambda seat: decks.select("tournament_id", F.col("player_id").alias(f"player{seat}"), F.col("names").alias(f"names{seat}"))
    labels = seasons.where("season is not null").select("tournament_id", "season")
    score = F.when(F.col("winner").isNull(), 0.5).when(F.col("winner") == F.col("player1"), 1.0).otherwise(0.0)
    met = (matches.withColumn("score", score).join(side(1), ["tournament_id", "player1"]).join(side(2), ["tournament_id", "player2"])
           .join(labels, "tournament_id"))
    return (met.select("season", F.least("names1", "names2").alias("first"), F.greatest("names1", "names2").alias("second"),
                       F.when(F.col("names2") < F.col("names1"), 1 - F.col("score")).otherwise(F.col("score")).alias("score"))
            .groupBy("season", "first", "second").agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("n")))


def fitted_effects(meetings: DataFrame, seasons: list[slice]) -> np.ndarray:
    """Logarithms of the card weights that explain the meetings best, less half of their squares.

    A meeting has its number ``n``, the first deck's ``score``, and ``cards``: the number of each card that one deck alone
    has, with side 1 for the first deck and -1 for the second. ``seasons`` are the ranges of each season's cards. A step
    divides the slope by the greatest curvature that any weights can have, n / 4 a meeting, so every step improves all
    seasons, and the matrix of card pairs is summed only once. The penalty makes the slope's length a bound of the error.
    """
    weight = lambda a, b: F.sum(F.col("n") * F.col(f"{a}.side") * F.col(f"{b}.side"))
    pairs = (meetings.select("n", "cards", F.explode("cards").alias("a")).select("n", "a", F.explode("cards").alias("b"))
             .groupBy(F.col("a.id").alias("i"), F.col("b.id").alias("j")).agg(weight("a", "b").alias("w")).toPandas())
    inverses = []
    for cards in seasons:
        own = pairs[(pairs["i"] >= cards.start) & (pairs["i"] < cards.stop)]
        curvature = np.eye(cards.stop - cards.start)
        curvature[own["i"] - cards.start, own["j"] - cards.start] += own["w"] / 4
        inverses.append(np.linalg.inv(curvature))
    effects = np.zeros(seasons[-1].stop if seasons else 0)
    sides = meetings.select("n", "score", F.col("cards.id").alias("ids"), F.col("cards.side").alias("sides"))

    def missed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What the scores of a part of the meetings miss, per card."""
        total = np.zeros(len(effects))
        for rows in batches:
            ids, side = np.concatenate(rows["ids"].to_numpy()), np.concatenate(rows["sides"].to_numpy())
            meeting = np.repeat(np.arange(len(rows)), rows["ids"].map(len))
            margin = np.bincount(meeting, side * effects[ids], len(rows))
            missing = rows["score"].to_numpy() - rows["n"].to_numpy() / (1 + np.exp(-margin))
            total += np.bincount(ids, side * missing[meeting], len(effects))
        yield pd.DataFrame({"id": np.arange(len(effects)), "missing": total})

    while True:
        missing = sides.mapInPandas(missed, "id int, missing double").groupBy("id").agg(F.sum("missing").alias("missing")).toPandas()
        slope = -effects
        slope[missing["id"]] += missing["missing"]
        if all(np.linalg.norm(slope[cards]) <= PRECISION for cards in seasons):
            return effects
        for cards, inverse in zip(seasons, inverses):
            effects[cards] += inverse @ slope[cards]


def card_win_effect(matches: DataFrame, decks: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per season and card: the factor by which the card multiplies its deck's strength, and the matches that tell.

    A deck's strength is the product of its cards' weights, and strength a is expected to score a / (a + b) against b.
    Half the squares of the weights' logarithms are held against them, so cards that are always played together share
    their effect, and exactly one solution exists. ``n_matches`` counts the matches in which one deck alone has the card.
    The driver holds one row for each card of a season and each pair of cards that met, however many matches there are.
    """
    met = deck_meetings(matches, decks, seasons).withColumn("meeting", F.monotonically_increasing_id()).checkpoint()
    spark = met.sparkSession
    sided = lambda cards, side: F.transform(cards, lambda c: F.struct(c.alias("card_name"), F.lit(side).alias("side")))
    parts = F.concat(sided(F.array_except("first", "second"), 1), sided(F.array_except("second", "first"), -1), sided(F.array_intersect("first", "second"), 0))
    cards = met.select("meeting", "season", "n", "score", F.explode(parts).alias("c")).select("meeting", "season", "n", "score", "c.*")
    listed = (cards.groupBy("season", "card_name").agg(F.sum(F.abs("side") * F.col("n")).alias("n_matches"))
              .orderBy("season", "card_name").collect())
    starts = [i for i, r in enumerate(listed) if i == 0 or r["season"] != listed[i - 1]["season"]]
    numbers = spark.createDataFrame([(r["season"], r["card_name"], i) for i, r in enumerate(listed)], "season string, card_name string, id int")
    meetings = (cards.where("side != 0").join(numbers, ["season", "card_name"]).groupBy("meeting", "n", "score")
                .agg(F.collect_list(F.struct("id", "side")).alias("cards")).checkpoint())
    effects = fitted_effects(meetings, [slice(*ends) for ends in zip(starts, [*starts[1:], len(listed)])])
    return spark.createDataFrame([(*r, float(np.exp(effect))) for r, effect in zip(listed, effects)],
                                 "season string, card_name string, n_matches long, weight double")
