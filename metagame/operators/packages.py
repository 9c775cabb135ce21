"""Card packages: the groups of three and more cards that a season's decks are built around."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metagame.operators.insights import deck_outcomes


def frequent_sets(decks: DataFrame, n_decks: int, min_decks: int) -> DataFrame:
    """``cards`` (sorted) and ``n_decks`` of every set of cards that at least ``min_decks`` of the decks contain.

    ``decks`` has distinct ``names`` and the number ``k`` of decks with exactly these.
    """
    baskets = decks.select("names", F.explode(F.sequence(F.lit(1), F.col("k").cast("int")))).select("names")
    # The share lies half a deck below the limit, so that no rounding decides.
    found = FPGrowth(itemsCol="names", minSupport=(min_decks - 0.5) / n_decks).fit(baskets).freqItemsets
    return found.select(F.array_sort("items").alias("cards"), F.col("freq").alias("n_decks"))


def closed_sets(sets: DataFrame) -> DataFrame:
    """The sets of three and more cards that no further card accompanies in all of their decks.

    If one does, the set with it is as frequent, so it's enough to take every single card out of each larger set.
    """
    parts = F.transform(F.sequence(F.lit(0), F.size("cards") - 1), lambda i: F.filter("cards", lambda _, j: j != i))
    covered = sets.where(F.size("cards") > 3).select("season", F.explode(parts).alias("cards"), "n_decks")
    return sets.where(F.size("cards") >= 3).join(covered, ["season", "cards", "n_decks"], "left_anti")


def card_packages(decks: DataFrame, records: DataFrame, seasons: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per season, every package in at least ``min_share`` of its decks, with the record of the decks that contain it.

    A deck has at most twenty cards, so the number of frequent sets is bounded by ``min_share`` and not by the number
    of decks. Each season is mined by itself, as its limit is its own. To sum their records, packages meet only the
    decks that hold the package's rarest card.
    """
    labels = seasons.where("season is not null").select("tournament_id", "season")
    per_deck = (deck_outcomes(decks, records).join(labels, "tournament_id").groupBy("season", "names")
                .agg(F.count(F.lit(1)).alias("k"), F.sum("n_matches").alias("m"), F.sum("n_wins").alias("w")).checkpoint())
    totals = per_deck.groupBy("season").agg(F.sum("k").alias("total"))
    empty = per_deck.sparkSession.createDataFrame([], "cards array<string>, n_decks long, season string")
    mined = [frequent_sets(per_deck.where(F.col("season") == r["season"]), r["total"], max(1, ceil(Fraction(str(min_share)) * r["total"])))
             .withColumn("season", F.lit(r["season"])) for r in totals.collect()]  # one row a season
    sets = reduce(DataFrame.unionByName, mined, empty).checkpoint()
    single = sets.where(F.size("cards") == 1).select("season", F.col("cards")[0].alias("card"), F.col("n_decks").alias("card_decks"))
    packages = (closed_sets(sets).withColumn("card", F.explode("cards")).join(single, ["season", "card"])
                .groupBy("season", "cards", "n_decks").agg(F.min_by("card", F.struct("card_decks", "card")).alias("card")))
    holders = per_deck.select("season", F.explode("names").alias("card"), "names", "m", "w")
    records = (packages.join(holders, ["season", "card"]).where(F.size(F.array_except("cards", "names")) == 0)
               .groupBy("season", "cards", "n_decks").agg(F.sum("m").alias("n_matches"), F.sum("w").alias("n_wins")))
    return (records.join(totals, "season")
            .select("season", F.array_join("cards", ", ").alias("cards"), F.size("cards").alias("n_cards"), "n_decks",
                    (F.col("n_decks") / F.col("total")).alias("share"), "n_matches", "n_wins",
                    F.when(F.col("n_matches") > 0, F.col("n_wins") / F.col("n_matches")).alias("win_rate")))
