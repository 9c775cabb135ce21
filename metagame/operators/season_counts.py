"""Headline counts for any choice of seasons, from one small summary per season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 14
"""Size of the HyperLogLog sketches: 2^14 registers, for a standard error below 1 %."""
COUNTED = ("players", "decks", "cards")


def season_summaries(decks: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per season its number of tournaments, and sketches of its players, exact decks and card names.

    ``decks`` has each player's deck with its card ``names``. Sketches take hashes, as they would pass over empty strings.
    """
    labelled = seasons.where("season is not null")
    item = lambda kind, value: F.when(value.isNotNull(), F.struct(F.lit(kind).alias("kind"), F.xxhash64(value).alias("hash")))
    items = F.concat(F.array(item("players", F.col("player_id")), item("decks", F.col("deck"))), F.transform("names", lambda n: item("cards", n)))
    sketches = (decks.join(labelled, "tournament_id").select("season", F.explode(items).alias("i")).groupBy("season")
                .agg(*[F.hll_sketch_agg(F.when(F.col("i.kind") == kind, F.col("i.hash")), SKETCH_BITS).alias(kind) for kind in COUNTED]))
    tournaments = labelled.groupBy("season", "season_rank").agg(F.count("tournament_id").alias("n_tournaments"))
    return tournaments.join(sketches, "season").select("season", "season_rank", "n_tournaments", *COUNTED)


def season_choice_counts(summaries: DataFrame) -> DataFrame:
    """One row per non-empty choice of seasons; what several chosen seasons share counts once.

    A tournament has one season, so tournaments add up; the other counts come from united sketches. Choices are the
    numbers whose bits name the seasons, and are spread over the tasks.
    """
    spark = summaries.sparkSession
    ranks = [r["season_rank"] for r in summaries.select("season_rank").orderBy("season_rank").collect()]  # one row a season
    place = F.array_position(F.array(*[F.lit(r) for r in ranks]).cast("array<int>"), F.col("season_rank").cast("int")).cast("int") - 1
    numbered = summaries.withColumn("place", place)
    chosen = spark.range(1, 2 ** len(ranks)).join(F.broadcast(numbered), F.expr("getbit(id, place) = 1"))
    names = F.transform(F.array_sort(F.collect_list(F.struct("season_rank", "season"))), lambda s: s["season"])
    return (chosen.groupBy("id")
            .agg(F.array_join(names, ", ").alias("seasons"), F.sum("n_tournaments").alias("n_tournaments"),
                 *[F.hll_sketch_estimate(F.hll_union_agg(kind)).alias(f"n_{kind}") for kind in COUNTED]).drop("id"))
