"""Dashboard answers over the deck results mart, the deck cards and the catalog.

Filters are arguments: ``seasons`` (a list of set codes, ``None`` for all) and ``min_matches``.
Global totals are one-row aggregates joined back (a broadcast of one row), never an unpartitioned
window over the data; per-set and per-deck windows are partitioned by their key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metagame.functions import percent_label, round_half_even, volume_weight
from metagame.operators.joins import broadcast_checked


def complete_results(results: DataFrame) -> DataFrame:
    """Mart rows whose win rate, season and deck are all known."""
    return results.where(F.col("win_rate").isNotNull() & F.col("season").isNotNull()
                         & F.col("deck").isNotNull())


def _in_seasons(results: DataFrame, seasons: Sequence[str] | None) -> DataFrame:
    if seasons is None:
        return results
    return results.where(F.col("season").isin(list(seasons)))


def filtered_deck_results(results: DataFrame, seasons: Sequence[str] | None = None,
                          min_matches: int = 10) -> DataFrame:
    """Complete mart rows in the chosen seasons with at least ``min_matches`` matches."""
    if not 1 <= min_matches <= 50:
        raise ValueError("min_matches must lie between 1 and 50")
    return _in_seasons(complete_results(results), seasons).where(F.col("n_matches") >= min_matches)


def _mean_rate(rate: str = "win_rate") -> F.Column:
    # Rates carry 2 decimals: averaging integer hundredths keeps the mean independent of row order.
    hundredths = F.sum(F.round(F.col(rate) * 100).cast("long"))
    return hundredths / (F.count(F.lit(1)) * F.lit(100.0))


def deck_season_stats(filtered: DataFrame) -> DataFrame:
    """Per deck and season: unweighted mean of tournament win rates, match total, row count."""
    return (filtered.groupBy("deck", "season")
            .agg(_mean_rate().alias("avg_win_rate"),
                 F.sum("n_matches").cast("long").alias("total_matches"),
                 F.count(F.lit(1)).alias("n_tournaments")))


def deck_season_points(stats: DataFrame) -> DataFrame:
    """Chart points: deck-season means with their volume weight."""
    return stats.select("deck", "season", "avg_win_rate", "total_matches",
                        volume_weight("total_matches").alias("weight"))


def popular_decks(results: DataFrame, seasons: Sequence[str] | None = None,
                  share: float = 0.001) -> DataFrame:
    """Deck-seasons whose matches exceed ``share`` of all matches of the complete chosen rows.

    The minimum-match filter does not apply here.
    """
    rows = _in_seasons(complete_results(results), seasons)
    per = (rows.groupBy("deck", "season")
           .agg(_mean_rate().alias("avg_win_rate"),
                F.sum("n_matches").cast("long").alias("total_matches")))
    # With the count, the total needs the same columns as the decks do, so both read one shuffle of the results.
    total = per.agg(F.sum("total_matches").alias("_total"), F.count("avg_win_rate").alias("_decks"))
    return (per.crossJoin(F.broadcast(total))
            .where((F.col("total_matches") > F.lit(share) * F.col("_total")) & (F.col("_decks") >= 0))
            .drop("_total", "_decks"))


def top_decks(popular: DataFrame, n: int = 10) -> DataFrame:
    """The leaderboard: the ``n`` best popular deck-seasons by mean win rate, numbered from 1."""
    order = [F.col("avg_win_rate").desc(), F.col("deck").asc(), F.col("season").asc()]
    best = popular.orderBy(*order).limit(n)
    # The window runs over at most n rows, after the top-n cut.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("position"),
                       "deck", "season", "avg_win_rate", "total_matches",
                       percent_label("avg_win_rate").alias("win_rate_label"))


def deck_trend(stats: DataFrame) -> DataFrame:
    """Win-rate series of decks seen in at least two seasons, seasons in alphabetical order."""
    by_deck = Window.partitionBy("deck")
    return (stats.withColumn("_n", F.count(F.lit(1)).over(by_deck))
            .where(F.col("_n") >= 2)
            .select("deck", "season",
                    F.row_number().over(by_deck.orderBy("season")).alias("season_index"),
                    "avg_win_rate", "total_matches"))


def season_options(results: DataFrame) -> DataFrame:
    """Distinct known seasons in alphabetical (code-point) order, numbered from 1."""
    seasons = results.select("season").where(F.col("season").isNotNull()).distinct()
    # The distinct seasons are a handful of set codes; ordering them needs one small partition.
    return seasons.select(F.row_number().over(Window.orderBy("season")).alias("position"), "season")


def kpis(results: DataFrame, catalog: DataFrame, deck_cards: DataFrame) -> DataFrame:
    """Headline counts, unfiltered: distinct decks, catalog card names and carded tournaments."""
    decks = results.agg(F.countDistinct("deck").alias("n_decks"))
    cards = catalog.agg(F.countDistinct("name").alias("n_cards"))
    tours = deck_cards.agg(F.countDistinct("tournament_id").alias("n_tournaments"))
    return decks.crossJoin(cards).crossJoin(tours)


def approx_kpis(results: DataFrame, catalog: DataFrame, deck_cards: DataFrame,
                rsd: float = 0.01) -> DataFrame:
    """The headline counts estimated with HyperLogLog++ sketches (relative error about ``rsd``)."""
    decks = results.agg(F.approx_count_distinct("deck", rsd).cast("long").alias("n_decks"))
    cards = catalog.agg(F.approx_count_distinct("name", rsd).cast("long").alias("n_cards"))
    tours = deck_cards.agg(
        F.approx_count_distinct("tournament_id", rsd).cast("long").alias("n_tournaments"))
    return decks.crossJoin(cards).crossJoin(tours)


def cards_in_scope(deck_cards: DataFrame, catalog: DataFrame, filtered: DataFrame,
                   small_catalog: bool | None = None) -> DataFrame:
    """Deck lines with their catalog name and set, for sets that are seasons of ``filtered``.

    A line is kept when its card's own set is a surviving season, whatever its tournament's season.
    """
    scope = filtered.select(F.col("season").alias("set_code")).distinct()
    lines = deck_cards.select("tournament_id", "player_id", "card_url", "card_count").join(
        broadcast_checked(catalog.select("card_url", "name", "set_code"), small_catalog), "card_url")
    return (lines.join(scope, "set_code", "left_semi")
            .select("tournament_id", "player_id", "card_url", "card_count", "name", "set_code"))


def card_copies(in_scope: DataFrame) -> DataFrame:
    """Copies played per set and catalog name; prints sharing a name in one set merge."""
    return (in_scope.where(F.col("name").isNotNull() & F.col("set_code").isNotNull())
            .groupBy("set_code", "name").agg(F.sum("card_count").cast("long").alias("copies")))


def card_usage_share(copies: DataFrame) -> DataFrame:
    """Each card's share of its set's copies, rounded half-to-even to 3 decimals."""
    set_total = F.sum("copies").over(Window.partitionBy("set_code"))
    return copies.select("set_code", "name", "copies",
                         round_half_even(F.col("copies") / set_total, 3).alias("share"))


def top_cards_per_set(shares: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` cards of each set with the highest rounded share (ties by name), ranked."""
    if not 1 <= n <= 20:
        raise ValueError("n must lie between 1 and 20")
    w = Window.partitionBy("set_code").orderBy(F.col("share").desc(), F.col("name").asc())
    return (shares.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("set_code", "rank", "name", "copies", "share"))


def attendance_series(tournaments: DataFrame) -> DataFrame:
    """Start time and entrant count of every staged tournament."""
    return tournaments.select("tournament_id", "started_at", "n_players")
