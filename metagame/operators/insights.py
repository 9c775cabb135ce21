"""Metagame insights: cards and decks per season, matchups, players and the feed's geography.

Cards are identified by ``card_name`` (Trainers included) and seasons come from
``tournament_seasons``. Top-n cuts use ``row_number() <= n`` per group, which Spark plans as a
window group limit that keeps only the top rows of each group before the shuffle, so a huge group
never reaches one task whole. Winners per group without a bounded candidate set are found with
two hash aggregations instead of a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metagame.operators.decks import by_tournament, deck_key, keyed_decks


def _labelled(df: DataFrame, seasons: DataFrame) -> DataFrame:
    """Rows of ``df`` with their tournament's non-null season and rank."""
    return (df.join(seasons.where(F.col("season").isNotNull()), "tournament_id"))


def _top_n(df: DataFrame, group: str, order: list, n: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def _ratio(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def deck_name_sets(decks: DataFrame) -> DataFrame:
    """Per distinct deck string: its distinct card names, sorted (``decks`` has them by player)."""
    # Equal rows first: that way no task sorts the decks of all players.
    return decks.select("deck", "names").distinct().groupBy("deck").agg(F.first("names").alias("names"))


def deck_outcomes(decks: DataFrame, records: DataFrame) -> DataFrame:
    """Player decks with the player's matches and wins; a player without a record has 0."""
    return (by_tournament(decks)
            .join(by_tournament(records.select("tournament_id", "player_id", "n_matches", "n_wins")),
                  ["tournament_id", "player_id"], "left")
            .select(*decks.columns,
                    F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
                    F.coalesce("n_wins", F.lit(0)).cast("long").alias("n_wins")))


def country_participation(current: DataFrame) -> DataFrame:
    """Entries, distinct handles and tournaments per country over the current documents."""
    players = current.select("id", F.explode("players").alias("p"))
    return (players.groupBy(F.col("p.country").alias("country"))
            .agg(F.count(F.lit(1)).alias("n_entries"),
                 F.countDistinct("p.id").alias("n_players"),
                 F.countDistinct("id").alias("n_tournaments")))


def format_breakdown(tournaments: DataFrame) -> DataFrame:
    """Tournaments, their share and entrants per game format (NULL is a format of its own)."""
    per = (tournaments.groupBy("format")
           .agg(F.count(F.lit(1)).alias("n_tournaments"),
                F.sum("n_players").cast("long").alias("n_entrants")))
    total = tournaments.agg(F.count(F.lit(1)).alias("_total"))
    return (per.crossJoin(F.broadcast(total))
            .select("format", "n_tournaments", (F.col("n_tournaments") / F.col("_total")).alias("share"),
                    "n_entrants"))


def organizer_summary(tournaments: DataFrame) -> DataFrame:
    """Tournaments, entrants and first and last start per organizer (exact text)."""
    return (tournaments.groupBy("organizer")
            .agg(F.count(F.lit(1)).alias("n_tournaments"),
                 F.sum("n_players").cast("long").alias("n_entrants"),
                 F.min("started_at").alias("first_start"),
                 F.max("started_at").alias("last_start")))


def card_first_appearance(deck_cards: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Per card URL: first start time played, tournaments, decks and copies (dated tournaments)."""
    dated = deck_cards.join(tournaments.select("tournament_id", "started_at"), "tournament_id")
    decks = (dated.groupBy("card_url", "tournament_id", "player_id")
             .agg(F.min("started_at").alias("started_at"),
                  F.sum("card_count").alias("copies")))
    return (decks.groupBy("card_url")
            .agg(F.min("started_at").alias("first_played"),
                 F.countDistinct("tournament_id").alias("n_tournaments"),
                 F.count(F.lit(1)).alias("n_decks"),
                 F.sum("copies").cast("long").alias("copies")))


def deck_first_seen(decks: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Per exact deck: first and last start, tournaments, players and the first tournament."""
    played = decks.groupBy("tournament_id", deck_key().alias("deck_key")).agg(F.count(F.lit(1)).alias("n"))
    dated = played.join(tournaments.select("tournament_id", "started_at"), "tournament_id")
    first = F.min(F.struct("started_at", "tournament_id"))
    per_deck = (dated.groupBy("deck_key")
                .agg(F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen"),
                     F.countDistinct("tournament_id").alias("n_tournaments"),
                     F.sum("n").alias("n_players"),
                     first.alias("_first")))
    return (per_deck.join(keyed_decks(decks), "deck_key")
            .select("deck", "first_seen", "last_seen", "n_tournaments", "n_players",
                    F.col("_first.tournament_id").alias("first_tournament")))


def draw_rate_by_season(matches: DataFrame, seasons: DataFrame) -> DataFrame:
    """Matches, draws and draw rate per season (NULL season is a row of its own)."""
    labelled = matches.join(seasons.select("tournament_id", "season"), "tournament_id", "left")
    return (labelled.groupBy("season")
            .agg(F.count(F.lit(1)).alias("n_matches"),
                 F.count_if(F.col("winner").isNull()).alias("n_draws"))
            .withColumn("draw_rate", F.col("n_draws") / F.col("n_matches")))


def _most_common(counts: DataFrame, group: str, item: str, n_col: str) -> DataFrame:
    """Per ``group``, the ``item`` with the largest ``n_col``, ties to the smallest item."""
    best = counts.groupBy(group).agg(F.max(n_col).alias("_best"))
    leaders = (counts.join(best, group)
               .where(F.col(n_col) == F.col("_best"))
               .groupBy(group).agg(F.min(item).alias(item), F.first("_best").alias(n_col)))
    return leaders


def season_report(tournaments: DataFrame, seasons: DataFrame, matches: DataFrame,
                  decks: DataFrame) -> DataFrame:
    """Per season: tournaments, entrants, matches, distinct decks and the most registered deck."""
    labels = seasons.where(F.col("season").isNotNull()).select("tournament_id", "season")
    base = (labels.join(tournaments.select("tournament_id", "n_players"), "tournament_id", "left")
            .groupBy("season")
            .agg(F.count(F.lit(1)).alias("n_tournaments"),
                 F.sum("n_players").cast("long").alias("n_entrants")))
    n_matches = (matches.select("tournament_id").join(labels, "tournament_id")
                 .groupBy("season").agg(F.count(F.lit(1)).alias("n_matches")))
    deck_counts = (decks.select("tournament_id", "deck").join(labels, "tournament_id")
                   .groupBy("season", "deck").agg(F.count(F.lit(1)).alias("top_deck_players")))
    n_decks = deck_counts.groupBy("season").agg(F.count("deck").alias("n_decks"))
    top = _most_common(deck_counts, "season", "deck", "top_deck_players").withColumnRenamed(
        "deck", "top_deck")
    return (base.join(n_matches, "season", "left").join(n_decks, "season", "left")
            .join(top, "season", "left")
            .select("season", "n_tournaments", "n_entrants",
                    F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
                    F.coalesce("n_decks", F.lit(0)).cast("long").alias("n_decks"),
                    "top_deck", "top_deck_players"))


def season_player_leaderboard(records: DataFrame, seasons: DataFrame, min_matches: int = 30,
                              n: int = 20) -> DataFrame:
    """Best players per season by match win rate, among players with ``min_matches`` matches."""
    per = (_labelled(records, seasons).groupBy("season", "player_id")
           .agg(F.count(F.lit(1)).alias("n_tournaments"),
                F.sum("n_matches").cast("long").alias("n_matches"),
                F.sum("n_wins").cast("long").alias("n_wins"),
                F.sum("n_draws").cast("long").alias("n_draws"))
           .where(F.col("n_matches") >= min_matches)
           .withColumn("win_rate", F.col("n_wins") / F.col("n_matches")))
    order = [F.col("win_rate").desc(), F.col("n_matches").desc(), F.col("player_id").asc()]
    return _top_n(per, "season", order, n).select(
        "season", "rank", "player_id", "n_tournaments", "n_matches", "n_wins", "n_draws", "win_rate")


def player_history(decks: DataFrame, records: DataFrame) -> DataFrame:
    """Per handle: tournaments entered or played, match totals and distinct decks."""
    zero = F.lit(None).cast("long")
    rows = (decks.select("tournament_id", "player_id", "deck", zero.alias("n_matches"),
                         zero.alias("n_wins"), zero.alias("n_draws"))
            .unionByName(records.select("tournament_id", "player_id",
                                        F.lit(None).cast("string").alias("deck"),
                                        F.col("n_matches").cast("long"), F.col("n_wins").cast("long"),
                                        F.col("n_draws").cast("long"))))
    return (rows.groupBy("player_id")
            .agg(F.countDistinct("tournament_id").alias("n_tournaments"),
                 F.coalesce(F.sum("n_matches"), F.lit(0)).cast("long").alias("n_matches"),
                 F.coalesce(F.sum("n_wins"), F.lit(0)).cast("long").alias("n_wins"),
                 F.coalesce(F.sum("n_draws"), F.lit(0)).cast("long").alias("n_draws"),
                 F.countDistinct("deck").alias("n_decks")))


def deck_popularity_share(decks: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per season and deck: players who registered it and their share of the season's players."""
    per = (_labelled(decks.select("tournament_id", "deck"), seasons)
           .groupBy("season", "deck").agg(F.count(F.lit(1)).alias("n_players")))
    totals = per.groupBy("season").agg(F.sum("n_players").alias("_total"))
    return (per.join(totals, "season")
            .select("season", "deck", "n_players", (F.col("n_players") / F.col("_total")).alias("share")))


def _season_card_stats(decks: DataFrame, records: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per season and card name: decks containing it, their matches and wins, and season decks.

    Player decks are first summed per season and deck string, then each distinct deck's names
    carry those totals, so the card-level rows grow with distinct decks, not with entries.
    """
    outcomes = _labelled(deck_outcomes(decks, records), seasons)
    season_decks = outcomes.groupBy("season").agg(F.count(F.lit(1)).alias("_season_decks"))
    per_deck = (outcomes.groupBy("season", "season_rank", "deck")
                .agg(F.first("names").alias("names"), F.count(F.lit(1)).alias("k"),
                     F.sum("n_matches").alias("m"), F.sum("n_wins").alias("w")))
    with_card = (per_deck
                 .select("season", "season_rank", F.explode("names").alias("card_name"), "k", "m", "w"))
    per = (with_card.groupBy("season", "season_rank", "card_name")
           .agg(F.sum("k").alias("n_decks"),
                F.sum("m").cast("long").alias("n_matches"),
                F.sum("w").cast("long").alias("n_wins")))
    return per.join(season_decks, "season").withColumn(
        "usage", F.col("n_decks") / F.col("_season_decks"))


def season_card_usage(decks: DataFrame, records: DataFrame, seasons: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most used cards per season: the share of the season's decks containing each."""
    stats = _season_card_stats(decks, records, seasons)
    order = [F.col("usage").desc(), F.col("card_name").asc()]
    return _top_n(stats, "season", order, n).select("season", "rank", "card_name", "n_decks", "usage")


def season_card_win_rate(decks: DataFrame, records: DataFrame, seasons: DataFrame, min_matches: int = 50, n: int = 10) -> DataFrame:
    """The ``n`` best cards per season by the win rate of the decks containing them."""
    stats = (_season_card_stats(decks, records, seasons)
             .where(F.col("n_matches") >= min_matches)
             .withColumn("win_rate", F.col("n_wins") / F.col("n_matches")))
    order = [F.col("win_rate").desc(), F.col("card_name").asc()]
    return _top_n(stats, "season", order, n).select(
        "season", "rank", "card_name", "n_matches", "n_wins", "win_rate")


def card_trend(decks: DataFrame, records: DataFrame, seasons: DataFrame) -> DataFrame:
    """Each card's usage and win rate per season, with the change since its previous season."""
    stats = (_season_card_stats(decks, records, seasons)
             .withColumn("win_rate", _ratio("n_wins", "n_matches")))
    w = Window.partitionBy("card_name").orderBy("season_rank")
    return stats.select(
        "card_name", "season", "season_rank", "usage", "win_rate",
        (F.col("usage") - F.lag("usage").over(w)).alias("usage_change"),
        (F.col("win_rate") - F.lag("win_rate").over(w)).alias("win_rate_change"))


def card_synergy(decks: DataFrame, records: DataFrame, min_support: int = 20) -> DataFrame:
    """Card pairs played in the same deck: support, lift and the joint win rate.

    Player decks are first reduced to distinct decks with their player, match and win totals (a
    few decks account for most entries), so pairs are generated once per distinct deck from its
    sorted distinct names (a 20-card deck has at most 190 pairs) and summed with those weights.
    """
    all_decks = deck_outcomes(decks, records)
    per_deck = (all_decks.groupBy("deck")
                .agg(F.first("names").alias("names"), F.count(F.lit(1)).alias("k"),
                     F.sum("n_matches").alias("m"), F.sum("n_wins").alias("w")))
    n = F.size("names")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(-1))),
        lambda i: F.transform(F.slice("names", i + 2, F.greatest(n - i - 1, F.lit(1))),
                              lambda b: F.struct(F.get("names", i).alias("card_a"),
                                                 b.alias("card_b")))))
    pair_rows = per_deck.where(n >= 2).select(F.explode(pairs).alias("pair"), "k", "m", "w")
    support = (pair_rows.groupBy(F.col("pair.card_a").alias("card_a"),
                                 F.col("pair.card_b").alias("card_b"))
               .agg(F.sum("k").alias("support"),
                    F.sum("m").cast("long").alias("n_matches"),
                    F.sum("w").cast("long").alias("n_wins"))
               .where(F.col("support") >= min_support))
    singles = (per_deck.select(F.explode("names").alias("card_name"), "k")
               .groupBy("card_name").agg(F.sum("k").alias("n_decks")))
    total = all_decks.agg(F.count(F.lit(1)).alias("_n"))
    a = singles.select(F.col("card_name").alias("card_a"), F.col("n_decks").alias("_na"))
    b = singles.select(F.col("card_name").alias("card_b"), F.col("n_decks").alias("_nb"))
    return (support.join(a, "card_a").join(b, "card_b").crossJoin(F.broadcast(total))
            .select("card_a", "card_b", "support",
                    (F.col("support") * F.col("_n") / (F.col("_na") * F.col("_nb"))).alias("lift"),
                    "n_matches", "n_wins", _ratio("n_wins", "n_matches").alias("win_rate")))


def by_deck_key(decks: DataFrame) -> DataFrame:
    """Player decks with the deck's key (``deck_key``) in place of its string."""
    return decks.select("tournament_id", "player_id", deck_key().alias("deck"))


def _decked_matches(matches: DataFrame, decks: DataFrame) -> DataFrame:
    """Matches where both players have a deck, with both decks as ``decks`` has them: by their keys."""
    keyed = by_tournament(decks.select("tournament_id", "player_id", "deck"))
    side = lambda n: keyed.select("tournament_id", F.col("player_id").alias(f"player{n}"), F.col("deck").alias(f"deck{n}"))
    return (by_tournament(matches.select("tournament_id", "player1", "player2", "winner"))
            .join(side(1), ["tournament_id", "player1"]).join(side(2), ["tournament_id", "player2"]))


def _decked_sides(matches: DataFrame, decks: DataFrame, seasons: DataFrame) -> DataFrame:
    """Seats of matches where both players have a deck, with the keys of both decks and the season."""
    both = _decked_matches(matches, decks).join(
        seasons.where(F.col("season").isNotNull()).select("tournament_id", "season"), "tournament_id")
    seat = F.explode(F.array(
        F.struct(F.col("player1").alias("player_id"), F.col("deck1").alias("pick"),
                 F.col("deck2").alias("opponent")),
        F.struct(F.col("player2").alias("player_id"), F.col("deck2").alias("pick"),
                 F.col("deck1").alias("opponent"))))
    return both.select("season", "winner", seat.alias("s")).select(
        "season", F.col("s.pick").alias("pick"), F.col("s.opponent").alias("opponent"),
        F.coalesce(F.col("s.player_id") == F.col("winner"), F.lit(False)).alias("won"),
        F.col("winner").isNull().alias("draw"))


def name_decks(rows: DataFrame, decks: DataFrame, *columns: str) -> DataFrame:
    """The rows with deck strings in place of deck keys."""
    for column in columns:
        named = keyed_decks(decks).select(F.col("deck_key").alias(column), F.col("deck").alias("_deck"))
        rows = rows.join(named, column).withColumn(column, F.col("_deck")).drop("_deck")
    return rows


def _matchup_totals(sides: DataFrame, keys: list[str], min_matches: int) -> DataFrame:
    return (sides.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_matches"), F.count_if("won").alias("n_wins"),
                 F.count_if("draw").alias("n_draws"))
            .where(F.col("n_matches") >= min_matches)
            .withColumn("win_rate", F.col("n_wins") / F.col("n_matches")))


def keyed_counter_picks(matches: DataFrame, decks: DataFrame, seasons: DataFrame,
                        min_matches: int = 1) -> DataFrame:
    """``counter_picks`` for decks that are known by their keys (``by_deck_key``)."""
    return _matchup_totals(_decked_sides(matches, decks, seasons), ["season", "pick", "opponent"], min_matches)


def counter_picks(matches: DataFrame, decks: DataFrame, seasons: DataFrame,
                  min_matches: int = 20) -> DataFrame:
    """Per season, each deck's record against each opposing deck (mirrors count twice)."""
    return name_decks(keyed_counter_picks(matches, by_deck_key(decks), seasons, min_matches), decks, "pick", "opponent").select(
        "season", "pick", "opponent", "n_matches", "n_wins", "n_draws", "win_rate")


def card_counter_picks(matches: DataFrame, decks: DataFrame, seasons: DataFrame, min_matches: int = 20) -> DataFrame:
    """Per season, the record of decks containing each card against each opposing deck."""
    sides = _decked_sides(matches, by_deck_key(decks), seasons)
    # Sides are summed per (season, pick, opponent) first; each pick deck's names then carry the
    # totals, so card-level rows grow with distinct matchups rather than with matches.
    per_pair = (sides.groupBy("season", "pick", "opponent")
                .agg(F.count(F.lit(1)).alias("k"), F.count_if("won").alias("kw"),
                     F.count_if("draw").alias("kd")))
    names = deck_name_sets(decks).select(deck_key().alias("pick"), "names")
    with_card = per_pair.join(names, "pick").select(
        "season", F.explode("names").alias("card_name"), "opponent", "k", "kw", "kd")
    per_card = (with_card.groupBy("season", "card_name", "opponent")
                .agg(F.sum("k").alias("n_matches"), F.sum("kw").alias("n_wins"), F.sum("kd").alias("n_draws"))
                .where(F.col("n_matches") >= min_matches)
                .withColumn("win_rate", F.col("n_wins") / F.col("n_matches")))
    return name_decks(per_card, decks, "opponent").select(
        "season", "card_name", "opponent", "n_matches", "n_wins", "n_draws", "win_rate")


def deck_pair_results(matches: DataFrame, decks: DataFrame) -> DataFrame:
    """Per ordered pair of different decks: matches between them and the first deck's wins.

    Both players must have a deck; a draw counts half a win to each side. Decks are known by their keys
    (``by_deck_key``): far more pairs than decks meet, and each would carry two deck strings.
    """
    both = _decked_matches(matches, decks)
    score1 = (F.when(F.col("winner").isNull(), F.lit(0.5))
              .when(F.col("winner") == F.col("player1"), F.lit(1.0)).otherwise(F.lit(0.0)))
    sides = both.select(F.explode(F.array(
        F.struct(F.col("deck1").alias("deck"), F.col("deck2").alias("opponent"), score1.alias("s")),
        F.struct(F.col("deck2").alias("deck"), F.col("deck1").alias("opponent"),
                 (F.lit(1.0) - score1).alias("s")))).alias("x")).select("x.*")
    return (sides.where(F.col("deck") != F.col("opponent"))
            .groupBy("deck", "opponent")
            .agg(F.count(F.lit(1)).alias("n_matches"), F.sum("s").alias("wins")))
