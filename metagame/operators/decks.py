"""Decks, player records, seasons and the deck results mart.

Every step here is keyed by the tournament id first. Player decks are moved once, to partitions by
that id, so joining by ``(tournament_id, player_id)`` and grouping by ``(deck, tournament_id)`` can
reuse the partitioning instead of shuffling again; a tournament holds at most a few thousand
entrants, so no tournament is a hot key. Decks are long strings: steps that need them only as keys
move ``deck_key`` and fetch the strings at their end. Card-level and season-level aggregates use partial (map-side)
aggregation, which absorbs the staple cards and popular decks that most rows share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metagame.functions import half_up_rate
from metagame.operators.joins import broadcast_checked


def deck_signature(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` group, the deck as ``'name xcount'`` items joined by ``', '``.

    Items are ordered by card name, then count, in code-point order (so ``Ward x2`` precedes
    ``Ward Charm x1``); equal names are not merged. ``n_cards`` is the sum of counts.
    """
    items = F.array_sort(F.collect_list(F.struct(F.col("card_name").alias("n"),
                                                 F.col("card_count").alias("c"))))
    rendered = F.transform(items, lambda i: F.concat(i["n"], F.lit(" x"), i["c"].cast("string")))
    return (lines.groupBy(*keys)
            .agg(F.array_join(rendered, ", ").alias("deck"),
                 F.sum("card_count").cast("long").alias("n_cards")))


def player_decks(deck_cards: DataFrame) -> DataFrame:
    """One row per tournament and player with at least one line: the deck string and card total."""
    return deck_signature(deck_cards, ["tournament_id", "player_id"])


def deck_key(deck: str = "deck") -> F.Column:
    """16 bytes that stand for a deck string."""
    return F.unhex(F.md5(deck))


def keyed_decks(decks: DataFrame) -> DataFrame:
    """``(deck_key, deck)`` of every distinct deck."""
    return decks.select("deck").distinct().select(deck_key().alias("deck_key"), "deck")


def by_tournament(rows: DataFrame) -> DataFrame:
    """The rows partitioned by tournament, as joins and groups by tournament and anything else can use them."""
    return rows.repartition("tournament_id")


def _items(lines: F.Column) -> F.Column:
    items = F.sort_array(F.transform(lines, lambda l: F.struct(l["name"].alias("n"), l["count"].alias("c"))))
    return F.transform(items, lambda i: F.concat(i["n"], F.lit(" x"), i["c"].cast("string")))


def player_decks_from_documents(entries: DataFrame) -> DataFrame:
    """``player_decks`` computed inside each current document, without a shuffle, with ``names`` (``deck_contents``)."""
    return deck_contents(entries).drop("items", "tokens")


def deck_contents(entries: DataFrame) -> DataFrame:
    """``player_decks`` with what each deck holds, computed inside each current document, without a shuffle.

    ``names`` holds the deck's distinct card names, sorted; equal decks have equal ones. ``items`` are
    the parts of the deck string, and ``tokens`` has each card name as often as the deck has copies.

    ``entries`` holds per tournament its players' ids and decklists (``staging.current_entries``).
    A player's decklist is already whole in the document, so the deck string is built from it
    directly. A document that lists a player id twice first merges that player's lists (NULL ids
    count as one id), which gives the same rows as grouping the flattened lines.
    """
    players_col = F.col("entries")
    ids = F.transform(players_col, lambda p: p["id"])
    distinct_ids = F.array_distinct(ids)
    merged = F.when(
        F.size(players_col) != F.size(distinct_ids),
        F.transform(distinct_ids, lambda pid: F.struct(
            pid.alias("id"),
            F.flatten(F.transform(F.filter(players_col, lambda p: p["id"].eqNullSafe(pid)),
                                  lambda p: F.coalesce(p["decklist"], F.array().cast(
                                      "array<struct<type:string,url:string,name:string,count:int>>"))))
            .alias("decklist")))
    ).otherwise(players_col)
    players = entries.select("tournament_id", F.explode(merged).alias("p"))
    counts = F.filter(F.transform("p.decklist", lambda l: l["count"]), lambda c: c.isNotNull())
    n_cards = F.when(F.size(counts) > 0,
                     F.aggregate(counts, F.lit(0).cast("long"), lambda acc, c: acc + c))
    copies = F.flatten(F.transform(F.filter("p.decklist", lambda l: l["name"].isNotNull() & (l["count"] > 0)),
                                   lambda l: F.array_repeat(l["name"], l["count"])))
    return (players.where(F.size("p.decklist") > 0)
            .select("tournament_id", F.col("p.id").alias("player_id"),
                    F.array_join(_items(F.col("p.decklist")), ", ").alias("deck"), n_cards.alias("n_cards"),
                    F.sort_array(F.array_distinct(F.array_compact("p.decklist.name"))).alias("names"),
                    F.array_compact(_items(F.col("p.decklist"))).alias("items"), copies.alias("tokens")))


def match_sides(matches: DataFrame) -> DataFrame:
    """Each match as two rows, one per seat: ``(tournament_id, match_seq, player_id, won, draw)``."""
    seats = F.explode(F.array(F.col("player1"), F.col("player2"))).alias("player_id")
    return matches.select("tournament_id", "match_seq", seats, "winner").select(
        "tournament_id", "match_seq", "player_id",
        F.coalesce(F.col("player_id") == F.col("winner"), F.lit(False)).alias("won"),
        F.col("winner").isNull().alias("draw"))


def player_records(matches: DataFrame) -> DataFrame:
    """Matches, wins and draws per tournament and player, for everyone who sat in a match.

    A player on both seats of one match counts it twice, once per seat.
    """
    return (match_sides(matches).groupBy("tournament_id", "player_id")
            .agg(F.count(F.lit(1)).alias("n_matches"),
                 F.count_if("won").alias("n_wins"),
                 F.count_if("draw").alias("n_draws")))


def used_card_urls(entries: DataFrame) -> DataFrame:
    """Each current tournament's distinct card URLs, found inside its document."""
    lists = F.array_compact(F.transform("entries", lambda p: p["decklist"]["url"]))
    return entries.select("tournament_id", F.explode(F.array_distinct(F.flatten(lists))).alias("card_url"))


def tournament_seasons(deck_cards: DataFrame, catalog: DataFrame, set_order: DataFrame,
                       small_catalog: bool | None = None) -> DataFrame:
    """Per tournament with a deck line: the newest ranked set among its catalogued cards.

    ``season_rank`` is the highest ``set_rank`` of the catalog sets of its lines and ``season``
    that set; both NULL when no line has a ranked set. The tournament date plays no part.
    ``small_catalog`` says whether the catalog is known to be small enough to broadcast (None:
    count it).
    """
    ranks = (catalog.select("card_url", "set_code")
             .join(F.broadcast(set_order.select("set_code", "set_rank")), "set_code"))
    labelled = deck_cards.select("tournament_id", "card_url").join(
        broadcast_checked(ranks, small_catalog), "card_url", "left")
    newest = F.max(F.when(F.col("set_rank").isNotNull(),
                          F.struct(F.col("set_rank"), F.col("set_code"))))
    return (labelled.groupBy("tournament_id").agg(newest.alias("_s"))
            .select("tournament_id", F.col("_s.set_rank").alias("season_rank"),
                    F.col("_s.set_code").alias("season")))


def deck_results(decks: DataFrame, records: DataFrame, seasons: DataFrame) -> DataFrame:
    """The mart: per deck and tournament, its players, matches, wins, rounded win rate and season.

    Players without matches still count in ``n_players``; when none of a deck's players played,
    ``n_matches``, ``n_wins`` and ``win_rate`` are NULL rather than 0.
    """
    joined = (by_tournament(decks.select("tournament_id", "player_id", "deck"))
              .join(by_tournament(records.select("tournament_id", "player_id", "n_matches", "n_wins")),
                    ["tournament_id", "player_id"], "left"))
    per_deck = (joined.groupBy("deck", "tournament_id")
                .agg(F.sum("n_matches").alias("n_matches"), F.sum("n_wins").alias("n_wins"),
                     F.count(F.lit(1)).alias("n_players")))
    return (per_deck.join(seasons, "tournament_id", "left")
            .select("deck", "tournament_id", "n_matches", "n_wins",
                    half_up_rate("n_wins", "n_matches").alias("win_rate"),
                    "season_rank", "season", "n_players"))
