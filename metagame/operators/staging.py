"""Staging: typed tables flattened from the current tournament documents.

Each function takes the delivered documents (``tournament_docs``) and returns one staged table.
All of them first keep the current version of every tournament on a projection of just the columns
they need. Players and matches are flattened where their document is read, so later steps move
narrow rows and never whole documents (``current_documents_in_place``, whose ``repeated`` the
functions take from callers that stage several tables). Rows that cannot be loaded are not dropped silently: ``document_rejects`` lists them
with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metagame.functions import all_digits_to_int, parse_start_time, winner
from metagame.operators.documents import current_documents, current_documents_in_place

_DELIVERY_KEYS = ["id", "source_file", "received_at"]


def stage_tournaments(docs: DataFrame) -> DataFrame:
    """The tournaments table: one typed header row per current document with a valid date."""
    cur = current_documents(docs.select(*_DELIVERY_KEYS, "name", "date", "organizer", "format",
                                        "nb_players"))
    return (cur.select(F.col("id").alias("tournament_id"), "name",
                       parse_start_time("date").alias("started_at"), "organizer", "format",
                       all_digits_to_int("nb_players").alias("n_players"))
            .where(F.col("started_at").isNotNull()))


def current_entries(docs: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Per current document: ``tournament_id`` and ``entries``, its players' ids and decklists.

    Only the players' ``id`` and ``decklist`` fields are read, through field projections the
    Parquet scan prunes to.
    """
    cur = current_documents_in_place(docs.select(*_DELIVERY_KEYS, "players"), repeated)
    entries = F.arrays_zip(F.col("players.id").alias("id"), F.col("players.decklist").alias("decklist"))
    return cur.select(F.col("id").alias("tournament_id"), entries.alias("entries"))


def stage_deck_cards(docs: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One row per decklist line of every player of every current document (dates not checked).

    Lines are copied exactly and never merged; a player with an empty decklist gives no rows.
    """
    players = current_entries(docs, repeated).select("tournament_id", F.explode("entries").alias("p"))
    lines = players.select("tournament_id", F.col("p.id").alias("player_id"),
                           F.explode("p.decklist").alias("l"))
    return lines.select("tournament_id", "player_id",
                        F.col("l.type").alias("card_type"), F.col("l.name").alias("card_name"),
                        F.col("l.url").alias("card_url"), F.col("l.count").alias("card_count"))


def _match_elements(docs: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    cur = current_documents_in_place(docs.select(*_DELIVERY_KEYS, "matches"), repeated)
    m = cur.select(F.col("id").alias("tournament_id"), "source_file",
                   F.posexplode("matches").alias("pos", "m"))
    r = F.col("m.match_results")
    return m.select("tournament_id", "source_file", (F.col("pos") + 1).cast("int").alias("match_seq"),
                    F.coalesce(F.size(r), F.lit(0)).alias("n_results"),
                    F.get(r, 0).alias("r1"), F.get(r, 1).alias("r2"))


def stage_matches(docs: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One row per finished match: the first two results, and the winner (NULL on a draw).

    ``match_seq`` is the 1-based position in the document's match list, so rematches stay apart.
    Matches with fewer than two results, or a NULL score among the first two, are left out; the
    latter are reported by ``document_rejects`` and never become draws.
    """
    m = _match_elements(docs, repeated)
    ok = m.where((F.col("n_results") >= 2) & F.col("r1.score").isNotNull()
                 & F.col("r2.score").isNotNull())
    return ok.select("tournament_id", "match_seq",
                     F.col("r1.player_id").alias("player1"), F.col("r1.score").alias("score1"),
                     F.col("r2.player_id").alias("player2"), F.col("r2.score").alias("score2"),
                     winner("r1.player_id", "r1.score", "r2.player_id", "r2.score").alias("winner"))


def document_rejects(docs: DataFrame) -> DataFrame:
    """Content of the current documents that cannot be loaded, one row per problem.

    Reasons: ``bad_date`` and ``bad_player_count`` for the header (``item`` NULL), ``short_match``
    and ``null_score`` for a match (``item`` = its 1-based position).
    """
    cur = current_documents(docs.select(*_DELIVERY_KEYS, "date", "nb_players"))
    header = cur.select(
        "source_file", F.col("id").alias("tournament_id"),
        F.explode(F.array(
            F.when(parse_start_time("date").isNull(), F.lit("bad_date")),
            F.when(all_digits_to_int("nb_players").isNull()
                   & ~F.coalesce(F.col("nb_players").rlike(r"^[0-9]+\z"), F.lit(False)),
                   F.lit("bad_player_count")))).alias("reason"),
        F.lit(None).cast("int").alias("item"))
    m = _match_elements(docs)
    reason = (F.when(F.col("n_results") < 2, F.lit("short_match"))
              .when(F.col("r1.score").isNull() | F.col("r2.score").isNull(), F.lit("null_score")))
    matches = m.select("source_file", "tournament_id", reason.alias("reason"),
                       F.col("match_seq").alias("item"))
    return header.unionByName(matches).where(F.col("reason").isNotNull())
