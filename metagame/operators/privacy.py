"""Pseudonymising player handles for sharing results without identities.

A handle becomes the lower-case hex SHA-256 of the salt followed by the handle. Equal handles map
to equal values and NULL stays NULL, so every count, win and deck result computed afterwards is
unchanged. Display names are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pseudonym(handle: Column | str, salt: str) -> Column:
    """Salted SHA-256 of a handle; NULL for a NULL handle."""
    h = F.col(handle) if isinstance(handle, str) else handle
    return F.sha2(F.concat(F.lit(salt), h), 256)


def pseudonymize_matches(matches: DataFrame, salt: str) -> DataFrame:
    """The matches table with ``player1``, ``player2`` and ``winner`` pseudonymised."""
    return matches.select("tournament_id", "match_seq",
                          pseudonym("player1", salt).alias("player1"), "score1",
                          pseudonym("player2", salt).alias("player2"), "score2",
                          pseudonym("winner", salt).alias("winner"))


def pseudonymize_deck_cards(deck_cards: DataFrame, salt: str) -> DataFrame:
    """The deck cards table with ``player_id`` pseudonymised."""
    return deck_cards.withColumn("player_id", pseudonym("player_id", salt))


def pseudonymize_documents(docs: DataFrame, salt: str) -> DataFrame:
    """Documents with every player handle pseudonymised and player display names removed."""
    players = F.transform("players", lambda p: p.withField("id", pseudonym(p["id"], salt))
                          .withField("name", F.lit(None).cast("string")))
    matches = F.transform("matches", lambda m: m.withField(
        "match_results", F.transform(m["match_results"], lambda r: r.withField(
            "player_id", pseudonym(r["player_id"], salt)))))
    return docs.withColumn("players", players).withColumn("matches", matches)
