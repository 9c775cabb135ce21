"""Strict loading: a delivery with any bad value is refused whole, and its tournament keeps what an earlier one brought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metagame.functions import parse_start_time
from metagame.operators.joins import broadcast_checked


def checked_deliveries(docs: DataFrame) -> DataFrame:
    """One row per delivered file: what it would bring, and every fault that keeps it out.

    Returns tournament_id, source_file, received_at, n_deck_lines, n_matches and faults, an array of reason and
    item: ``bad_date`` and ``bad_player_count`` (item null), ``null_count`` (the place of the line among the
    document's decklist lines, from 1) and ``null_score`` (the place of the match). Matches with fewer than two
    results aren't loaded and are no fault; missing lists are empty. The documents are checked where they are
    read, so only these few values are shuffled.
    """
    fault = lambda bad, reason, item=F.lit(None).cast("int"): F.when(bad, F.struct(F.lit(reason).alias("reason"), item.cast("int").alias("item")))
    lines = F.flatten(F.filter("players.decklist", lambda own: own.isNotNull()))
    results = F.transform("matches", lambda m: m["match_results"])
    full = lambda r: F.coalesce(F.size(r) >= 2, F.lit(False))
    no_score = lambda r: full(r) & (F.get(r, F.lit(0))["score"].isNull() | F.get(r, F.lit(1))["score"].isNull())
    digits = F.coalesce(F.col("nb_players").rlike(r"^[0-9]+\z"), F.lit(False))
    found = [F.array(fault(parse_start_time("date").isNull(), "bad_date"), fault(~digits, "bad_player_count")),
             F.transform(lines, lambda line, i: fault(line["count"].isNull(), "null_count", i + 1)),
             F.transform(results, lambda r, i: fault(no_score(r), "null_score", i + 1))]
    none = F.slice(found[0], 1, 0)
    return (docs.select(F.col("id").alias("tournament_id"), "source_file", "received_at",
                        F.greatest(F.size(lines), F.lit(0)).cast("long").alias("n_deck_lines"),
                        F.greatest(F.size(F.filter(results, full)), F.lit(0)).cast("long").alias("n_matches"),
                        F.array_compact(F.concat(*(F.coalesce(f, none) for f in found))).alias("faults"))
            .dropDuplicates(["source_file"]))


def load_summary(checked: DataFrame) -> DataFrame:
    """Per tournament: its deliveries, how many were refused, and the last faultless one with what it brought."""
    faultless = F.when(F.size("faults") == 0, F.struct("received_at", "source_file"))
    return (checked.groupBy("tournament_id")
            .agg(F.max_by(F.struct("source_file", "n_deck_lines", "n_matches"), faultless).alias("kept"),
                 F.count("*").alias("n_deliveries"), F.count_if(F.size("faults") > 0).alias("n_refused"))
            .select("tournament_id", "kept.source_file", "n_deliveries", "n_refused",
                    *(F.coalesce(f"kept.{c}", F.lit(0).cast("long")).alias(c) for c in ("n_deck_lines", "n_matches"))))


def kept_deliveries(docs: DataFrame, checked: DataFrame, summary: DataFrame) -> DataFrame:
    """The documents of the deliveries that ``summary`` keeps.

    Nearly all are kept. So the others, refused or replaced, are looked up, and documents stay where they are read.
    """
    others = checked.select("source_file").join(summary.select("source_file"), "source_file", "left_anti")
    others = broadcast_checked(others.select(F.col("source_file").alias("_other")).checkpoint())
    return docs.join(others, F.col("source_file").eqNullSafe(F.col("_other")), "left_anti")


def refused_deliveries(checked: DataFrame) -> DataFrame:
    """One row per fault of every refused delivery."""
    return checked.select("source_file", "tournament_id", F.explode("faults").alias("fault")).select("source_file", "tournament_id", "fault.*")
