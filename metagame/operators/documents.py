"""Choosing and auditing delivered tournament documents.

A tournament can be delivered several times: exact copies of one file, and a ``.partial`` version
that a complete one replaces later. Every staged table uses the current version of each
tournament: the delivery with the latest ``received_at``, ties going to the greater
``source_file``. Documents hold whole fields of players with their decklists, so those of
tournaments delivered once, nearly all, are taken where they are read; only the others are moved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metagame.functions import parse_start_time
from metagame.operators.joins import broadcast_checked
from metagame.schemas import DOCUMENT_FIELDS


def _newest_first():
    return [F.col("received_at").desc(), F.col("source_file").desc()]


def current_documents(docs: DataFrame) -> DataFrame:
    """One row per tournament id: its latest delivery (greater ``source_file`` on equal times).

    One shuffle on the id, for narrow rows. Select the needed columns before calling, so that only
    they move; whole documents are better taken with ``current_documents_in_place``.
    """
    w = Window.partitionBy("id").orderBy(*_newest_first())
    return (docs.withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1).drop("_pick"))


def repeated_ids(docs: DataFrame) -> DataFrame:
    """``_repeated``: the ids of tournaments delivered more than once, marked for broadcast if they are few enough."""
    return broadcast_checked(docs.groupBy(F.col("id").alias("_repeated")).count().where("count > 1").select("_repeated").checkpoint())


def _chosen_in_place(docs: DataFrame, choose: Callable[[DataFrame], DataFrame], repeated: DataFrame | None) -> DataFrame:
    """The rows of ``choose(docs)``, which keeps one delivery per id, moving only those that have others beside them."""
    repeated = repeated_ids(docs) if repeated is None else repeated
    same = F.col("id").eqNullSafe(F.col("_repeated"))
    return docs.join(repeated, same, "left_anti").unionByName(choose(docs.join(repeated, same, "left_semi")))


def current_documents_in_place(docs: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The rows of ``current_documents``, moving and sorting only tournaments delivered more than once.

    The documents aren't partitioned by id afterwards. ``repeated`` is ``repeated_ids`` of the same
    deliveries, where the caller has it already.
    """
    return _chosen_in_place(docs, current_documents, repeated)


def first_deliveries(docs: DataFrame) -> DataFrame:
    """One row per tournament id: its earliest delivery (lowest file on ties).

    This is the document a stream processed in arrival order keeps: later versions never revise a
    tournament.
    """
    w = Window.partitionBy("id").orderBy(F.col("received_at").asc(), F.col("source_file").asc())
    return (docs.withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1).drop("_pick"))


def first_deliveries_in_place(docs: DataFrame) -> DataFrame:
    """The rows of ``first_deliveries``, moving and sorting only tournaments delivered more than once."""
    return _chosen_in_place(docs, first_deliveries, None)


def latest_documents(docs: DataFrame) -> DataFrame:
    """The current-document table: per id the winning delivery, with its whole content.

    Output: ``id, source_file, received_at, n_matches`` and the document fields.
    """
    cur = current_documents_in_place(docs)
    return cur.select("id", "source_file", "received_at",
                      F.coalesce(F.size("matches"), F.lit(0)).cast("int").alias("n_matches"),
                      *[c for c in DOCUMENT_FIELDS if c != "id"])


def merge_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` deliveries into a current-document table of the same shape.

    The merge keeps per id the latest delivery over both inputs, so it is idempotent and does not
    depend on batch order: merging a table with itself, or batches in any order, gives one result.
    """
    cols = current.columns
    both = current.unionByName(incoming.select(*cols))
    w = Window.partitionBy("id").orderBy(*_newest_first())
    return (both.withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1).drop("_pick"))


def duplicate_delivery_report(docs: DataFrame) -> DataFrame:
    """Tournaments delivered more than once, with row and file counts and the arrival span.

    ``changed`` is true when the deliveries differ in any content column; it is decided by
    counting distinct content hashes, so no document is compared pairwise or collected.
    """
    content = [c for c in docs.columns if c not in ("source_file", "received_at")]
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in content])), 256)
    return (docs.select("id", "source_file", "received_at", digest.alias("_digest"))
            .groupBy(F.col("id").alias("tournament_id"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("source_file").alias("n_files"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"),
                 (F.countDistinct("_digest") > 1).alias("changed"))
            .where(F.col("n_rows") > 1))


def late_document_report(docs: DataFrame, days: int = 7) -> DataFrame:
    """Deliveries that arrived more than ``days`` days after their tournament started."""
    started = parse_start_time("date")
    # Whole microseconds first, so the difference is exact before the one division.
    delay_hours = (F.unix_micros("received_at") - F.unix_micros("started_at")) / F.lit(3600000000.0)
    rows = (docs.select("source_file", F.col("id").alias("tournament_id"),
                        started.alias("started_at"), "received_at")
            .where(F.col("started_at").isNotNull())
            .distinct())
    return (rows.where(F.col("received_at") > F.col("started_at")
                       + F.make_dt_interval(F.lit(days)))
            .select("source_file", "tournament_id", "started_at", "received_at",
                    delay_hours.alias("delay_hours")))


def ingest_summary(current: DataFrame) -> DataFrame:
    """Per current document: players, non-empty decklists, matches and unloadable matches."""
    bad = F.filter("matches", lambda m: (F.coalesce(F.size(m["match_results"]), F.lit(0)) < 2)
                   | F.get(m["match_results"], 0)["score"].isNull()
                   | F.get(m["match_results"], 1)["score"].isNull())
    return current.select(
        F.col("id").alias("tournament_id"),
        F.coalesce(F.size("players"), F.lit(0)).cast("int").alias("n_players"),
        F.coalesce(F.size(F.filter("players", lambda p: F.coalesce(F.size(p["decklist"]), F.lit(0)) > 0)),
                   F.lit(0)).cast("int").alias("n_decklists"),
        F.coalesce(F.size("matches"), F.lit(0)).cast("int").alias("n_matches"),
        F.coalesce(F.size(bad), F.lit(0)).cast("int").alias("n_bad_matches"))
