"""Strict loading worked out by hand. The deliveries, most of them damaged, are made up for the test."""

from __future__ import annotations

from datetime import datetime

from metagame.operators import strict
from metagame.plans import jobs
from metagame.sources.snapshots import latest_snapshot
from tests.small_case import ANT, DOCUMENT, RED

GOOD = "2025-01-01T10:00:00.000Z"


def delivery(file, hour, tournament, date=GOOD, players="2", lines=(ANT,), scores=((2, 1),)):
    entrants = None if lines is None else [("ann", "Ann", "1", None, list(lines)), ("ben", "Ben", "2", None, None)]
    matches = None if scores is None else [([(f"p{i}", s) for i, s in enumerate(own)],) for own in scores]
    return (file, datetime(2025, 1, 2, hour), tournament, "Cup", date, "Club", None, players, entrants, matches)


def test_a_faulty_delivery_is_refused_whole(spark, tmp_path):
    uncounted = (*RED[:3], None)
    rows = [
        delivery("a1", 1, "a", lines=(ANT, RED), scores=((2, 0), (1,), (1, 1))),
        delivery("a1", 1, "a", lines=(ANT, RED), scores=((2, 0), (1,), (1, 1))),  # a copy is no further delivery
        delivery("a2", 2, "a", scores=((2, 0), (None, 1), (1, None), (None,))),
        delivery("a3", 3, "a", lines=(ANT, uncounted), players="n/a"),
        delivery("b1", 1, "b"),
        delivery("b2", 1, "b", lines=(ANT, ANT), scores=((1, 0, None), (3, 0))),  # as early as b1, and the greater name
        delivery("c1", 1, "c", date=GOOD + "\n"), delivery("c2", 2, "c", players="12\n"),
        delivery("d1", 1, "d", lines=None, scores=None),
    ]
    folder = str(tmp_path)
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{folder}/tournament_docs.parquet")
    spark.createDataFrame([], "url string, fetched_at timestamp, status int, html string").write.parquet(f"{folder}/card_pages.parquet")
    assert jobs.strict_tables(spark, folder) == {}
    assert {tuple(r) for r in jobs.strict_document_load(spark, folder).collect()} == {
        ("a", "a1", 3, 2, 2, 2), ("b", "b2", 2, 0, 2, 2), ("c", None, 2, 2, 0, 0), ("d", "d1", 1, 0, 0, 0)}
    stored = jobs.strict_tables(spark, folder)
    assert {r.tournament_id for r in stored["tournaments"].collect()} == {"a", "b", "d"}
    assert sorted((r.tournament_id, r.card_name) for r in stored["deck_cards"].collect()) == [("a", ANT[2]), ("a", "Red"), ("b", ANT[2]), ("b", ANT[2])]
    assert sorted((r.tournament_id, r.match_seq, r.score1) for r in stored["matches"].collect()) == [("a", 1, 2), ("a", 3, 1), ("b", 1, 1), ("b", 2, 3)]
    refused = latest_snapshot(spark, f"{jobs.warehouse_dir(spark)}/strict/{jobs._dataset_tag(folder)}", "refused_deliveries")
    assert {tuple(r) for r in refused.collect()} == {
        ("a2", "a", "null_score", 2), ("a2", "a", "null_score", 3), ("a3", "a", "bad_player_count", None), ("a3", "a", "null_count", 2),
        ("c1", "c", "bad_date", None), ("c2", "c", "bad_player_count", None)}


def test_documents_are_not_moved_to_leave_some_out(spark, capsys):
    rows = [delivery("a1", 1, "a"), delivery("a1", 1, "a"), delivery("a2", 2, "a", players="n/a"), delivery("b1", 1, "b"), delivery("b2", 2, "b"), delivery("c1", 1, "c", date="")]
    docs = spark.createDataFrame(rows, DOCUMENT)
    checked = strict.checked_deliveries(docs).checkpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the deliveries were too many to broadcast
    try:
        kept = strict.kept_deliveries(docs, checked, strict.load_summary(checked).checkpoint())
        assert sorted(r.source_file for r in kept.collect()) == ["a1", "a1", "b2"]
        kept.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
