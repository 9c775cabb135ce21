"""Plan checks: the marts stay in the JVM, card lookups are broadcast, scans are pruned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from metagame.operators import staging
from metagame.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["filtered_deck_results", "player_decks", "season_card_usage",
                                  "counter_picks", "top_decks", "card_usage_share"])
def test_no_python_in_mart_plans(spark, small_dataset, name):
    # The only Python step allowed is decoding character references of parsed card pages.
    plan = _plan(getattr(jobs, name)(spark, small_dataset))
    python_steps = [line for line in plan.splitlines() if "EvalPython" in line or "InPandas" in line]
    assert all("ArrowEvalPython [html_unescape" in line for line in python_steps), python_steps


def test_card_lookups_are_not_shuffled_on_the_card(spark, small_dataset):
    plan = _plan(jobs.tournament_seasons(spark, small_dataset))
    # The deck lines meet the catalog in a broadcast join, never in a join shuffled on the card.
    assert "BroadcastHashJoin [card_url" in plan
    assert "SortMergeJoin [card_url" not in plan


def test_document_scans_read_only_needed_columns(spark, small_dataset):
    plan = _plan(jobs.player_records(spark, small_dataset))
    assert "players" not in plan


@pytest.mark.parametrize("name", ["stage_deck_cards", "stage_matches"])
def test_documents_are_flattened_where_they_are_read(spark, name):
    # Made-up documents, each delivered once, in four partitions.
    deck = [("Trainer", "https://cards.example/cards/A1/1", "Red", 2)]
    rows = [(f"t{i}", f"t{i}.json", i, [("ann", deck), ("ben", deck)], [([("ann", 2), ("ben", 1)],)]) for i in range(12)]
    docs = spark.createDataFrame(rows, "id string, source_file string, received_at int, players array<struct<id string, decklist array<struct<type string, url string, name string, count int>>>>,"
                                       "matches array<struct<match_results array<struct<player_id string, score int>>>>").repartition(4).checkpoint()
    place = F.spark_partition_id().alias("place")
    before = {r.id: r.place for r in docs.select("id", place).collect()}
    after = {r.tournament_id: r.place for r in getattr(staging, name)(docs).select("tournament_id", place).collect()}
    assert after == before


@pytest.mark.parametrize("name", ["counter_picks", "card_counter_picks"])
def test_matches_meet_keys_of_decks(spark, small_dataset, name):
    # Deck strings are long: what is moved to meet by tournament holds their keys instead.
    lines = getattr(jobs, name)(spark, small_dataset)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    moved = [lines[i + 1] for i, line in enumerate(lines) if "RepartitionByExpression [tournament_id" in line]
    assert any("md5" in row for row in moved)
    assert all("md5" in row for row in moved if "array_join" in row)
