"""Approximate answers within their stated bounds; document export and merges round-trip."""

from __future__ import annotations

import hashlib
import math
import warnings

from pyspark.sql import functions as F

from metagame.operators import approx
from metagame.operators.documents import current_documents_in_place, first_deliveries_in_place, latest_documents, merge_latest
from metagame.operators.privacy import pseudonymize_deck_cards, pseudonymize_matches
from metagame.operators.decks import player_decks, player_records
from metagame.plans import jobs
from metagame.plans.dataset import Dataset
from metagame.plans.reference import reference_sql
from tests import small_case
from tests.compare import assert_same_rows, duckdb_rows


def test_approx_top_cards_within_bounds(spark, dataset):
    cards = Dataset(spark, dataset).deck_cards
    exact = {r.card_url: r.w for r in cards.groupBy("card_url").agg(F.sum("card_count").alias("w")).collect()}
    total = sum(exact.values())
    got = {r.card_url: r.copies for r in jobs.approx_top_cards(spark, dataset).collect()}
    for url, w in exact.items():
        if w > 0.01 * total:
            assert url in got
        if w < 0.005 * total:
            assert url not in got
    for url, c in got.items():
        assert abs(c - exact[url]) <= 0.001 * total


def test_heavy_hitters_bound_with_few_counters(spark):
    # Made-up skewed stream: key k appears 1000 // (k + 1) times; 20 counters for 200 keys.
    rows = [(f"k{k}", 1) for k in range(200) for _ in range(1000 // (k + 1))]
    df = spark.createDataFrame(rows, "key string, w int").repartition(4)
    total = len(rows)
    got = {r.key: r.weight for r in approx.heavy_hitters(df, "key", "w", k=20).collect()}
    for k in range(200):
        true = 1000 // (k + 1)
        est = got.get(f"k{k}", 0.0)
        assert true - total / 21 - 1e-9 <= est <= true


def test_quantiles_within_one_percent_of_rank(spark, dataset):
    got = jobs.deck_win_rate_quantiles(spark, dataset).collect()
    filtered = jobs.filtered_deck_results(spark, dataset).select("season", "win_rate").collect()
    by_season = {}
    for r in filtered:
        by_season.setdefault(r.season, []).append(r.win_rate)
    for r in got:
        values = sorted(by_season[r.season])
        assert r["count"] == len(values)
        target = math.ceil(r.q * len(values))
        lo = max(1, math.floor(target - 0.01 * len(values)))
        hi = min(len(values), math.ceil(target + 0.01 * len(values)))
        assert r.value in values[lo - 1:hi]


def test_approx_kpis_within_five_percent(spark, dataset):
    exact = jobs.kpis(spark, dataset).first()
    est = jobs.approx_kpis(spark, dataset).first()
    for field in ("n_decks", "n_cards", "n_tournaments"):
        assert abs(est[field] - exact[field]) <= 0.05 * exact[field]


def test_document_export_round_trip(spark, dataset):
    got = jobs.document_export(spark, dataset)
    sql = reference_sql("latest_documents").replace(
        "SELECT id, source_file, received_at, CAST(coalesce(len(matches), 0) AS INTEGER) AS n_matches",
        "SELECT id, name, date, organizer, format, nb_players, players, matches")
    cols, expected = duckdb_rows(dataset, sql)
    assert got.columns == cols
    assert_same_rows(got.collect(), expected, "export")


def test_merge_is_idempotent_and_order_free(spark, small_dataset):
    docs = Dataset(spark, small_dataset).docs
    early = docs.where(F.col("received_at") < F.lit("2025-03-01"))
    late = docs.where(F.col("received_at") >= F.lit("2025-03-01"))
    full = latest_documents(docs)
    one = merge_latest(latest_documents(early), latest_documents(late))
    other = merge_latest(latest_documents(late), latest_documents(early))
    again = merge_latest(full, full)
    key = ["id", "source_file", "received_at", "n_matches"]
    expected = full.select(*key).collect()
    for df in (one, other, again):
        assert_same_rows(df.select(*key).collect(), expected, "merge")


def test_pseudonyms_keep_every_aggregate(spark, small_dataset):
    ds = Dataset(spark, small_dataset)
    salt = "made-up-salt"
    plain = player_records(ds.matches).groupBy("n_matches", "n_wins", "n_draws").count().collect()
    hidden = player_records(pseudonymize_matches(ds.matches, salt)).groupBy(
        "n_matches", "n_wins", "n_draws").count().collect()
    assert_same_rows(hidden, plain, "records")
    decks = player_decks(pseudonymize_deck_cards(ds.deck_cards, salt))
    assert decks.select("player_id").where(F.length("player_id") != 64).count() == 0
    assert_same_rows(decks.select("tournament_id", "deck").collect(),
                     player_decks(ds.deck_cards).select("tournament_id", "deck").collect(), "decks")


def test_handles_are_hashed_with_the_salt_and_a_missing_one_is_told(spark, scratch_dir):
    folder = small_case.write(spark, f"{scratch_dir}/salted-tables")
    plain = {r.player1 for r in jobs.stage_matches(spark, folder).collect()}
    for salt, used in (("made-up-salt", "made-up-salt"), (None, "metagame")):
        with warnings.catch_warnings(record=True) as told:
            warnings.simplefilter("always")
            got = {r.player1 for r in jobs.pseudonymize_players(spark, folder, salt).collect()}
        assert got == {hashlib.sha256((used + p).encode()).hexdigest() for p in plain}
        assert any("spark.metagame.salt" in str(w.message) for w in told) == (salt is None)


def test_dashboard_refresh_equals_each_answer(spark, small_dataset):
    summary = {r.answer: r for r in jobs.metagame_dashboard(spark, small_dataset).collect()}
    for name in ("kpis", "season_options", "top_decks", "deck_season_points", "deck_trend",
                 "top_cards_per_set"):
        written = spark.read.parquet(summary[name].path)
        expected = getattr(jobs, name)(spark, small_dataset)
        assert written.columns == expected.columns
        assert summary[name].n_rows == written.count()
        assert_same_rows(written.collect(), expected.collect(), name)


def test_documents_delivered_once_stay_in_place(spark):
    # Made-up deliveries: a comes twice, b as two copies of one file, the others once.
    rows = [("a", "a.partial.json", 1), ("a", "a.json", 2), ("b", "b.json", 1), ("b", "b.json", 1)] + [(f"c{i}", f"c{i}.json", 1) for i in range(20)]
    docs = spark.createDataFrame(rows, "id string, source_file string, received_at int").repartition(4).checkpoint()
    place = F.spark_partition_id().alias("place")
    before = {r.id: r.place for r in docs.select("id", place).collect()}
    got = current_documents_in_place(docs)
    assert sorted(map(tuple, got.collect())) == sorted({*rows[1:]})
    assert all(r.place == before[r.id] for r in got.select("id", place).collect() if r.id.startswith("c"))


def test_streams_leave_documents_delivered_once_in_place(spark):
    # Made-up deliveries: a comes twice, the others once.
    rows = [("a", "a.partial.json", 1), ("a", "a.json", 2)] + [(f"c{i}", f"c{i}.json", 1) for i in range(20)]
    docs = spark.createDataFrame(rows, "id string, source_file string, received_at int").repartition(4).checkpoint()
    place = F.spark_partition_id().alias("place")
    before = {r.id: r.place for r in docs.select("id", place).collect()}
    got = first_deliveries_in_place(docs)
    assert sorted(map(tuple, got.collect())) == sorted({rows[0], *rows[2:]})
    assert all(r.place == before[r.id] for r in got.select("id", place).collect() if r.id.startswith("c"))
