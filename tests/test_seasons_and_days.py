"""Card timelines, card packages, season choices and the mart's history against plain counting. The series are made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from metagame.operators.timeline import level_starts
from metagame.plans import jobs
from metagame.plans.dataset import Dataset
from tests import small_case
from tests.compare import assert_same_rows


def cost(used, decks, starts, penalty):
    """The cost of a cut, straight from its definition."""
    total = 0
    for begin, end in zip(starts, [*starts[1:], len(used)]):
        x, n = sum(used[begin:end]), sum(decks[begin:end])
        total += penalty - sum(k * log(k / n) for k in (x, n - x) if k)
    return total


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(5)
    for n in range(1, 11):
        decks = rng.integers(1, 40, n)
        used = rng.binomial(decks, rng.choice([0, 0.1, 0.6, 1], n))
        for penalty in (0.5, 3, 10):
            cuts = [[0, *c] for size in range(n) for c in combinations(range(1, n), size)]
            best = min(cost(used, decks, c, penalty) for c in cuts)
            assert cost(used, decks, level_starts(used, decks, penalty), penalty) == pytest.approx(best)


def test_planted_turns_are_found():
    decks = np.full(90, 200)
    share = np.repeat([0.1, 0.5, 0.02], 30)
    assert level_starts(np.random.default_rng(1).binomial(decks, share), decks, 10) == [0, 30, 60]
    assert level_starts(np.random.default_rng(2).binomial(decks, 0.3), decks, 10) == [0]


@pytest.fixture(scope="module")
def entries(spark, small_dataset):
    """Each player's deck with season, day and record, as plain rows."""
    ds = Dataset(spark, small_dataset)
    days = ds.tournaments.select("tournament_id", F.to_date("started_at").alias("day"))
    return (ds.named_decks.join(ds.seasons, "tournament_id", "left").join(days, "tournament_id", "left")
            .join(ds.player_records, ["tournament_id", "player_id"], "left").fillna(0, ["n_matches", "n_wins"]).collect())


def test_timeline_counts(spark, small_dataset, entries):
    rows = jobs.card_timeline(spark, small_dataset).collect()
    dated = [e for e in entries if e.day]
    per_day, played = Counter(e.day for e in dated), defaultdict(lambda: [0, 0, 0])
    for e in dated:
        for name in e.names:
            for i, value in enumerate((1, e.n_matches, e.n_wins)):
                played[name, e.day][i] += value
    first = {name: min(day for other, day in played if other == name) for name, _ in played}
    expected = []
    for name, begin in first.items():
        for day in per_day:
            if day >= begin:
                k, m, w = played.get((name, day), (0, 0, 0))
                expected.append((name, day, k, k / per_day[day], m, w, w / m if m else None))
    assert_same_rows([tuple(r)[:7] for r in rows], expected)
    series = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.day):
        series[r.card_name].append(r)
    for own in series.values():
        assert not own[0].turning_point
        starts = [0] + [i for i, r in enumerate(own) if r.turning_point]
        for begin, end in zip(starts, [*starts[1:], len(own)]):
            level = sum(r.n_decks for r in own[begin:end]) / sum(per_day[r.day] for r in own[begin:end])
            assert all(r.level == pytest.approx(level) for r in own[begin:end])


def test_packages_equal_all_closed_sets(spark, small_dataset, entries):
    share, expected = 0.15, []
    for season in {e.season for e in entries if e.season}:
        decks = [e for e in entries if e.season == season]
        holders = defaultdict(list)
        for e in decks:
            for size in range(3, len(e.names) + 1):
                for cards in combinations(e.names, size):
                    holders[cards].append(e)
        for cards, own in holders.items():
            if len(own) >= share * len(decks) and set.intersection(*(set(e.names) for e in own)) == set(cards):
                m, w = sum(e.n_matches for e in own), sum(e.n_wins for e in own)
                expected.append((season, ", ".join(cards), len(cards), len(own), len(own) / len(decks), m, w, w / m if m else None))
    assert expected
    assert_same_rows(jobs.card_packages(spark, small_dataset, share).collect(), expected)


def test_choices_count_shared_things_once(spark, small_dataset, entries):
    rows = {r.seasons: r for r in jobs.season_choice_counts(spark, small_dataset).collect()}
    ranks = sorted({(e.season_rank, e.season) for e in entries if e.season})
    assert len(rows) == 2 ** len(ranks) - 1
    for size in range(1, len(ranks) + 1):
        for choice in combinations(ranks, size):
            own = [e for e in entries if (e.season_rank, e.season) in choice]
            found = rows[", ".join(season for _, season in choice)]
            assert found.n_tournaments == len({e.tournament_id for e in own})
            exact = [len({e.player_id for e in own}), len({e.deck for e in own}), len({n for e in own for n in e.names})]
            assert [found.n_players, found.n_decks, found.n_cards] == pytest.approx(exact, rel=0.05)


def test_history_gives_every_earlier_state(spark, tmp_path):
    def delivery(file, received, *players):
        return (file, received, "t9", "Cup", "", "Club", None, "2", [(f"p{i}", "P", "1", None, [card]) for i, card in enumerate(players)], [])

    two, one, bee = small_case.ANT, (*small_case.ANT[:3], 1), small_case.BEE
    days = [datetime(2025, 4, d) for d in range(1, 7)]
    # The deck of two stays through the second delivery, vanishes with the third and comes back. Of the last two, which
    # arrive together, the greater file counts; its newer card gives the tournament another season.
    extra = [delivery("a", days[0], two), delivery("b", days[1], two, one), delivery("b", days[1], two, one), delivery("c", days[2], one),
             delivery("d", days[3], two), delivery("e", days[4], one, one), delivery("f", days[4], two, bee)]
    folder = small_case.write(spark, str(tmp_path))
    spark.createDataFrame(extra, small_case.DOCUMENT).coalesce(1).write.mode("append").parquet(f"{folder}/tournament_docs.parquet")
    periods = jobs.deck_results_history(spark, folder).collect()
    assert {(r.deck, r.valid_from, r.valid_to) for r in periods if r.tournament_id == "t9"} == {
        ("Ant (A1-1) x2", days[0], days[2]), ("Ant (A1-1) x1", days[1], days[3]), ("Ant (A1-1) x2", days[3], days[4]),
        ("Ant (A1-1) x2", days[4], None), (small_case.D2, days[4], None)}
    for time in [datetime(2025, 1, 1, 12), datetime(2025, 1, 1, 20), *days]:
        ds = Dataset(spark, folder)
        ds.docs = ds.docs.where(F.col("received_at") <= F.lit(time))
        state = [(r.deck, r.tournament_id, *tuple(r)[4:]) for r in periods if r.valid_from <= time and (r.valid_to is None or r.valid_to > time)]
        assert_same_rows(state, ds.deck_results.collect(), str(time))
