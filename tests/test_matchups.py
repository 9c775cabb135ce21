"""Deck strengths, the matchup matrix and best mixes against sums worked out by hand and plain NumPy. The decks are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from metagame.operators import insights
from metagame.plans import jobs
from metagame.plans.dataset import Dataset
from tests import small_case
from tests.small_case import D1, D2

PAIRS = "season string, pick string, opponent string, n_matches long, n_wins long, n_draws long, win_rate double"


def both(season, a, b, wins, losses, draws=0):
    n = wins + losses + draws
    return [(season, a, b, n, wins, draws, wins / n), (season, b, a, n, losses, draws, losses / n)]


def test_small_season_by_hand(spark, tmp_path):
    folder = small_case.write(spark, str(tmp_path))
    rows = {(r.season, r.deck, r.opponent): tuple(r)[3:7] for r in jobs.deck_matchup_matrix(spark, folder).collect()}
    # In A1, ann and ben play a draw and a win with the same deck; in A2, D1 meets D2 three times and wins once.
    assert rows == {("A1", D1, D1): (4, 1, 2, 0.25), ("A2", D1, D2): (3, 1, 0, 1 / 3), ("A2", D2, D1): (3, 2, 0, 2 / 3)}
    mix = {(r.season, r.deck): r for r in jobs.best_deck_mix(spark, folder).collect()}
    assert mix.keys() == {("A1", D1), ("A2", D1), ("A2", D2)}
    assert (mix["A2", D1].field_share, mix["A2", D1].field_score) == pytest.approx((0.5, 0.45))  # (0.5 + 2 / 5) / 2
    assert mix["A2", D2].mix_share > 0.98  # the better of two decks is the best mix


def test_matchups_are_counted_by_deck_keys(spark, tmp_path):
    ds = Dataset(spark, small_case.write(spark, str(tmp_path)))
    keyed = insights.keyed_counter_picks(ds.matches, insights.by_deck_key(ds.player_decks), ds.seasons)
    assert {len(key) for r in keyed.collect() for key in (r.pick, r.opponent)} == {16}
    named = insights.name_decks(keyed, ds.player_decks, "pick", "opponent").select("season", "pick", "opponent", "n_matches")
    assert {tuple(r) for r in named.collect()} == {tuple(r)[:4] for r in insights.counter_picks(ds.matches, ds.player_decks, ds.seasons, min_matches=1).collect()}
    pairs = insights.deck_pair_results(ds.matches, insights.by_deck_key(ds.player_decks)).collect()
    assert pairs and {len(key) for r in pairs for key in (r.deck, r.opponent)} == {16}
