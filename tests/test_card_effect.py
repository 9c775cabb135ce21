"""Card weights solve their equations. The matches are made up for the test."""

from __future__ import annotations

import random
from math import log

import pytest

from metagame.operators.card_effect import card_win_effect

DECKS = [["a", "b", "staple"], ["a", "c", "staple"], ["b", "c", "d", "staple"], ["d", "staple"]]


def test_weights_balance_scores(spark):
    rng = random.Random(7)
    seasons, decks, matches = [], [], []
    for t, season in enumerate(["S1", "S2", None, "S1"]):
        seasons.append((f"t{t}", season))
        decks += [(f"t{t}", f"p{i}", names) for i, names in enumerate(DECKS)]
        for _ in range(60):
            one, two = rng.sample(range(5), 2)  # p4 has no deck
            matches.append((f"t{t}", f"p{one}", f"p{two}", rng.choice([f"p{min(one, two)}", f"p{one}", f"p{two}", None])))

    def solve(matches):
        found = card_win_effect(spark.createDataFrame(matches, "tournament_id string, player1 string, player2 string, winner string"),
                                spark.createDataFrame(decks, "tournament_id string, player_id string, names array<string>"),
                                spark.createDataFrame(seasons, "tournament_id string, season string"))
        return {(r.season, r.card_name): (r.n_matches, r.weight) for r in found.collect()}

    found = solve(matches)
    assert {season for season, _ in found} == {"S1", "S2"} and found["S1", "staple"] == (0, 1.0)
    label, names = dict(seasons), {(t, p): set(n) for t, p, n in decks}
    for (season, card), (n_matches, weight) in found.items():
        missing, n = -log(weight), 0
        for t, one, two, winner in matches:
            if label[t] != season or "p4" in (one, two):
                continue
            strength = []
            for player in (one, two):
                strength.append(1.0)
                for c in names[t, player]:
                    strength[-1] *= found[season, c][1]
            side = (card in names[t, one]) - (card in names[t, two])
            score = 0.5 if winner is None else float(winner == one)
            missing += side * (score - strength[0] / sum(strength))
            n += side != 0
        assert n == n_matches and missing == pytest.approx(0, abs=1e-3)  # at the best weights the sum's slope is 0
    turned = solve([(t, two, one, winner) for t, one, two, winner in matches])
    assert {k: v[0] for k, v in turned.items()} == {k: v[0] for k, v in found.items()}
    assert [turned[k][1] for k in found] == pytest.approx([v[1] for v in found.values()], rel=1e-3)
    assert solve([]) == {}


@pytest.mark.parametrize("winner", ["ann", "ben"])
def test_single_result(spark, winner):
    """One match decides: the winner's card has weight w and the loser's 1 / w, where log w = 1 - w^2 / (w^2 + 1)."""
    found = card_win_effect(spark.createDataFrame([("t", "ann", "ben", winner)], "tournament_id string, player1 string, player2 string, winner string"),
                            spark.createDataFrame([("t", "ann", ["a"]), ("t", "ben", ["b"])], "tournament_id string, player_id string, names array<string>"),
                            spark.createDataFrame([("t", "S1")], "tournament_id string, season string")).collect()
    weights = {r.card_name: r.weight for r in found}
    best = weights["a" if winner == "ann" else "b"]
    assert weights["a"] * weights["b"] == pytest.approx(1, rel=1e-3)
    assert log(best) == pytest.approx(1 / (best ** 2 + 1), abs=1e-3) and best > 1
