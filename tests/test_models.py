"""Graph, rating and learning jobs against brute-force versions and held-out data."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metagame.operators import graph
from metagame.operators.graph import deck_items
from metagame.plans import jobs
from metagame.plans.dataset import Dataset


def test_connected_components_against_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(250)] + [(1000 + i, 1001 + i) for i in range(40)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    nodes = {u for e in edges for u in e if e[0] != e[1]}
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    expected = {n: min(members) for members in comp.values() for n in members}
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert {n: c for n, c in got.items() if n in nodes} == expected


def test_near_duplicate_decks_against_all_pairs(spark, small_dataset):
    got = {r.deck: (r.family, r.family_size, r.n_players)
           for r in jobs.near_duplicate_decks(spark, small_dataset).collect()}
    items, players = {}, collections.Counter()
    for r in deck_items(Dataset(spark, small_dataset).deck_cards).collect():
        items[r.deck] = collections.Counter(r["items"])
        players[r.deck] += 1
    decks = sorted(items)
    parent = {d: d for d in decks}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a in enumerate(decks):
        for b in decks[i + 1:]:
            diff = (items[a] - items[b]) + (items[b] - items[a])
            if sum(diff.values()) <= 2:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    fams = collections.defaultdict(list)
    for d in decks:
        fams[find(d)].append(d)
    expected = {d: (min(m), len(m), players[d]) for m in fams.values() for d in m}
    assert got == expected


def test_near_duplicate_links_small_edits_only(spark):
    # Made-up decklists: A and B differ by one substitution, B and C by one extra line,
    # D is far from all of them.
    rows = []
    for player, lines in {
        "a": [("Alpha", 2), ("Beta", 2), ("Gamma", 1)],
        "b": [("Alpha", 2), ("Beta", 2), ("Delta", 1)],
        "c": [("Alpha", 2), ("Beta", 2), ("Delta", 1), ("Omega", 1)],
        "d": [("Zed", 2), ("Yak", 2), ("Xen", 2)],
    }.items():
        rows += [("t1", player, name, count) for name, count in lines]
    cards = spark.createDataFrame(rows, "tournament_id string, player_id string, card_name string, card_count int")
    got = {r.deck: (r.family, r.family_size) for r in graph.near_duplicate_decks(cards).collect()}
    family_abc = "Alpha x2, Beta x2, Delta x1"
    assert got["Alpha x2, Beta x2, Gamma x1"] == (family_abc, 3)
    assert got["Alpha x2, Beta x2, Delta x1, Omega x1"] == (family_abc, 3)
    assert got["Xen x2, Yak x2, Zed x2"] == ("Xen x2, Yak x2, Zed x2", 1)


@pytest.mark.parametrize("max_matches", [1_000_000, 700])
def test_elo_matches_sequential_replay(spark, small_dataset, max_matches):
    ds = Dataset(spark, small_dataset)
    games = (ds.matches.join(ds.tournaments.select("tournament_id", "started_at"), "tournament_id")
             .orderBy("started_at", "tournament_id", "match_seq").collect())
    rating, count = collections.defaultdict(lambda: 1500.0), collections.Counter()
    for g in games:
        count[g.player1] += 1
        count[g.player2] += 1
        if g.player1 == g.player2:
            continue
        s = 0.5 if g.winner is None else (1.0 if g.winner == g.player1 else 0.0)
        ra, rb = rating[g.player1], rating[g.player2]
        ea = 1 / (1 + 10 ** ((rb - ra) / 400))
        rating[g.player1] = ra + 32 * (s - ea)
        rating[g.player2] = rb + 32 * ((1 - s) - (1 - ea))
    got = {r.player_id: (r.rating, r.n_matches)
           for r in jobs.player_elo_ratings(spark, small_dataset, max_matches=max_matches).collect()}
    assert set(got) == set(count)
    for p, (r, n) in got.items():
        assert n == count[p]
        assert math.isclose(r, rating[p], abs_tol=1e-9), p


def test_archetype_shares_sum_to_one_per_season(spark, small_dataset):
    rows = jobs.archetype_season_share(spark, small_dataset, k=3).collect()
    totals = collections.defaultdict(float)
    players = collections.Counter()
    for r in rows:
        totals[r.season] += r.share
        players[r.season] += r.n_players
    expected = {r.season: r.n for r in
                jobs.deck_popularity_share(spark, small_dataset).groupBy("season")
                .agg(F.sum("n_players").alias("n")).collect()}
    assert dict(players) == expected
    assert all(abs(t - 1.0) < 1e-9 for t in totals.values())


def test_rating_history_ends_at_final_ratings(spark, small_dataset):
    ds = Dataset(spark, small_dataset)
    games = (ds.matches.join(ds.tournaments.select("tournament_id", "started_at"), "tournament_id")
             .orderBy("started_at", "tournament_id", "match_seq").collect())
    rating, count, after = collections.defaultdict(lambda: 1500.0), collections.Counter(), {}
    for g in games:
        count[g.player1] += 1
        count[g.player2] += 1
        if g.player1 != g.player2:
            s = 0.5 if g.winner is None else (1.0 if g.winner == g.player1 else 0.0)
            ra, rb = rating[g.player1], rating[g.player2]
            ea = 1 / (1 + 10 ** ((rb - ra) / 400))
            rating[g.player1] = ra + 32 * (s - ea)
            rating[g.player2] = rb + 32 * ((1 - s) - (1 - ea))
        for p in (g.player1, g.player2):
            after[(p, g.tournament_id)] = (rating[p], count[p])
    got = {(r.player_id, r.tournament_id): (r.rating, r.n_matches)
           for r in jobs.player_rating_history(spark, small_dataset, max_matches=700).collect()}
    assert set(got) == set(after)
    for key, (r, n) in got.items():
        assert n == after[key][1] and math.isclose(r, after[key][0], abs_tol=1e-9), key
