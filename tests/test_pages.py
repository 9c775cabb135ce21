"""Crawled-page jobs against a plain-Python DOM reading of the same pages."""

from __future__ import annotations

import os

import pandas as pd
from metagame.plans import jobs
from tests import brute_pages as bp


def _pages(dataset):
    return pd.read_parquet(os.path.join(dataset, "site_pages.parquet"))


def _known(dataset):
    return set(pd.read_parquet(os.path.join(dataset, "tournament_docs.parquet"), columns=["id"]).id)


def _as_plain(v):
    if hasattr(v, "asDict"):
        return {k: _as_plain(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_as_plain(x) for x in v]
    return v


SITE = "https://play.example"
CARD = "https://cards.example/cards"
#: A made-up site of one tournament with markup that is rare but legal: > and single quotes in attributes,
#: nested elements, a card link after the decklist, and a round that is linked twice.
PAGES = {
    "/tournaments/completed?game=POCKET&page=1": """
        <table class="striped completed-tournaments"><tr><th>Name</th></tr>
        <tr data-name="A > B &amp; C" data-date='2025-06-01T10:00:00.000Z' data-organizer="O'Hara" data-format="standard" data-players="3">
        <td><a class='x' href='/tournament/cup/standings'>A</a></td></tr></table>""",
    "/tournament/cup/standings": """
        <table class='striped'><tr><th>Player</th></tr>
        <tr data-name="Ann > all" data-placing="1" data-country='DE'><td><a href="/tournament/cup/player/ann">Ann</a></td><td><a href='/tournament/cup/player/ann/decklist'>list</a></td></tr>
        <tr data-name="Ben"><td><a href="/tournament/cup/player/ben">Ben</a></td><td><a href="/tournament/cup/player/ben/decklist">list</a></td></tr>
        <tr data-name="Cy" data-placing="3"><td><a href="/tournament/cup/player/cy">Cy</a></td></tr></table>""",
    "/tournament/cup/player/ann/decklist": f"""
        <div class="heading">Ann's list</div>
        <div title="a > b" class="main decklist"><div class="cards"><div class='heading'>Pokémon (2)</div>
        <p><a href='{CARD}/A1/1'>2 Ant (A1-1)</a></p><p><a href="/elsewhere">1 Other</a></p></div>
        <div class="cards"><div class="heading">Trainer (1)</div><p><a title=">" href="{CARD}/A2/7">1 Red <b>Card</b></a></p></div></div>
        <div class="advert"><a href="{CARD}/A3/9">1 Not in the deck</a></div>""",
    "/tournament/cup/player/ben/decklist": "<div class='note'>no list</div>",
    "/tournament/cup/pairings": """
        <div class="mini-nav"><a href="?round=0">x</a><a href='/tournament/cup/pairings?round=1'>1</a><a href="/tournament/cup/pairings?round=1">1</a><a href="/tournament/cup/pairings">top</a></div>
        <div class="live-bracket"><div class="round" data-completed="1"><div class="bracket-matches">
        <div class="bracket-match"><div class="live-bracket-player" data-id="ann"><div class="score" data-score="2">2</div></div>
        <div class="live-bracket-player" data-id='cy'><div class='score' data-score='1'>1</div></div></div>
        <div class="bracket-match"><div class="live-bracket-player" data-id="ben"></div><a class="bye">bye</a></div></div></div></div>""",
    "/tournament/cup/pairings?round=1": """
        <div class="pairings"><table data-tournament="cup"><tr><th></th></tr>
        <tr data-completed="1" title="1 > 0"><td class="p1 winner" data-id="ann" data-count="1"></td><td class='p2' data-id="ben" data-count="0"></td></tr>
        <tr data-completed="1"><td class="games p1x" data-id="cy"></td></tr>
        <tr data-completed="0"><td class="p1" data-id="cy" data-count="0"></td><td class="p2" data-id="ann" data-count="0"></td></tr></table></div>""",
}


def test_saved_pages_reach_the_mart(spark, scratch_dir):
    from tests import small_case

    folder = small_case.write(spark, f"{scratch_dir}/saved-crawl-tables")
    at = "timestamp'2025-06-02 00:00:00'"
    site = spark.createDataFrame([(SITE + path, html) for path, html in PAGES.items()], "url string, html string").selectExpr("url", f"{at} AS fetched_at", "200 AS status", "html")
    site.write.mode("append").parquet(f"{folder}/site_pages.parquet")
    got = [tuple(r) for r in jobs.saved_crawl_to_mart(spark, folder).select("deck", "tournament_id", "n_matches", "n_wins", "win_rate", "season", "n_players").collect()]
    # ann beat ben and cy; ben has no decklist, cy none either
    assert got == [("Ant (A1-1) x2, Red Card x1", "cup", 2, 2, 1.0, "A1", 1)]


def test_every_new_tournament_with_decklists_is_collected(spark, dataset):
    known, store = _known(dataset), bp.latest(_pages(dataset))
    parsed = {u: bp.parse(r.html) for u, r in store.items()}
    listed = {tid for u, d in parsed.items() if bp.kind_of(u) == "list" for tid, _, _ in bp.list_rows(d)} - known
    entrants = {tid: [h for h, _, deck in bp.standings(parsed[f"{SITE}/tournament/{tid}/standings"]) if deck]
                for tid in listed if f"{SITE}/tournament/{tid}/standings" in parsed}
    got = {r.id: [p.id for p in r.players] for r in jobs.site_crawl_collect(spark, dataset).collect()}
    assert got and set(got) <= set(entrants)
    assert all(players == entrants[tid] for tid, players in got.items())


def test_new_tournaments_match_dom_reading(spark, dataset):
    stored = _pages(dataset)
    store = bp.latest(stored)
    listed = {}
    for u, r in sorted(store.items(), key=lambda kv: kv[1].fetched_at):
        if bp.kind_of(u) == "list":
            for tid, _, attrs in bp.list_rows(bp.parse(r.html)):
                listed[tid] = attrs
    known = _known(dataset)
    expected = {}
    for tid, a in listed.items():
        if tid in known:
            continue
        n = a.get("data-players")
        expected[tid] = (a.get("data-name"), a.get("data-date"), a.get("data-organizer"),
                         a.get("data-format"), int(n) if n and n.isascii() and n.isdigit() else None)
    got = {r.tournament_id: (r.name, r.date, r.organizer, r.format, r.n_players)
           for r in jobs.new_tournaments(spark, dataset).collect()}
    assert got == expected


def test_list_pages_and_missing_pages(spark, dataset):
    stored = _pages(dataset)
    store = bp.latest(stored)
    docs = {u: bp.parse(r.html) for u, r in store.items()}
    to_come = {}
    wanted = {}
    for u, d in docs.items():
        k = bp.kind_of(u)
        if k == "list":
            pg = bp.pagination(d)
            if pg:
                for p in range(pg[0] + 1, pg[1] + 1):
                    to_come.setdefault(p, []).append(__import__("re").sub(r"([?&]page=)[^&#]*", rf"\g<1>{p}", u))
                    wanted.setdefault(bp.ROOT + f"/tournaments/completed?game=POCKET&page={p}", set()).add("list")
            for _, href, _ in bp.list_rows(d):
                wanted.setdefault(bp.resolve(href), set()).add("standings")
        elif k == "standings":
            tid = __import__("re").search(r"/tournament/([^/?#]+)", u).group(1)
            wanted.setdefault(f"{bp.ROOT}/tournament/{tid}/pairings", set()).add("pairings")
            for _, _, deck in bp.standings(d):
                if deck:
                    wanted.setdefault(deck, set()).add("decklist")
        elif k in ("pairings", "round"):
            for h in bp.round_hrefs(d):
                wanted.setdefault(h, set()).add("round")
    got_to_come = {r.page: r.url for r in jobs.list_pages_to_come(spark, dataset).collect()}
    assert got_to_come == {p: min(urls) for p, urls in to_come.items()}
    stored_keys = {bp.page_key(u) for u in store}
    order = ["list", "standings", "decklist", "pairings", "round"]
    expected = {u: min(kinds, key=order.index) for u, kinds in wanted.items()
                if bp.path_of(u) == "/tournaments/completed" or bp.page_key(u) not in stored_keys}
    got = {r.url: r.kind for r in jobs.missing_pages(spark, dataset).collect()}
    assert got == expected


def test_page_store_keeps_one_page_per_key(spark, dataset):
    stored = _pages(dataset)
    ok = stored[stored.status == 200].copy()
    ok["page_key"] = ok.url.map(bp.page_key)
    ok["is_list"] = ok.url.map(lambda u: bp.path_of(u) == "/tournaments/completed")
    expected = {}
    for key, g in ok.groupby("page_key"):
        t = g.fetched_at.astype("int64")
        g = g.assign(_o=t.where(~g.is_list, -t)).sort_values(["_o", "url", "html"])
        r = g.iloc[0]
        expected[key] = (r.url, r.html)
    got = {r.page_key: (r.url, r.html) for r in jobs.page_store_merge(spark, dataset).collect()}
    assert got == expected
