"""A made-up dataset small enough to work every answer out by hand.

Tournament t1 (season A1): ann and ben both play deck D1; xia plays without a decklist.
Tournament t2 (season A2): ann plays D1, cat plays D2, and dan registered D3 but played no match.
Bo's tournament t3 has cards of unknown sets only, and an unloadable date, player count and match.
"""

from __future__ import annotations

from datetime import date, datetime

CARDS = "https://cards.example/cards"
DOCUMENT = """source_file string, received_at timestamp, id string, name string, date string, organizer string,
    format string, nb_players string,
    players array<struct<id: string, name: string, placing: string, country: string,
                         decklist: array<struct<type: string, url: string, name: string, count: int>>>>,
    matches array<struct<match_results: array<struct<player_id: string, score: int>>>>"""

ANT = ("Pokémon", f"{CARDS}/A1/1", "Ant (A1-1)", 2)
RED, RED_CARD = ("Trainer", f"{CARDS}/A3/5", "Red", 2), ("Trainer", f"{CARDS}/A3/6", "Red Card", 1)
BEE, CAT = ("Pokémon", f"{CARDS}/A2/1", "Bee (A2-1)", 2), ("Pokémon", f"{CARDS}/A2/2", "Cat (A2-2)", 1)
NEW = ("Pokémon", f"{CARDS}/A9/1", "Newt (A9-1)", 2)
D1, D2, D3, D4 = "Ant (A1-1) x2, Red x2, Red Card x1", "Bee (A2-1) x2", "Cat (A2-2) x1", "Newt (A9-1) x2"


def _match(*sides):
    return (list(sides),)


DOCUMENTS = [
    # an early partial version of t1, replaced by the complete one
    ("t1.partial.json", datetime(2025, 1, 1, 12), "t1", "Cup", "2025-01-01T10:00:00.000Z", "Club", "standard", "3", [], []),
    ("t1.json", datetime(2025, 1, 1, 20), "t1", "Cup", "2025-01-01T10:00:00.000Z", "Club", "standard", "3",
     [("ann", "Ann", "1", "DE", [RED_CARD, RED, ANT]), ("ben", "Ben", "2", None, [ANT, RED, RED_CARD])],
     [_match(("ann", 2), ("ben", 0)), _match(("ann", 1), ("ben", 1)), _match(("ann", 2), ("xia", 1))]),
    ("t2.json", datetime(2025, 2, 20), "t2", "Open", "2025-02-01T10:00:00.000Z", "Club", None, "4",
     [("ann", "Ann", "2", "DE", [ANT, RED, RED_CARD]), ("cat", "Cat", "1", "FR", [BEE]), ("dan", "Dan", "-1", "FR", [CAT])],
     [_match(("ann", 0), ("cat", 2)), _match(("ann", 0), ("cat", 2)), _match(("ann", 2), ("cat", 1))]),
    ("t3.json", datetime(2025, 3, 1), "t3", "Odd", "", "Solo", "NOEX", "n/a",
     [("bo", "Bo", "1", None, [NEW]), ("eve", "Eve", "2", None, [])], [_match(("bo", 2)), _match(("bo", None), ("eve", 1))]),
]


def _page(title: str, stage: str, extra: str) -> str:
    return (f'<p class="card-text-title"><a href="#">{title}</a> - Grass - 70 HP</p><p class="card-text-type">Pokémon - {stage}</p>'
            f'<p class="card-text-wrr">Weakness: {extra}<br>Retreat: 1</p>')


PAGES = [
    (f"{CARDS}/A1/1", datetime(2025, 1, 1), 502, "error"),
    (f"{CARDS}/A1/1", datetime(2025, 1, 2), 200, _page("Ant", "Basic", "Fire")),
    (f"{CARDS}/A1/1", datetime(2025, 1, 3), 200, _page("Later Ant", "Basic", "Fire")),
    (f"{CARDS}/A2/1", datetime(2025, 1, 1), 200, _page("Bee", 'Stage 1 - Evolves from <a href="#">Ant</a>', "none")),
    (f"{CARDS}/A2/2", datetime(2025, 1, 1), 200, '<p class="card-text-title"><a href="#">Cat</a></p><p class="card-text-type">Pokémon - Basic</p>'),
    (f"{CARDS}/A1/9", datetime(2025, 1, 1), 200, _page("Unused", "Basic", "Fire")),
    (f"{CARDS}/A9/1", datetime(2025, 1, 1), 200, "no title"),
]
SETS = [(code, i + 1, code, date(2024, 11, 1)) for i, code in enumerate(["P-A", "A1", "A1a", "A2", "A2a", "A2b", "A3"])]


def write(spark, folder: str) -> str:
    """Write the dataset's tables to a folder and return it."""
    for name, rows, schema in (
            ("tournament_docs", DOCUMENTS, DOCUMENT), ("card_pages", PAGES, "url string, fetched_at timestamp, status int, html string"),
            ("site_pages", [], "url string, fetched_at timestamp, status int, html string"),
            ("card_sets", SETS, "set_code string, set_rank int, set_name string, released_on date")):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
