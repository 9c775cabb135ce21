"""The deck register over several months. The deliveries are made up for the test."""

from __future__ import annotations

from datetime import date, datetime

from metagame.operators.register import register_all
from tests.small_case import ANT, BEE, CAT, DOCUMENT


def delivery(file, received, tournament, *decks):
    return (file, received, tournament, "Cup", "", "Club", None, "2", [(f"p{i}", "P", "1", None, list(own)) for i, own in enumerate(decks)], [])


def test_numbers_last(spark, tmp_path):
    january = [delivery("a.partial", datetime(2025, 1, 31, 23, 59, 59), "a", [ANT], []), delivery("a", datetime(2025, 1, 31), "a", [BEE, ANT])]
    later = [delivery("b", datetime(2025, 2, 1), "b", [ANT, BEE], [CAT]), delivery("b", datetime(2025, 2, 1), "b", [ANT, BEE], [CAT]), delivery("c", datetime(2025, 4, 1), "c", [CAT], [BEE])]
    path = f"{tmp_path}/register"
    load = lambda rows: {r.deck: (r.deck_number, r.first_month) for r in register_all(spark.createDataFrame(rows, DOCUMENT), path).collect()}
    ant, bee, cat = (f"{c[2]} x{c[3]}" for c in (ANT, BEE, CAT))
    first = load(january)
    assert {deck: month for deck, (_, month) in first.items()} == {ant: date(2025, 1, 1), f"{ant}, {bee}": date(2025, 1, 1)}
    both = load(january + later)
    assert {deck: both[deck] for deck in first} == first
    assert both[cat][1] == date(2025, 2, 1) and both[bee][1] == date(2025, 4, 1) and len(both) == 4
    assert 0 < min(n for n, _ in first.values()) and max(n for n, _ in first.values()) < both[cat][0] < both[bee][0]
    assert len({n for n, _ in first.values()}) == 2
    assert load(later) == both
