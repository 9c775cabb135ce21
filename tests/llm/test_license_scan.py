"""License passages against a plain search. The texts are made up for the tests."""

from __future__ import annotations

import random
import re

from metagame.llm.license_scan import Template, scan

NOTICE = "Permission is granted to copy this text, to change it and to give it away, as long as this notice stays with every copy that is made"
TEMPLATES = [Template("open", "open text license"), Template("by", "cc by"), Template("open", NOTICE), Template("none", "")]


def words(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_names_stand_where_a_plain_search_finds_them(spark):
    rng = random.Random(4)
    texts = [None, "", "cc", "CC-BY", "cc by " * 300, "é" * 50_000] + [" ".join(rng.choices(["cc", "by", "open", "text", "license", "Öl", "CC-BY", "OPEN text License."], k=rng.randint(1, 60))) for _ in range(200)]
    rows = [(i % 150 or None, t, 1) for i, t in enumerate(texts)] + [(3, "CC-BY", 1)] * 2  # repeated and missing ids, repeated rows
    found = scan(spark.createDataFrame(rows, "doc_id long, text string, spans long").repartition(3), TEMPLATES).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in found) == sorted((i or 0, t or "") for i, t, _ in rows)
    for r in found:
        own = words(r.text)
        places = [(i, k, i + len(name) - 1) for k, name in enumerate((["open", "text", "license"], ["cc", "by"])) for i in range(len(own)) if own[i:i + len(name)] == name]
        assert r.n_words == len(own)
        assert [(s.first, s.template, s.last) for s in r.spans if s.template < 2] == sorted(places)


def test_notices_are_found_with_changed_words(spark):
    own = NOTICE.split()
    changed = own[:6] + ["whole"] + own[6:15] + own[16:]
    texts = {"exact": "So. " + NOTICE + " End", "changed": "a b c " + " ".join(changed), "half": " ".join(own[:12]), "twice": f"{NOTICE} {NOTICE}", "mixed": " ".join(sorted(own))}
    found = {r.doc_id: [(s.label, s.first, s.last) for s in r.spans] for r in scan(spark.createDataFrame(list(texts.items()), "doc_id string, text string"), TEMPLATES).collect()}
    n = len(words(NOTICE))
    assert found == {"exact": [("open", 1, n)], "changed": [("open", 3, n + 2)], "half": [], "twice": [("open", 0, n - 1), ("open", n, 2 * n - 1)], "mixed": []}


def test_empty_table(spark):
    assert scan(spark.createDataFrame([], "doc_id long, text string"), TEMPLATES).count() == 0
