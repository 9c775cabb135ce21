"""The ready jobs over a folder of tables, column by column against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from metagame.llm import queries

TEXTS = [None, "", " \n", "Rain on the hill.", "Rain on the hill.", "é 日本 🎉", "one two three four five six seven", "word " * 3_000]
SOURCES = ["web", "web", "books", None, "web", "news", "web", "a,b"]
DOCUMENTS = [(None if i % 11 == 0 else i, TEXTS[i % 8], "en", SOURCES[i * 5 % 8]) for i in range(240)] + [(7, TEXTS[7], "en", "web")] * 2
URLS = [None, "", "no scheme", "http://A.Example.NET/en/x?q", "https://example.net/de/", "https://net", "https://x.net/", "ftp://example.com/de/a#b", "https://example.com/en/",
        "https://sub.org/fr/", "https://planet/", "https://example.net?/en/", "a://b://c.net/"]
RULES = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}


def write(spark, folder: str, documents: list, urls: list) -> str:
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write(spark, str(tmp_path_factory.mktemp("jobs") / "odd"), DOCUMENTS, URLS * 2)


def test_token_counts(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = {t: len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS}
    got = queries.document_token_counts(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert Counter(map(tuple, got)) == Counter((d, len((t or "").encode()), tokens[t], tokens[t] > 2048) for d, t, _, _ in DOCUMENTS)
    assert any(r["over_limit"] for r in got)


def test_shards(spark, folder):
    got = queries.document_shards(spark, folder).collect()
    text = lambda t: (t or "").encode()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"], r["source"]) for r in got) == Counter((d, len(text(t)) + 1, zlib.crc32(text(t)), s) for d, t, _, s in DOCUMENTS)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(8)) and all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {(r["law"], r["grown_shard"]) for r in got} == {("rows", None)}


def test_mixture(spark, folder):
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    whole = Counter()
    for _, text, _, source in DOCUMENTS:
        whole[source] += size(text)
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(whole, key=lambda s: (s is None, s or "")))}
    left, open_, target = sum(whole.values()), set(whole), {}
    while full := {s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > 3 * whole[s]}:
        target |= {s: 3 * whole[s] for s in full}
        open_, left = open_ - full, left - sum(target[s] for s in full)
    target |= {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
    got = queries.source_mixture(spark, folder).collect()
    assert Counter((r["doc_id"], r["size"], r["source"]) for r in got) == Counter((d, size(t), s) for d, t, _, s in DOCUMENTS)
    taken = Counter()
    for r in got:
        assert r["source_size"] == whole[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
        assert r["taken"] <= 3 * r["size"] and (r["size"] == 0 or r["taken"] % r["size"] == 0)
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 3_000 for s in whole)  # the longest document


def test_url_verdicts(spark, folder):
    want = []
    for page, url in enumerate(URLS * 2):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path, host = re.split("[?#]", rest[len(host):])[0], host.lower()
        fits = [(len(h + p), v, h + p) for (h, p), v in RULES.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, verdict, rule = max(fits, default=(0, "allow", None))
        want.append((page, host, path, rule, verdict))
    assert sorted(map(tuple, queries.url_verdicts(spark, folder).collect())) == want
    assert {w[3] for w in want} > {"net/", "example.net/en/", "example.com/de/", "org/fr/"}


def test_empty_tables_give_no_rows(spark, tmp_path):
    empty = write(spark, str(tmp_path / "empty"), [], [])
    for job in (queries.document_token_counts, queries.document_shards, queries.near_duplicate_groups, queries.source_mixture, queries.url_verdicts):
        assert job(spark, empty).collect() == []
