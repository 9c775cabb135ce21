"""Operators on training text against brute force, the libraries' own answers, round trips and held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from metagame.llm import fingerprints, jaccard_join, language, mixture, phrase_index, queries, sharding, token_counts, token_store, toxicity, url_filter

TEXTS = "doc_id long, text string"
ODD = [None, "", " ", "\n\t", "a", "A b", "éß 日本 🎉", "x" * 70_000, "same words here again and again", "same words here again and again", "\x00\x1c \x85"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def invented(n: int, seed: int = 3) -> list[str | None]:
    """Texts from few words, with near copies, exact copies, and odd ones."""
    rng = random.Random(seed)
    out = list(ODD)
    while len(out) < n:
        if rng.random() < 0.5 and len(out) > len(ODD):
            own = (rng.choice(out[len(ODD):]) or "").split(" ")
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = rng.choice("abcdefgh")
        else:
            own = [rng.choice(["the", "of", "Rain", "sun,", "sea", "hill", "é", "12"]) for _ in range(rng.randint(1, 80))]
        out.append(" ".join(own))
    return out


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return invented(160)


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), TEXTS).repartition(5)


@pytest.mark.parametrize("long,block", [(64, 256), (3, 2)])
def test_similar_groups_equal_all_pairs(spark, texts, monkeypatch, long, block):
    monkeypatch.setattr(jaccard_join, "LONG", long)
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    sets = []
    for text in texts:
        own = words(text)
        sets.append({tuple(own[i:i + 5]) for i in range(len(own) - 4)} if len(own) >= 5 else {tuple(own)} if own else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                x, y = group[a], group[b]
                group = [min(x, y) if g in (x, y) else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_groups(table(spark, texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(texts) - 20


def test_a_line_of_many_long_texts_is_common(spark):
    # Made-up texts of 600 KB, of which a few are handled at once, with one line in common.
    line = "all of these long texts share this one line"
    own = [" ".join([line, *(f"w{i}x{j}" for j in range(60_000))]) for i in range(24)]
    found = jaccard_join._described(spark.createDataFrame(list(enumerate(own)), TEXTS).coalesce(1), 5)
    common = [c for r in found.collect() for c in r["common"]]
    assert found.count() == 24 and len(common) == 5 and all(c["n"] >= 5 for c in common)


def test_passages_equal_a_scan(spark, texts):
    items = [("i1", texts[20]), ("i2", "sun, sea"), ("i3", None), ("i1", texts[20]), ("i4", "  "), ("i5", (texts[30] or "") + " never seen")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        own = split(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i:i + 10])].add(item)
    want = {}
    for i, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for window, owners in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= owners
        want[i] = (len(own), len(hit), sorted(found))
    tests = spark.createDataFrame(items, "item_id string, text string")
    for block in (100, 2):
        got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in phrase_index.search_all(table(spark, texts), tests, block=block).collect()}
        assert got == want
    assert sum(bool(w[1]) for w in want.values()) > 5


def test_blocks_of_items_change_no_row(spark, texts):
    # ids are missing or repeated, also those of texts with equally many words
    rows = [(None if i % 3 else i % 2, text) for i, text in enumerate(texts + ["one two three four", "five six seven eight"] * 3)]
    docs = spark.createDataFrame(rows, TEXTS).repartition(3)
    items = [("i1", texts[20]), ("i2", "two three"), ("i3", "three four"), ("i4", "one two"), ("i5", "sun, sea"), ("i6", "sea hill")]
    tests = spark.createDataFrame(items, "item_id string, text string")
    whole, cut = (sorted(map(repr, phrase_index.search_all(docs, tests, block=block).collect())) for block in (100, 1))
    assert len(whole) == len(rows)
    assert cut == whole
    assert sum("hit_spans=[[0, 3]], items=['i2', 'i3', 'i4']" in row for row in whole) == 3


def test_long_items_are_searched_in_bounded_blocks(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(60))
    docs = table(spark, [text, None, " ".join(text.split(" ")[15:27]), "w1 w2 w3", "w59 w0"])
    tests = spark.createDataFrame([("long", text), ("short", "w59 w0"), ("none", None)], "item_id string, text string")
    sizes, of = [], phrase_index.Phrases.of
    monkeypatch.setattr(phrase_index, "BLOCK_WORDS", 30)
    monkeypatch.setattr(phrase_index.Phrases, "of", lambda items, length: sizes.append(sum(len(words) for _, words in items)) or of(items, length))
    got = {r["doc_id"]: (r["n_hit"], r["hit_spans"], r["items"]) for r in phrase_index.search_all(docs, tests).collect()}
    assert got == {0: (60, [[0, 59]], ["long"]), 1: (0, [], []), 2: (12, [[0, 11]], ["long"]), 3: (0, [], []), 4: (2, [[0, 1]], ["short"])}
    assert len(sizes) > 2 and max(sizes) <= 30


def test_near_phrases_allow_shifted_words(spark):
    docs = table(spark, ["one two three four five", "one two and three four five", "five four three two one"])
    got = {r["doc_id"]: (r["items"], r["near_items"]) for r in phrase_index.search(phrase_index.build_index(docs), [("p", "one two three four five")], slack=1).collect()}
    assert got == {0: (["p"], []), 1: ([], ["p"]), 2: ([], [])}


def test_near_passages_do_not_depend_on_other_documents(spark, tmp_path):
    # whichever word is the rarest, an inserted word on each side is found; words of the next document don't count
    docs = ["one x two y three", "one two", "three", "one one two two", "three three one", "one two three", "one x y z two three"]
    for name, rows, schema in (("documents", list(enumerate(docs)), TEXTS), ("benchmark", [("p", "one two three")], "item_id string, text string")):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r["doc_id"]: (r["n_hit"], r["near_items"]) for r in queries.benchmark_passages(spark, str(tmp_path)).collect()}
    assert got == {0: (0, ["p"]), 1: (0, []), 2: (0, []), 3: (0, []), 4: (0, []), 5: (3, []), 6: (0, [])}


def test_token_counts_equal_the_library(spark, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    rng = random.Random(5)
    own = texts + ["A<|endoftext|>b", "don't WE'LL", "ΑΣ İ", "aaaaaaa" * 30] + ["".join(rng.choice("aehnt' &1<|>éñ\n") for _ in range(80)) for _ in range(200)]
    library = token_counts.TokenCounter(definition).library
    want = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(own)}
    rows = table(spark, own).select("doc_id", token_counts.token_count("text", definition).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in rows} == want


def test_shards_are_even_and_hold_the_mixture(spark):
    rows = [(i, None if i % 7 == 0 else "hot" if i % 3 else f"s{i % 5}", "kept") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard string")
    got = sharding.interleaved_shards(docs, 8).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(1000))
    slots, mixture_of = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        mixture_of[r["shard"], r["source"]] += 1
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(125)) for s in slots.values())
    for source in {r[1] for r in rows}:
        share = [mixture_of[k, source] for k in range(8)]
        assert max(share) - min(share) <= 2
    again = {r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.interleaved_shards(docs.repartition(3), 8).collect()}
    assert again == {r["doc_id"]: (r["shard"], r["slot"]) for r in got}
    assert sharding.interleaved_shards(docs.limit(0), 8).count() == 0


def test_small_sources_spread_over_all_shards(spark):
    # Made-up sources: one of 800 documents without ids, and 800 of one document each.
    rows = [(None, "large", i) for i in range(800)] + [(i, f"s{i}", i) for i in range(800)]
    got = sharding.interleaved_shards(spark.createDataFrame(rows, "doc_id long, source string, rank long"), 8).collect()
    assert sorted((r["source"], r["rank"]) for r in got) == sorted((r[1], r[2]) for r in rows)
    large = Counter(r["shard"] for r in got if r["source"] == "large")
    assert len(large) == 8 and all(70 <= n <= 130 for n in large.values())


def test_targets_stop_at_three_times_a_source():
    assert mixture.weighted_targets({"a": 100, "b": 100, "c": 100}) == {"a": 50.0, "b": 100.0, "c": 150.0}
    got = mixture.weighted_targets({"a": 300, "b": 10, None: 1})
    assert got == {"b": 30.0, None: 3.0, "a": 278.0}
    assert mixture.weighted_targets({}) == {}


def test_flow_repeats_as_little_as_possible():
    # x can only come from its own documents, y also from those that both share
    got = mixture.words_by_pattern({("x",): 100, ("y",): 100, ("x", "y"): 100}, {"x": 200, "y": 100})
    assert got == {("x",): 100, ("y",): 100, ("x", "y"): 100}
    assert mixture.words_by_pattern({("x",): 10}, {"x": 100}) == {("x",): 30}
    # ten thousand sources that share nothing, beside two that do
    many = {(f"s{i}",): i for i in range(10_000)} | {("x",): 100, ("x", "y"): 50}
    got = mixture.words_by_pattern(many, {f"s{i}": 2 * i for i in range(10_000)} | {"x": 100, "y": 50})
    assert all(got[f"s{i}",] == 2 * i for i in range(10_000)) and (got["x",], got["x", "y"]) == (100, 50)


def test_mixture_meets_targets_and_repeats(spark):
    rows = [(i, i % 9, ["a"] if i % 2 else [None]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    size = {"a": sum(r[1] for r in rows if r[0] % 2), None: sum(r[1] for r in rows if not r[0] % 2)}
    wanted = {"a": size["a"] * 0.4, None: size[None] * 2.3}
    got = mixture.mix(docs, wanted).collect()
    for source, target in wanted.items():
        assert abs(sum(r["size"] * r["times_taken"] for r in got if r["sources"] == [source]) - target) <= 9
    assert {r["times_taken"] for r in got} <= {0, 1, 2, 3} and len(got) == 2000
    assert sorted(map(tuple, ((r["doc_id"], r["times_taken"]) for r in mixture.mix(docs.repartition(7), wanted).collect()))) == sorted((r["doc_id"], r["times_taken"]) for r in got)


def test_fingerprints_survive_a_shift(spark, texts):
    rng = random.Random(1)
    long = " ".join(str(rng.random()) for _ in range(600))
    docs = spark.createDataFrame([(long, "a new start " + long), (long, long), (long, long[::-1]), ("", None), ("", "a"), (None, None)], "a string, b string")
    pair = docs.select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    got = [r["c"] for r in pair.select(fingerprints.contained("a", "b").alias("c")).collect()]
    assert got[0] > 0.95 and got[1:] == [1.0, got[2], 1.0, 0.0, 1.0] and got[2] < 0.05


def test_url_rules_equal_a_scan(spark):
    rules = [("net", "/", "block"), ("b.net", "/en/", "allow"), ("b.net", "/en/x", "block"), ("com", "", "block")]
    urls = [None, "", "no scheme", "http://NET", "http://net/", "http://a.b.net/en/xy?q", "https://b.net/en/", "http://b.net/en", "x://xb.net/en/1#f", "a://com?z", "a://b.com/://net/", "http://net?/", "http:///x", "http://a.org/" + "d/" * 500]
    docs = spark.createDataFrame(list(enumerate(urls * 2)), "page_id long, url string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    for r in url_filter.judge(docs, listed).collect():
        host, path = "", ""
        if r["url"] and "://" in r["url"]:
            rest = r["url"].split("://", 1)[1]
            host = re.split("[/?#]", rest)[0]
            path, host = re.split("[?#]", rest[len(host):])[0], host.lower()
        fits = [(len(h + p), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want = max(fits, default=(0, "allow", None))
        assert (r["host"], r["path"], r["verdict"], r["rule"]) == (host, path, *want[1:]), r["url"]
    assert url_filter.judge(docs, listed.limit(0)).where("verdict = 'allow' and rule is null").count() == len(urls) * 2


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 4097])
def test_slots_are_a_permutation(n):
    got = token_store.feistel(np.arange(n), n, key=9)
    assert sorted(got.tolist()) == list(range(n))
    assert n < 10 or (got != token_store.feistel(np.arange(n), n, key=10)).any()


def test_shards_decode_to_the_documents(spark, texts):
    import tiktoken

    encoder = queries.encoder()
    shards = [r.asDict() for r in token_store.training_shards(table(spark, texts), encoder, stride=16, per_shard=8).collect()]
    total = sum(s["n_sequences"] for s in shards)
    assert sorted(s["first_slot"] for s in shards) == list(range(0, total, 8)) and all(len(s["data"]) == s["n_sequences"] * 32 for s in shards)
    slots = {s["first_slot"] + i: token_store.sequence(s, s["first_slot"] + i) for s in shards for i in range(s["n_sequences"])}
    # undo the permutation: parts follow each other, and within a part sequences join to whole documents
    order = token_store.feistel(np.arange(total), total, 1)
    joined = np.concatenate([slots[s] for s in order.tolist()])
    library = tiktoken.Encoding("own", pat_str=encoder.pattern, mergeable_ranks=encoder.ranks, special_tokens={})
    cuts = np.flatnonzero(joined == encoder.end)
    found = [library.decode(joined[a:b].tolist()) for a, b in zip(np.append(-1, cuts[:-1]) + 1, cuts)]
    assert sorted(t for t in found if t) == sorted(t for t in texts if t)
    assert sorted(d for s in shards for d in s["doc_ids"]) == list(range(len(texts)))
    assert token_store.training_shards(table(spark, texts).limit(0), encoder).count() == 0


def test_toxicity_is_learnt_from_labels(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["one", "two", "three", "four", "five"], k=30) + (["vile"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5000, None), (5001, "")], TEXTS)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 3] + [(9999, 1), (1, None)], "doc_id long, label int")
    model = toxicity.train(docs, labels)
    got = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity.toxicity("text", model).alias("s")).collect()}
    assert all((got[i] >= 0.7) == bool(label) for i, _, label in rows if i % 3 == 0)
    assert 0 <= got[5000] == got[5001] < 0.5
    assert 0 <= toxicity.train(docs, labels.limit(0)).score(docs.limit(1).toArrow()["text"].combine_chunks())[0] < 0.01


def test_languages_and_their_mixtures(spark):
    rng = random.Random(4)
    speech = {"aa": ["bal", "kal", "tal", "mabal"], "bb": ["quiz", "fizz", "jinx", "zyxo"]}
    say = lambda name, k: " ".join(rng.choices(speech[name], k=k))
    known = spark.createDataFrame([(i, say(n, 40), n) for i, n in enumerate(["aa", "bb"] * 30)] + [(99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string")
    model = language.learn(known)
    asked = [say("aa", 20), say("bb", 20), say("aa", 60) + " " + say("bb", 40), "", None, "12 34² Ⅷ!", "bal"]
    rows = spark.createDataFrame(list(enumerate(asked)), TEXTS).select("doc_id", language.language("text", model).alias("l")).orderBy("doc_id").collect()
    assert [r["l"]["lang"] for r in rows] == ["aa", "bb", "aa", "und", "und", "und", "aa"]
    assert abs(rows[2]["l"]["shares"]["bb"] - 0.4) < 0.1 and all(0 <= r["l"]["score"] <= 1 for r in rows)
    nothing = language.learn(known.limit(0))
    assert known.limit(1).select(language.language("text", nothing).alias("l")).first()["l"]["lang"] == "und"
