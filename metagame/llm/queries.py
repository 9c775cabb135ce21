"""Ready jobs over a folder of tables: each applies one operator to all rows of its table.

`documents` has doc_id, text, lang and source; `labels` marks toxic ones; `benchmark` holds test items;
`pages` holds crawled URLs.
"""

from __future__ import annotations

import base64
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metagame.llm import jaccard_join, language, license_scan, mixture, phrase_index, sharding, token_counts, token_store, toxicity, url_filter
from metagame.llm.batches import remainder_of
from metagame.session import prepare
from metagame.sources.tables import read_table

TOXIC_FROM = 0.7
"""Documents count as toxic from this score on."""
CONTEXT = 2048
"""Tokens that fit a model's context."""
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
"""Host, path and verdict of the listed URLs."""
LICENSE_NAMES = [
    license_scan.Template("gpl", "gnu general public license"),
    license_scan.Template("apache", "apache license"),
    license_scan.Template("cc-by", "cc by"),
    license_scan.Template("mit", "mit license"),
]
"""The names of licenses that texts are searched for."""
LICENSE_NOTICES = [
    license_scan.Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    license_scan.Template("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    license_scan.Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    license_scan.Template("cc-by-nc", "CC BY-NC"),
    license_scan.Template("cc-by-nd", "CC BY-ND"),
    license_scan.Template("cc-by-sa", "CC BY-SA"),
    license_scan.Template("gpl-3.0", "GNU General Public License, version 3"),
    license_scan.Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    license_scan.Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    license_scan.Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    license_scan.Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
"""Notices that put a text under a license, with the label each one stands for."""
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the byte-level tokenizer splits texts before merging."""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the labels of those held out."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(remainder_of("doc_id", 3) != 1)
    model = toxicity.train(documents, labels.select("doc_id", F.col("toxic").alias("label")))
    return (documents.select("doc_id", (remainder_of("doc_id", 3) == 1).alias("held_out"), toxicity.toxicity("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context.

    tokenizer: path of a tokenizers file; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    return (_table(spark, folder, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_counts.token_count("text", definition).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """A shard and a slot for every document, so that each shard has the corpus's mixture of sources and as many rows."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return (sharding.interleaved_shards(rows, shards)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the group of near duplicates that it belongs to."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document how many of its words stand in passages of test items, and which items those are.

    near_items are further items of which a passage stands there with words up to one place away, as after an inserted word.
    """
    found = phrase_index.search_all(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), slack=1)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "hit_spans", "near_items")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mixture takes in which the sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    rows = _table(spark, folder, "documents").select("doc_id", "source", mixture.word_count("text").alias("size")).checkpoint()  # reads the texts once
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = mixture.weighted_targets(sizes)
    of_source = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "_source string, source_size long, target double")
    mixed = mixture.mix(rows.withColumn("sources", F.array("source")), targets)
    return (mixed.join(F.broadcast(of_source), F.col("source").eqNullSafe(F.col("_source")))  # one row a source
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times_taken")).alias("taken"), "source"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """For every page whether its URL is blocked or allowed, and by which listed entry."""
    listed = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(_table(spark, folder, "pages").select("page_id", "url"), listed).select("page_id", "host", "path", "rule", "verdict")


def encoder(ranks: str | None = None) -> token_store.Encoder:
    """The byte-level tokenizer of a rank file; by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        read = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return token_store.Encoder(read, SPLIT, end=max(read.values()) + 1)


def training_order_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, packed into sequences and laid out in training order."""
    return token_store.training_shards(_table(spark, folder, "documents"), encoder())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that never saw those held out."""
    documents = _table(spark, folder, "documents")
    learnt = language.learn(documents.where(remainder_of("doc_id", 4) != 2))
    return (documents.select("doc_id", (remainder_of("doc_id", 4) == 2).alias("held_out"), language.language("text", learnt).alias("_found"))
            .select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"), F.col("_found.shares").alias("shares")))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or is put under, where their names stand, and how like a template the best passage is."""
    found = license_scan.scan(_table(spark, folder, "documents").select("doc_id", "text"), LICENSE_NAMES + LICENSE_NOTICES)
    names = F.filter("spans", lambda span: span["template"] < len(LICENSE_NAMES))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")
    return (found.withColumn("names", names)
            .select("doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min("names.first").alias("first_word"), F.array_max("names.first").alias("last_word"),
                    labels(F.col("names")).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                    F.coalesce(F.array_max("spans.likeness"), F.lit(0.0)).alias("score"), "spans"))
