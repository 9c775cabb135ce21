"""From raw documents to training data: toxic, repeated and leaked ones go, the rest is mixed and written as token ids.

Each stage takes the documents that the one before kept, written as a table, and returns documents with
the same columns; the last returns shards of token ids. Stages decide about rows by their text and id
together, so rows without an id, or with one that others have too, are judged like all others. Null and
empty texts are clean, have no duplicates, and count as documents without words. Further columns of any
name are passed on. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metagame.llm import jaccard_join, mixture, phrase_index, queries, token_store, toxicity
from metagame.llm.batches import by_id
from metagame.session import checkpoint_dir, prepare
from metagame.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, with a model learnt from the labelled ones."""
    prepare(spark)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return docs.where(toxicity.toxicity("text", toxicity.train(docs, labels)) < queries.TOXIC_FROM)


def _joined(docs: DataFrame, row: Column, decisions: DataFrame, how: str) -> DataFrame:
    """The documents whose `row` expression is, or for left_anti isn't, a row of the decisions."""
    own = by_id(decisions.select("row"))
    return docs.join(own, row == own["row"], how)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near duplicates. Of rows equal in doc_id and text one stays."""
    prepare(spark)
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))
    groups = (jaccard_join.similar_groups(docs.select(row.alias("doc_id"), "text")).where("n_shingles > 0")
              .groupBy(F.col("doc_id").alias("row")).agg(F.first("component_id").alias("stays"), F.count("*").alias("n")).checkpoint())
    kept = _joined(docs, row, groups.where("row != stays"), "left_anti")
    repeated = groups.where("row = stays and n > 1")
    if repeated.isEmpty():
        return kept
    return _joined(kept, row, repeated, "left_anti").union(_joined(kept, row, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    prepare(spark)
    text = F.xxhash64("text")
    found = phrase_index.search_all(docs.select(text.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return _joined(docs, text, found.where("n_hit > 0").select(F.col("doc_id").alias("row")), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them: none, once or up to three times. Equal rows are taken equally often."""
    prepare(spark)
    row = F.xxhash64("doc_id", "source", "text")
    rows = (docs.select(row.alias("doc_id"), mixture.word_count("text").alias("size"), "source")
            .groupBy("doc_id", "source").agg(F.sum("size").alias("size")).withColumn("sources", F.array("source")).checkpoint())
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    taken = (mixture.mix(rows, mixture.weighted_targets(sizes)).where("times_taken > 0")
             .select(F.col("doc_id").alias("row"), F.expr("sequence(1, times_taken)").alias("times")))
    own = by_id(taken)
    time = "_" + max(docs.columns, key=len)  # a name that no column has
    return docs.join(own, row == own["row"]).select(*(docs[c] for c in docs.columns), F.explode(own["times"]).alias(time)).drop(time)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shards of token ids in training order."""
    prepare(spark)
    return token_store.training_shards(docs, queries.encoder())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("source mixture", mix_sources),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents. What each stage returns is written to a new folder beside the checkpoints and read again."""
    prepare(spark)
    folder = f"{checkpoint_dir(spark)}/pipeline-{spark.sql('select uuid()').first()[0]}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
