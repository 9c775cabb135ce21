"""A register that gives every exact deck a lasting number, so that stored tables can name decks by number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metagame.operators.decks import player_decks_from_documents

REGISTER = "deck string, deck_number long, first_month date"


def delivered_decks(docs: DataFrame) -> DataFrame:
    """The distinct decks of all deliveries, partial and superseded ones included."""
    entries = F.arrays_zip(F.col("players.id").alias("id"), F.col("players.decklist").alias("decklist"))
    return player_decks_from_documents(docs.select(F.col("source_file").alias("tournament_id"), entries.alias("entries"))).select("deck").distinct()


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """The stored register: ``deck, deck_number, first_month``."""
    return spark.read.schema(REGISTER).parquet(path)


def register_month(docs: DataFrame, month: str, path: str) -> None:
    """Add the decks of one month's deliveries to the register at ``path``, which must exist.

    Decks that the register has keep their row; the others get numbers above all that were given before, with
    gaps. Only new rows are written, so loading a month again, or after a load that broke off, adds what is missing.
    """
    register = read_register(docs.sparkSession, path)
    last = register.agg(F.max("deck_number")).first()[0] or 0
    (delivered_decks(docs).join(register, "deck", "left_anti")
     .select("deck", (F.monotonically_increasing_id() + last + 1).alias("deck_number"), F.to_date(F.lit(month)).alias("first_month"))
     .write.mode("append").parquet(path))


def register_all(docs: DataFrame, path: str) -> DataFrame:
    """Load deliveries month by month (UTC month of ``received_at``), oldest first, into the register at ``path``; returns it."""
    spark = docs.sparkSession
    spark.createDataFrame([], REGISTER).write.mode("append").parquet(path)
    month = F.date_format(F.trunc("received_at", "month"), "yyyy-MM-dd")
    for row in docs.select(month.alias("month")).where("month is not null").distinct().orderBy("month").collect():  # one row a month
        begin = F.to_timestamp(F.lit(row["month"]))
        loaded = docs.where((F.col("received_at") >= begin) & (F.col("received_at") < F.add_months(begin, 1)))
        register_month(loaded, row["month"], path)
    return read_register(spark, path)
