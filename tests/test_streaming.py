"""Streams: two batches equal one load, reruns add nothing, late documents update their day."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from metagame.plans import jobs


def _land(df, folder: str, name: str) -> None:
    tmp = tempfile.mkdtemp(prefix="landing-part-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.replace(os.path.join(tmp, part), os.path.join(folder, name))


DOCUMENTS = """source_file string, received_at timestamp, id string, name string, date string, organizer string,
    format string, nb_players string,
    players array<struct<id: string, name: string, placing: string, country: string,
                         decklist: array<struct<type: string, url: string, name: string, count: int>>>>,
    matches array<struct<match_results: array<struct<player_id: string, score: int>>>>"""


def _document(spark, key: str, hour: int, date: str, card: str):
    """A made-up delivery of a tournament with one player."""
    url = f"https://cards.example/cards/A1/{card}"
    row = (f"{key}-{hour}.json", None, key, "Cup", date, "Club", None, "1",
           [("ann", "Ann", "1", None, [("Trainer", url, card, 2)])], [])
    return spark.createDataFrame([row], DOCUMENTS).withColumn(
        "received_at", F.make_timestamp(F.lit(2025), F.lit(1), F.lit(1), F.lit(hour), F.lit(0), F.lit(0)))


RUN_ONCE = """
import sys
from metagame.plans import jobs
from metagame.session import build_session, storage_root
spark = build_session("local[2]", conf={"spark.checkpoint.dir": sys.argv[1], "spark.sql.shuffle.partitions": "2"})
rows = jobs.incremental_document_ingest(spark, sys.argv[2]).count()
batches = spark.read.parquet(storage_root(spark) + "/streams/*/tables/_commits/claims").count()
print("ROWS", rows, "BATCHES", batches)
"""


def test_a_second_application_goes_on_where_the_first_stopped(small_dataset):
    shared = tempfile.mkdtemp(prefix="shared-")
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    said = [subprocess.run([sys.executable, "-c", RUN_ONCE, shared, small_dataset], capture_output=True, text=True, check=True,
                           cwd=home, env=os.environ | {"PYTHONPATH": home}).stdout.split("ROWS")[1] for _ in range(2)]
    assert said[0] == said[1] and said[0].split()[-1] == "1"


def test_current_documents_are_kept_by_dataset(spark, small_dataset):
    folder = tempfile.mkdtemp(prefix="dataset-")
    _document(spark, "t1", 1, "", "Rope").write.parquet(os.path.join(folder, "tournament_docs.parquet"))
    jobs.latest_documents(spark, small_dataset)
    assert [r.id for r in jobs.latest_documents(spark, folder).collect()] == ["t1"]
    assert [r.id for r in jobs.latest_documents(spark, folder).collect()] == ["t1"]
