"""Readers: stored HTML pages and tournament documents in both JSON layouts."""

from __future__ import annotations

import gzip
import json
import os
import tempfile
from metagame.sources.snapshots import write_snapshot


def test_snapshots_hold_hashes_in_half_their_letters(spark):
    hashes = spark.range(20_000).selectExpr("sha2(string(id), 256) AS h").coalesce(1)
    folder = write_snapshot(hashes, tempfile.mkdtemp(prefix="hashes-"), "t")
    size = sum(os.path.getsize(os.path.join(folder, name)) for name in os.listdir(folder) if name.endswith(".parquet"))
    assert size < 20_000 * 64 * 0.7
