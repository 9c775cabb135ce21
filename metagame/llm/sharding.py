"""Cut a corpus into shards that all have the corpus's mixture of sources.

The documents of each source are shuffled with a seed and ranked. A document's fractional rank, its
place among its source's documents from 0 to 1, puts the sources in step: any stretch of the order by
fractional rank holds every source in proportion. Each source starts at an offset of its own, up to one
rank, so that many sources of a few documents don't all meet at the same places. Cutting that order into
equal parts gives the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metagame.llm.ordering import BUCKET_ROWS, hash_bucket, running_total, shuffled


def interleaved_shards(documents: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (0, 1, 2 ... within the shard); columns of these names are replaced.

    Shards differ by one document at most. Documents without a source are a source of their own. Repeated
    rows each get a slot; which of them gets which is open. An empty table stays empty.
    """
    n = documents.count()
    rows = documents.drop("shard", "slot")
    own = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    packed = rows.select(F.struct("*").alias("row"), own.alias("source"), shuffled(rows, seed).alias("order"), F.col(key).alias("key"))
    ranked = running_total(packed, "source", hash_bucket(F.col("order"), n), ["order", "key"], F.lit(1), "rank", "of")
    stretches = max(1, n // BUCKET_ROWS)
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 12) / F.lit(2.0**52)
    placed = running_total(
        ranked.select("row", "source", "order", ((F.col("rank") + offset) / F.col("of")).alias("fraction"), F.lit(0).alias("all")),
        "all", F.floor(F.col("fraction") * stretches), ["fraction", "source", "order"], F.lit(1), "place", "rows")
    shard = f"cast(place * {shards} div rows as int)"
    # shard k begins at the first place p with p * shards >= k * rows
    return placed.select("row.*", F.expr(shard).alias("shard"), F.expr(f"place - ({shard} * rows + {shards - 1}) div {shards}").alias("slot"))
