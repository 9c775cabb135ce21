"""Approximate answers for very large inputs: heavy hitters and quantiles in one pass.

``heavy_hitters`` is the mergeable Misra-Gries summary: every partition keeps at most ``k``
counters (in Arrow batches through ``mapInPandas``), the summaries are merged by a hash
aggregation, and the merged counters are reduced once more by the (k+1)-th largest value. Each
estimate undercounts the true weight by at most ``W / (k + 1)``, whatever the number of distinct
keys, and no task ever holds more than ``k`` counters per partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _summarise(key: str, weight: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="float64")
        for b in batches:
            part = b.groupby(key, dropna=False)[weight].sum()
            counters = counters.add(part, fill_value=0.0)
            if len(counters) > k:
                # Misra-Gries reduction: subtract the (k+1)-th largest count and keep positives.
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({key: counters.index.astype(object), "weight": counters.values})
    return run


def heavy_hitters(df: DataFrame, key: str, weight: str, k: int = 2000) -> DataFrame:
    """Keys with their Misra-Gries weight estimate (under by at most ``W / (k + 1)``)."""
    schema = T.StructType([T.StructField(key, df.schema[key].dataType),
                           T.StructField("weight", T.DoubleType())])
    local = (df.select(key, F.col(weight).cast("double").alias(weight))
             .where(F.col(key).isNotNull())
             .mapInPandas(_summarise(key, weight, k), schema))
    merged = local.groupBy(key).agg(F.sum("weight").alias("weight"))
    # The merged summary holds at most k counters per partition; its (k+1)-th largest value is the
    # final reduction, found with a top-(k+1) cut rather than a full sort.
    cut = (merged.orderBy(F.col("weight").desc()).limit(k + 1)
           .agg(F.when(F.count(F.lit(1)) > k, F.min("weight")).otherwise(F.lit(0.0)).alias("_cut")))
    return (merged.crossJoin(F.broadcast(cut))
            .select(key, (F.col("weight") - F.col("_cut")).alias("weight"))
            .where(F.col("weight") > 0))


def approx_top_cards(deck_cards: DataFrame, share: float = 0.01) -> DataFrame:
    """Card URLs carrying more than ``share`` of all copies, with estimated copies.

    The summary keeps 20 counters for each card that can hold such a share. With these ``k`` counters the estimate is at most ``W / (k + 1)`` below the truth, so a card is kept
    when its estimate exceeds ``share * W`` minus half that bound: every card above the share is
    found, and none below ``share * W - W / (k + 1)`` is.
    """
    k = math.ceil(20 / share)
    total = deck_cards.agg(F.sum("card_count").cast("double").alias("_w"))
    hh = heavy_hitters(deck_cards, "card_url", "card_count", k)
    slack = 1.0 / (k + 1)
    return (hh.crossJoin(F.broadcast(total))
            .where(F.col("weight") > (F.lit(share) - F.lit(slack)) * F.col("_w"))
            .select("card_url", F.round(F.col("weight") + F.lit(slack / 2) * F.col("_w"))
                    .cast("long").alias("copies")))


def win_rate_quantiles(filtered: DataFrame, qs: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9),
                       accuracy: int = 10000) -> DataFrame:
    """Per season, approximate quantiles of the tournament win rates (rank error 1/accuracy)."""
    per = (filtered.groupBy("season")
           .agg(F.percentile_approx("win_rate", list(qs), accuracy).alias("_values"),
                F.count(F.lit(1)).alias("count")))
    qcol = F.array(*[F.lit(float(q)) for q in qs])
    return (per.select("season", "count", F.posexplode(qcol).alias("_i", "q"), "_values")
            .select("season", "q", F.get(F.col("_values"), F.col("_i")).alias("value"), "count"))
