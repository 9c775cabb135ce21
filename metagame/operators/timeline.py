"""Every card's usage and win rate day by day, with the days on which its usage turned to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metagame.operators.insights import deck_outcomes

TIMELINE = """card_name string, day date, n_decks long, usage double, n_matches long, n_wins long, win_rate double,
    level double, turning_point boolean"""


def level_starts(used: np.ndarray, decks: np.ndarray, penalty: float) -> list[int]:
    """First positions of the runs into which a series of counts is cut where its level changes.

    A run's cost is the negative log-likelihood of ``used`` out of ``decks`` at the run's common share, plus
    ``penalty``; the cut with the smallest total is found exactly. A start is dropped for good once cutting
    later costs no more, as a longer run never fits better than its two parts, so a long flat series stays cheap.
    """
    used_before, decks_before = (np.concatenate(([0.0], np.cumsum(x, dtype="float64"))) for x in (used, decks))
    entropy = lambda n: n * np.log(np.where(n > 0, n, 1))
    best, previous = np.zeros(len(used) + 1), np.zeros(len(used) + 1, dtype=int)
    starts = np.array([0])
    for end in range(1, len(used) + 1):
        x, n = used_before[end] - used_before[starts], decks_before[end] - decks_before[starts]
        costs = best[starts] + entropy(n) - entropy(x) - entropy(n - x)
        place = costs.argmin()
        best[end], previous[end] = costs[place] + penalty, starts[place]
        starts = np.append(starts[costs <= best[end]], end)
    found, end = [], len(used)
    while end:
        end = int(previous[end])
        found.append(end)
    return found[::-1]


def card_timeline(decks: DataFrame, records: DataFrame, tournaments: DataFrame, penalty: float = 10) -> DataFrame:
    """One row per card and day with any deck, from the card's first day on.

    ``decks`` has each player's deck with its distinct card ``names``. Decks are summed per day and set of names
    first, so card rows grow with distinct decks. The number of decks of each day reaches the driver, one row a
    calendar day, and a card's series, no longer than that, is cut in one task.
    """
    dated = decks.join(tournaments.select("tournament_id", F.to_date("started_at").alias("day")), "tournament_id")
    per_deck = (deck_outcomes(dated, records).groupBy("day", "names")
                .agg(F.count(F.lit(1)).alias("k"), F.sum("n_matches").alias("m"), F.sum("n_wins").alias("w")).checkpoint())
    calendar = pd.Series({r["day"]: r["n"] for r in per_deck.groupBy("day").agg(F.sum("k").alias("n")).orderBy("day").collect()}, dtype="int64")
    played = (per_deck.select("day", F.explode("names").alias("card_name"), "k", "m", "w").groupBy("card_name", "day")
              .agg(F.sum("k").alias("n_decks"), F.sum("m").alias("n_matches"), F.sum("w").alias("n_wins")))

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        decks = calendar[calendar.index >= rows["day"].min()]
        series = rows.set_index("day")[["n_decks", "n_matches", "n_wins"]].reindex(decks.index, fill_value=0)
        used, total = series["n_decks"].to_numpy(), decks.to_numpy()
        starts = level_starts(used, total, penalty)
        turned = np.isin(np.arange(len(used)), starts)
        level = np.add.reduceat(used, starts) / np.add.reduceat(total, starts)
        matches = series["n_matches"].astype("float64")
        return pd.DataFrame({
            "card_name": rows["card_name"].iloc[0], "day": series.index, "n_decks": used, "usage": used / total,
            "n_matches": series["n_matches"].to_numpy(), "n_wins": series["n_wins"].to_numpy(),
            "win_rate": (series["n_wins"] / matches.where(matches > 0)).to_numpy(),
            "level": level[turned.cumsum() - 1], "turning_point": turned & (np.arange(len(used)) > 0)})

    followed = played.groupBy("card_name").applyInPandas(follow, TIMELINE)
    return followed.withColumn("win_rate", F.when(F.col("n_matches") > 0, F.col("win_rate")))
