"""Connected components and near-duplicate deck families.

``connected_components`` is the alternating large-star / small-star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014): each round is a few joins and
aggregations over the edge list, the number of rounds grows with the logarithm of the component
size, and the edge list is checkpointed every round so the lineage stays short.

Near-duplicate decks are linked without comparing all pairs: two item multisets A and B have a
symmetric difference of at most 2 items exactly when deleting ``|A-B|`` items from A and ``|B-A|``
items from B gives the same multiset with ``|A-B| + |B-A| <= 2``. Every deck emits its deletion
variants (itself, minus one item, minus two items) as hashed keys; decks sharing a key are linked
to one anchor per key (the undeleted deck if present, else the smallest one-deletion deck), which
keeps the edge count linear in the number of keys and gives the same components as linking all
pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that an edge ``(u, v)`` of longs joins to another one.

    The component id is the smallest node of the component.
    """
    current = (edges.where(F.col("u") != F.col("v"))
               .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint())
    changed = not current.isEmpty()
    lowest = F.min("v").over(Window.partitionBy("u"))
    while changed:
        # Every edge leads to a smaller node. Large star: an edge goes on to where its end leads.
        parents = current.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("parent"))
        jumped = current.join(parents, "v", "left").select(
            "u", F.coalesce("parent", "v").alias("v"), F.col("parent").isNotNull().alias("changed"))
        # Small star: a node's ends lead to the smallest of them.
        ends = F.explode(F.array("u", "v"))
        current = (jumped.withColumn("lowest", lowest)
                   .select(ends.alias("u"), F.col("lowest").alias("v"),
                           (F.col("changed") | (F.col("v") != F.col("lowest"))).alias("changed"))
                   .where(F.col("u") != F.col("v"))
                   .groupBy("u", "v").agg(F.max("changed").alias("changed")).checkpoint())
        # Without a change the edges are stars: each leads to a node that leads nowhere.
        changed = not current.where("changed").isEmpty()
    roots = current.select("v").distinct()
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.select(F.col("v").alias("node"), F.col("v").alias("component"))))


def deck_items(deck_cards: DataFrame) -> DataFrame:
    """Per tournament and player: the deck string and its sorted item list ``'name xN'``."""
    items = F.array_sort(F.collect_list(F.struct(F.col("card_name").alias("n"),
                                                 F.col("card_count").alias("c"))))
    rendered = F.filter(F.transform(items, lambda i: F.concat(i["n"], F.lit(" x"), i["c"].cast("string"))),
                        lambda s: s.isNotNull())
    return (deck_cards.groupBy("tournament_id", "player_id").agg(rendered.alias("items"))
            .select("tournament_id", "player_id", F.array_join("items", ", ").alias("deck"), "items"))


_MOD = 2147483647  # 2^31 - 1: three independent item hashes reduced below it


def _item_hashes(item: F.Column) -> list[F.Column]:
    return [F.pmod(F.xxhash64(F.lit(seed), item), F.lit(_MOD)) for seed in ("a", "b", "c")]


def deletion_keys(decks: DataFrame) -> DataFrame:
    """``(deck_id, h1, h2, h3, d)``: hashes of each deck's item multiset after deleting d items.

    A multiset is hashed as the sums of three independent 31-bit item hashes, so deleting items
    subtracts their hashes and every deletion variant costs O(1): one row per deck (d=0), per
    item (d=1) and per pair of items (d=2, from a self join of the deck's items), with no
    intermediate lists. Two different multisets share all three sums with probability about
    2^-90.
    """
    items = decks.select("deck_id", F.posexplode("items").alias("pos", "item")).select(
        "deck_id", "pos", *[h.alias(f"a{i}") for i, h in enumerate(_item_hashes(F.col("item")), 1)])
    totals = items.groupBy("deck_id").agg(*[F.sum(f"a{i}").alias(f"t{i}") for i in (1, 2, 3)])
    zero = totals.select("deck_id", *[F.col(f"t{i}").alias(f"h{i}") for i in (1, 2, 3)],
                         F.lit(0).alias("d"))
    one = items.join(totals, "deck_id").select(
        "deck_id", *[(F.col(f"t{i}") - F.col(f"a{i}")).alias(f"h{i}") for i in (1, 2, 3)],
        F.lit(1).alias("d"))
    left = items.select("deck_id", F.col("pos").alias("p"), *[F.col(f"a{i}").alias(f"x{i}") for i in (1, 2, 3)])
    right = items.select("deck_id", F.col("pos").alias("q"), *[F.col(f"a{i}").alias(f"y{i}") for i in (1, 2, 3)])
    two = (left.join(right, "deck_id").where(F.col("p") < F.col("q")).join(totals, "deck_id")
           .select("deck_id", *[(F.col(f"t{i}") - F.col(f"x{i}") - F.col(f"y{i}")).alias(f"h{i}")
                                for i in (1, 2, 3)], F.lit(2).alias("d")))
    return (zero.unionByName(one).unionByName(two)
            .groupBy("h1", "h2", "h3", "deck_id").agg(F.min("d").alias("d")))


def near_duplicate_decks(deck_cards: DataFrame) -> DataFrame:
    """``deck_families`` of the decks that decklist lines make."""
    return deck_families(deck_items(deck_cards))


def deck_families(player_decks: DataFrame) -> DataFrame:
    """Deck families: decks linked when their item multisets differ by at most 2 items.

    ``player_decks`` has the deck string and its sorted items per player.

    One row per distinct deck: ``family`` (smallest deck string of its component),
    ``family_size`` (distinct decks in it) and ``n_players`` (player decks with this deck).
    """
    # Equal rows are counted first: that way no task sorts the decks of all players.
    decks = (player_decks.groupBy("deck", "items").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("deck").agg(F.first("items").alias("items"), F.sum("n").alias("n_players"))
             .withColumn("deck_id", F.monotonically_increasing_id())
             .checkpoint())
    keys = deletion_keys(decks)
    anchors = (keys.groupBy("h1", "h2", "h3")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.min(F.when(F.col("d") == 0, F.col("deck_id"))).alias("_d0"),
                    F.min(F.when(F.col("d") == 1, F.col("deck_id"))).alias("_d1"))
               .where(F.col("_n") > 1))
    src = F.when(F.col("_d0").isNotNull(), F.col("_d0")).when(F.col("d") == 1, F.col("_d1"))
    edges = (keys.join(anchors, ["h1", "h2", "h3"])
             .select(src.alias("u"), F.col("deck_id").alias("v"))
             .where(F.col("u").isNotNull() & (F.col("u") != F.col("v"))))
    comp = connected_components(edges)
    labelled = (decks.select("deck_id", "deck", "n_players")
                .join(comp.select(F.col("node").alias("deck_id"), "component"), "deck_id", "left")
                .withColumn("component", F.coalesce("component", "deck_id")))
    families = labelled.groupBy("component").agg(F.min("deck").alias("family"),
                                                 F.count(F.lit(1)).alias("family_size"))
    return (labelled.join(families, "component")
            .select("deck", "family", "family_size", "n_players"))
