"""Judge URLs by a list of blocked and allowed hosts and paths of any length.

A listed entry fits its host, all subdomains, and every path that starts with its own. Each URL is
looked up under the few canonical forms that can be listed: its last labels and first path folders, in
the numbers that occur in the list. A blocked Bloom filter, whose size has a fixed bound, drops nearly
all forms that aren't listed; the rest meet the list in an exact join, which drops the false hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 20
"""Blocks of 64 bits in the filter at most: 8 MB. A longer list lets more false hits through to the join, no more."""


def host_of(url: Column) -> Column:
    """What lies between the first :// and the next /, ? or #, with A-Z lower-cased. Empty for null and for texts without ://."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #. Empty for null and for texts without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _bits(key: Column) -> Column:
    """Four bits of a 64-bit block, picked by the upper half of a key's hash."""
    one = [F.call_function("shiftleft", F.lit(1).cast("long"), (F.shiftrightunsigned(key, 32 + 6 * i).bitwiseAND(F.lit(63))).cast("int")) for i in range(4)]
    return one[0].bitwiseOR(one[1]).bitwiseOR(one[2]).bitwiseOR(one[3])


def judge(urls: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to rows with a url; columns of these names are replaced.

    listed has host, path and verdict. The longest entry that fits a URL decides; of equally long ones,
    the greater verdict in alphabetical order. Without any, rule is null and the verdict the default.
    """
    rules = listed.select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("verdict").alias("_verdict"),
        _labels(F.col("host")).alias("_labels"), _slashes(F.col("path")).alias("_folders"))
    rules = rules.withColumn("_folder", F.substring(F.col("_path"), F.lit(1), F.length("_path") - F.instr(F.reverse("_path"), "/") + 1))
    rules = (rules.withColumn("_folder", F.when(F.col("_folders") > 0, F.col("_folder")).otherwise(""))
             .withColumn("_key", F.xxhash64("_host", "_folder")))
    shapes = rules.groupBy("_labels", "_folders").count().collect()  # a few: by the depth of hosts and paths
    pages = urls.drop("host", "path", "rule", "verdict").withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    if not shapes:
        return pages.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(default))

    blocks = min(MAX_BLOCKS, 1 << max(0, (sum(s["count"] for s in shapes) // 4).bit_length()))
    block = lambda key: F.pmod(key, F.lit(blocks))
    bloom = rules.groupBy(block(F.col("_key")).alias("_block")).agg(F.bit_or(_bits(F.col("_key"))).alias("_set"))

    forms = []
    for labels, folders in sorted((s["_labels"], s["_folders"]) for s in shapes):
        folder = F.concat(F.substring_index("path", "/", folders), F.lit("/")) if folders else F.lit("")
        host = F.substring_index("host", ".", -labels)
        forms.append(F.when((_labels(F.col("host")) >= labels) & (_slashes(F.col("path")) >= folders),
                            F.struct(host.alias("_host"), folder.alias("_folder"))))
    places = pages.select("host", "path").distinct()
    possible = (places.select("host", "path", F.explode(F.array_compact(F.array(*forms))).alias("_form"))
                .select("host", "path", "_form.*").withColumn("_key", F.xxhash64("_host", "_folder"))
                .withColumn("_block", block(F.col("_key")))
                .join(F.broadcast(bloom), "_block")  # MAX_BLOCKS rows at most
                .where(F.col("_set").bitwiseAND(_bits(F.col("_key"))) == _bits(F.col("_key"))))
    text = F.concat("_host", "_path")
    decided = (possible.select("host", "path", "_host", "_folder")
               .join(rules.select("_host", "_folder", "_path", "_verdict"), ["_host", "_folder"])
               .where(F.startswith("path", "_path"))
               .groupBy("host", "path").agg(F.max(F.struct(F.length(text), F.col("_verdict").alias("verdict"), text.alias("rule"))).alias("_best")))
    return (pages.join(decided, ["host", "path"], "left")
            .withColumn("rule", F.col("_best.rule")).withColumn("verdict", F.coalesce("_best.verdict", F.lit(default))).drop("_best"))
