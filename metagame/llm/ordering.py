"""Running totals over tables of any size, without sorting a table or a large group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 1_024
"""Rows that one bucket, the unit that a single task sorts, holds on average."""


def shuffled(rows: DataFrame, seed: int) -> Column:
    """A hash of all that a row holds, maps and variants apart, so that rows with one id or none are spread as well."""
    return F.xxhash64(F.lit(seed), *(rows[f"`{name}`"] for name, kind in rows.dtypes if "map<" not in kind and "variant" not in kind))


def hash_bucket(order: Column, rows: int) -> Column:
    """A bucket number that rises with a uniform 64-bit hash; rows: how many rows the table has."""
    bits = max(0, (rows // BUCKET_ROWS).bit_length())
    # flipping the sign bit makes unsigned buckets rise with the signed hash
    return F.shiftrightunsigned(order.bitwiseXOR(F.lit(-(2**63))), 64 - bits) if bits else F.lit(0).cast("long")


def running_total(rows: DataFrame, group: str, bucket: Column, order: list[Column | str], amount: Column, before: str, total: str) -> DataFrame:
    """Add, for each row, the sum of `amount` over the earlier rows of its group, and over its whole group.

    bucket must rise with order. Sums by bucket give what lies before a bucket, and only a bucket's own rows
    are sorted together, so a group that holds most rows is spread over as many tasks as any others.
    `group` must not be null.
    """
    keyed = rows.withColumn("_bucket", bucket).withColumn("_amount", amount.cast("long"))
    sums = keyed.groupBy(group, "_bucket").agg(F.sum("_amount").alias("_sum"))
    by_group = Window.partitionBy(group)
    ahead = sums.select(
        group, "_bucket",
        F.coalesce(F.sum("_sum").over(by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_ahead"),
        F.sum("_sum").over(by_group).alias(total)).repartition(group, "_bucket")  # else the join could deal rows by group alone
    inside = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (keyed.join(ahead, [group, "_bucket"])
            .withColumn(before, F.col("_ahead") + F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
            .drop("_bucket", "_amount", "_ahead"))
