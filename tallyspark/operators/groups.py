"""Groups of values that a table of links connects, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.sources.stored import stored


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """``member`` and ``group`` for every value in columns ``a`` and ``b``; linked values share a group, its smallest member.

    The direction of a link doesn't matter, nor do repeated links, circles and links from a value to itself. A
    link with a NULL end counts for neither end.

    Each round a value takes the smallest group around it, and then the group of that one, which halves what is
    left of a long chain. Rounds run until nothing changes; each is stored, and only whether any value changed
    comes to the driver.
    """
    ends = links.select(F.col(a).alias("member"), F.col(b).alias("near")).where("member IS NOT NULL AND near IS NOT NULL")
    both = ends.union(ends.select("near", "member"))
    around = stored(both.union(both.select("member", "member")).distinct(), "linked_groups")
    groups = around.groupBy("member").agg(F.min("near").alias("group"))
    while True:
        lowest = around.join(groups.withColumnRenamed("member", "near"), "near").groupBy("member").agg(F.min("group").alias("group"))
        theirs = groups.select(F.col("member").alias("group"), F.col("group").alias("its_group"))
        before = groups.withColumnRenamed("group", "before")
        found = stored(lowest.join(theirs, "group").join(before, "member").select("member", F.col("its_group").alias("group"), "before"), "linked_groups")
        groups = found.select("member", "group")
        if found.where("group <> before").isEmpty():
            return groups
