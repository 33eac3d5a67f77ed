"""Connected components of large graphs, and comparing all members of large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.tables import kept


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in `edges` (a, b: long, not NULL).

    A component is named by its smallest id.  Each round first links every
    node's larger neighbours to the smallest node around it, then its smaller
    neighbours, until all edges point straight at the smallest id; that takes
    about as many rounds as the longest path has binary digits.  Only edges
    are moved, and the smallest neighbour is found before the shuffle.
    """
    state = None
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    while True:
        links = kept(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
        links = kept(links.join(lowest, "b").select("a", F.least("b", "low").alias("b")).distinct(), "links")
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        lower = links.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = lower.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
    members = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)


def paired_blocks(rows: DataFrame, members: DataFrame, group: str, load: Column) -> DataFrame:
    """Deal groups out so that every two members of one meet in exactly one task.

    A group is cut by a hash of `id` into blocks of a `load` of about 1; each
    pair of its blocks, (`first`, `second`), is a task.  A row is in as many of
    them as its group has blocks, and `own` says which block is its own.
    `members` has the same groups and loads as `rows`, without large columns.
    """
    blocks = members.groupBy(group).agg(F.ceil(F.sum(load)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (
        rows.join(blocks, group).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
    )
