"""Connected components of bags linked by shared content.

Bags and checksums form a bipartite graph.  Labels start as each bag's own
``bucket/bag`` key; every round a checksum takes the smallest label among
its bags, each bag takes the smallest label among its checksums, and each
label then jumps to its own label (pointer jumping), which halves chain
lengths so rounds grow with the logarithm of a component's diameter.  The
label table is checkpointed to the shared checkpoint folder every round to
keep lineage short, and the edge table is checkpointed once so rounds
never recompute it from the ledger.  Checksums held by a single bag cannot link anything
and are dropped before the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagwatch import schemas
from bagwatch.sources.storage import shared_scratch_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(key, label)`` for every key of ``edges(key, link)``; label = smallest key of its component."""
    spark = edges.sparkSession
    shared_scratch_root(spark)
    edges = edges.checkpoint()
    labels = edges.select("key").distinct().withColumn("label", F.col("key")).checkpoint()
    while True:
        by_link = edges.join(labels, "key").groupBy("link").agg(F.min("label").alias("label"))
        spread = edges.join(by_link, "link").groupBy("key").agg(F.min("label").alias("label"))
        jumped = (
            spread.alias("a")
            .join(spread.alias("b"), F.col("a.label") == F.col("b.key"), "left")
            .select(F.col("a.key"), F.least(F.col("a.label"), F.col("b.label")).alias("label"))
        ).checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("label", "before"), "key")
            .where(F.col("label") != F.col("before"))
            .limit(1)
            .count()
        )
        labels = jumped
        if not changed:
            return labels


def content_clusters(current: DataFrame) -> DataFrame:
    """Per bag of ``current``: the cluster (smallest ``bucket/bag`` key) and its size.

    Two bags are linked when they hold a common checksum other than the
    empty-file MD5; bags without links are clusters of size one.
    """
    bags = current.select("bucket", "bag").distinct().withColumn(
        "key", F.concat("bucket", F.lit("/"), "bag")
    )
    held = (
        current.where(F.col("file_md5sum") != schemas.EMPTY_MD5)
        .select("bucket", "bag", F.col("file_md5sum").alias("link"))
        .distinct()
    )
    shared = held.groupBy("link").agg(F.count("*").alias("n")).where(F.col("n") >= 2).select("link")
    edges = (
        held.join(shared, "link", "left_semi")
        .select(F.concat("bucket", F.lit("/"), "bag").alias("key"), "link")
    )
    labels = connected_components(edges)
    clustered = bags.join(labels, "key", "left").withColumn("cluster", F.coalesce("label", "key"))
    sizes = clustered.groupBy("cluster").agg(F.count("*").cast("long").alias("cluster_size"))
    return clustered.join(sizes, "cluster").select("bucket", "bag", "cluster", "cluster_size")
