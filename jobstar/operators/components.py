"""Connected components of posting URLs linked through shared repost groups.

Two URLs are linked when landing rows of each share a *group* (here: the same
non-NULL company, title and description).  Rather than pairing every two
URLs of a group (quadratic in a hot group), the graph is kept bipartite,
URL - group, and components are found by minimum-label propagation:

* each group takes the smallest label among its URLs (a partial
  aggregation, so a hot group is cheap),
* each URL takes the smallest label among its groups,
* pointer jumping (a URL's label takes its label's label) shortens long
  chains, so the number of rounds grows with the logarithm of the path
  length rather than the path length,
* labels are checkpointed every round, which cuts lineage and keeps each
  round's plan small.

The loop ends when no label changes (a single number per round reaches the
driver).  The final label is the smallest URL of the component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, label): ``edges`` has (node, group); every node of ``nodes`` (column node) appears once.

    A node's label is the smallest node of its component.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("node", "group").distinct().checkpoint(eager=True)
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint(eager=True)
    while True:
        group_min = (edges.join(labels, "node").groupBy("group").agg(F.min("label").alias("group_label")))
        via_groups = (edges.join(group_min, "group").groupBy("node")
                      .agg(F.min("group_label").alias("via_group")))
        stepped = (labels.join(via_groups, "node", "left")
                   .select("node", F.least("label", F.coalesce("via_group", "label")).alias("label")))
        jumped = (stepped.alias("a").join(stepped.alias("b"), F.col("a.label") == F.col("b.node"), "left")
                  .select(F.col("a.node").alias("node"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        updated = jumped.checkpoint(eager=True)
        changed = (updated.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = updated
        if changed == 0:
            return labels


def posting_clusters(rows: DataFrame) -> DataFrame:
    """(job_url, cluster, cluster_size) for every distinct non-NULL posting URL."""
    urls = rows.where(F.col("job_url").isNotNull())
    linked = urls.where(F.col("company_name").isNotNull() & F.col("job_title").isNotNull()
                        & F.col("job_description").isNotNull())
    group = F.sha2(F.concat_ws("\u001f", F.col("company_name"), F.col("job_title"),
                               F.sha2(F.col("job_description"), 256)), 256)
    edges = linked.select(F.col("job_url").alias("node"), group.alias("group"))
    labels = connected_components(edges, urls.select(F.col("job_url").alias("node")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("job_url"), F.col("label").alias("cluster"), "cluster_size")
