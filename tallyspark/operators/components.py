"""Connected components of records that share keys.

Records linked through a shared key form one component.  Instead of
listing every pair of records under a key (quadratic in the key's size),
records and keys form a bipartite graph and labels propagate through it:
each key takes the smallest label of its records, each record the smallest
label of its keys, until nothing changes.  Every step is a grouped minimum,
partial on the map side, so a key shared by very many records costs one row
per task.  The number of rounds follows the components' diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, node: str, key: str, label: str = "component") -> DataFrame:
    """Component label (smallest node id) for every node of ``edges(node, key)``.

    Nodes are numeric ids; every node must appear in ``edges`` (give an
    isolated node a key of its own).  Returns ``(node, label)``.
    """
    edges = edges.select(node, key).distinct().checkpoint(eager=True)
    labels = edges.select(node).distinct().withColumn(label, F.col(node)).checkpoint(eager=True)
    while True:
        key_label = edges.join(labels, node).groupBy(key).agg(F.min(label).alias("_k"))
        new = edges.join(key_label, key).groupBy(node).agg(F.min("_k").alias("_n"))
        nxt = labels.join(new, node).select(node, F.least(label, "_n").alias(label)).checkpoint(eager=True)
        changed = nxt.join(labels.withColumnRenamed(label, "_old"), node) \
            .where(F.col(label) != F.col("_old")).limit(1).count()
        labels = nxt
        if changed == 0:
            return labels
