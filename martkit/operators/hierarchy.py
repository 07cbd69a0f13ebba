"""Walking a parent-pointer hierarchy level by level with joins.

Each step joins the current frontier (employee, manager at depth d, path) to
the parent links once, so the number of Spark jobs grows with the depth of the
tree, not with its size. Each level is checkpointed to keep plans short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import checkpoint_dir


def ancestor_pairs(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(node, ancestor, depth) for every ancestor reachable through ``parent``.

    A chain stops at a NULL parent or a parent id that is not a node, and
    before it would revisit a node already on it, so cycles end.
    """
    checkpoint_dir(nodes.sparkSession)
    ids = nodes.select(F.col(node).alias("_id")).distinct()
    links = (nodes.filter(F.col(parent).isNotNull())
             .join(ids, F.col(parent) == F.col("_id"))
             .select(F.col(node).alias("_child"), F.col(parent).alias("_parent")))
    level = (links.filter(F.col("_child") != F.col("_parent"))
             .select(F.col("_child").alias("node"), F.col("_parent").alias("ancestor"), F.lit(1).alias("depth"),
                     F.array(F.col("_child"), F.col("_parent")).alias("_path"))
             .checkpoint(eager=True))
    levels = [level]
    while not level.isEmpty():
        level = (level.join(links, level["ancestor"] == links["_child"])
                 .filter(~F.array_contains(F.col("_path"), F.col("_parent")))
                 .select("node", F.col("_parent").alias("ancestor"), (F.col("depth") + 1).alias("depth"),
                         F.array_append(F.col("_path"), F.col("_parent")).alias("_path"))
                 .checkpoint(eager=True))
        levels.append(level)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionAll(lv)
    return out.drop("_path")
