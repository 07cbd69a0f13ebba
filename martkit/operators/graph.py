"""Connected components of records linked through shared keys.

Records and keys form a bipartite graph: each record points to each of its
keys, so a key shared by many records costs one edge per record, never one
edge per pair. Components are found by minimum-label propagation: every key
takes the smallest label among its records and every record the smallest label
among its keys. The record that a replaced label names takes the new label too,
which joins whole groups at once, and then each record jumps to its label's own
label (pointer jumping), so that long chains need few rounds. All steps are joins and
aggregations that reduce per task before shuffling; the loop ends when no
label changes. The final label is the smallest record id of the component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import checkpoint_dir


def components(records: DataFrame, record_id: str, edges: DataFrame) -> DataFrame:
    """(record_id, component) for every record; ``edges`` holds (record_id, key)."""
    checkpoint_dir(records.sparkSession)
    links = edges.select(F.col(record_id).alias("_r"), F.col("key").alias("_k")).distinct() \
        .checkpoint(eager=True)
    labels = records.select(F.col(record_id).alias("_r"), F.col(record_id).alias("_l")).checkpoint(eager=True)
    while True:
        key_min = links.join(labels, "_r").groupBy("_k").agg(F.min("_l").alias("_kl"))
        rec_min = links.join(key_min, "_k").groupBy("_r").agg(F.min("_kl").alias("_rl"))
        step = (labels.join(rec_min, "_r", "left")
                .select("_r", F.col("_l").alias("_old"),
                        F.least(F.col("_l"), F.coalesce(F.col("_rl"), F.col("_l"))).alias("_l")))
        hooks = step.where("_l < _old").groupBy(F.col("_old").alias("_r")).agg(F.min("_l").alias("_hl"))
        step = step.join(hooks, "_r", "left").select("_r", "_old", F.least("_l", "_hl").alias("_l"))
        target = step.select(F.col("_r").alias("_t"), F.col("_l").alias("_tl"))
        jumped = (step.join(target, step["_l"] == target["_t"], "left")
                  .select("_r", "_old", F.least(F.col("_l"), F.coalesce(F.col("_tl"), F.col("_l"))).alias("_l"))
                  .checkpoint(eager=True))
        # The old label travels with each record, so the check scans the stored round only.
        changed = jumped.filter(F.col("_l") != F.col("_old")).limit(1).count()
        labels = jumped.select("_r", "_l")
        if changed == 0:
            return labels.select(F.col("_r").alias(record_id), F.col("_l").alias("component"))
