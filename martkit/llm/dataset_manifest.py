"""Merkle manifest of a dataset: one root digest that vouches for every row.

Rows are leaves of one tree per group, in key order; the groups' roots are the leaves of a last
tree. Each level is a table of nodes. An equi-join with the computed places of a node's siblings
(place XOR 1 in a binary tree, slot offsets in a wider one) brings their digests beside it, and the
first node of each run then emits the parent. Going down again hands every node the siblings on
its way to the root, so a row can be proven with them alone.

Both sides of these joins grow with the data, so they are merged and never sent to the driver.

A digest is the lower-case hex SHA-256 of its inputs joined together; it is kept as 32 bytes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.numbering import number_rows
from martkit.session import checkpoint_dir, join_path

# Levels that a node looks up at once on the way down.
STRIDE = 6
_STEP = "struct<before:binary,after:binary>"


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value; NULL as a dash."""
    part = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
    return _digest(F.concat(*[part(c) for c in columns]))


def _beside_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Nodes with the digests of the siblings ``before`` and ``after`` them in their run."""
    slot = F.col("place") % fanout
    out = nodes
    for offset in range(1, fanout):
        place = F.col("place").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("place") - slot + (slot + offset) % fanout
        sibling = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("digest").alias(f"_{offset}"))
        out = (out.withColumn("_at", place)
               .join(sibling.hint("merge"), (F.col("tree") == F.col("_tree")) & (F.col("_at") == F.col("_place")), "left")
               .drop("_at", "_tree", "_place"))
    # The sibling at offset o sits after the node unless its slot wrapped around.
    found = lambda offsets, keep: F.concat(*[F.when(keep(o), F.coalesce(f"_{o}", F.lit(b""))).otherwise(F.lit(b"")) for o in offsets])
    offsets = range(1, fanout)
    return out.select("tree", "place", "size", "digest",
                      found(offsets, lambda o: slot + o >= fanout).alias("before"),
                      found(offsets, lambda o: slot + o < fanout).alias("after"))


def _stored(nodes: DataFrame) -> DataFrame:
    """Write nodes or rows to the shared checkpoint folder and read it back.

    A checkpoint would keep Spark's size estimate, which each self-join squares: after some fifteen
    levels that number alone fills the driver."""
    folder = join_path(checkpoint_dir(nodes.sparkSession), f"manifest-{uuid.uuid4().hex}")
    nodes.write.parquet(folder)
    return nodes.sparkSession.read.schema(nodes.schema).parquet(folder)


def _parent(digest: Column, before: Column, after: Column) -> Column:
    return _digest(_text(F.concat(before, digest, after)))


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """Node tables (tree, place, size, digest, before, after) from the leaves to the roots.

    ``size`` counts the nodes that a tree has on the level; a tree ends where it is one."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [], leaves
    while largest > 1:
        levels.append(_stored(_beside_siblings(nodes, fanout)))
        nodes = (levels[-1].where((F.col("place") % fanout == 0) & (F.col("size") > 1))
                 .select("tree", F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("size") / fanout).alias("size"),
                         _parent(F.col("digest"), F.col("before"), F.col("after")).alias("digest")))
        largest = -(-largest // fanout)
    levels.append(_stored(nodes.withColumns({"before": F.lit(b""), "after": F.lit(b"")})))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    found = levels[0].where("size = 1")
    for level in levels[1:]:
        found = found.union(level.where("size = 1"))
    return found.select("tree", "digest")


def _ways(levels: list[DataFrame], fanout: int) -> DataFrame:
    """(tree, place, way): for each leaf, the siblings on its way up to its tree's root.

    A node looks up its ancestors over a stride of levels at once, then takes on the way of the
    last one. Few leaves share an ancestor within a stride, so no node is asked for too often."""
    way = None
    for base in reversed(range(0, len(levels), STRIDE)):
        part = levels[base:base + STRIDE]
        steps = [level.where("size > 1").select(F.col("tree").alias("_tree"), F.lit(height).alias("_height"),
                                                F.col("place").alias("_place"), "before", "after") for height, level in enumerate(part)]
        known = steps[0]
        for step in steps[1:]:
            known = known.union(step)
        up = F.element_at(F.array(*[F.floor(F.col("place") / fanout ** h) for h in range(len(part))]), F.col("height") + 1)
        asked = (part[0].select("tree", "place", F.explode(F.sequence(F.lit(0), F.lit(len(part) - 1))).alias("height")).withColumn("up", up))
        step = F.when(F.col("before").isNotNull(), F.struct("height", "before", "after"))
        own = (asked.join(known.hint("merge"), F.expr("tree = _tree and height = _height and up = _place"), "left")
               .groupBy("tree", "place").agg(F.array_sort(F.collect_list(step)).alias("steps"))
               .select("tree", "place", F.transform("steps", lambda s: F.struct(s["before"].alias("before"), s["after"].alias("after"))).alias("way")))
        if way is not None:
            upper = way.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("way").alias("_rest"))
            above = F.floor(F.col("place") / fanout ** STRIDE)
            own = (own.join(upper.hint("merge"), (F.col("tree") == F.col("_tree")) & (above == F.col("_place")), "left")
                   .select("tree", "place", F.concat("way", F.coalesce("_rest", F.array().cast(f"array<{_STEP}>"))).alias("way")))
        way = own
    return way


def fold(digest: Column, way: Column) -> Column:
    """The root that a row's digest leads to by its siblings."""
    return F.aggregate(way, digest, lambda d, step: _parent(d, step["before"], step["after"]))


def proof_digest(way: Column) -> Column:
    """Digest of all siblings of a way, from the row to the root and left to right."""
    return _digest(_text(F.aggregate(way, F.lit(b""), lambda all_, step: F.concat(all_, step["before"], step["after"]))))


def manifest(rows: DataFrame, group: str, key: str, digest: str, fanout: int = 2) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``way``, the siblings that prove the row.

    ``digest`` names a column made by ``row_digest``. The rows of a group follow each other by
    ``key``, NULL first and equal keys by digest; groups follow each other bytewise, NULL first.
    Equal rows are leaves of their own. Rows may have further columns of any name but those three
    and names that start with an underscore. No rows give no rows.
    """
    checkpoint_dir(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    held = number_rows(rows.withColumns({"_group": tree, "_key": F.col(key), "_digest": F.col(digest)}),
                       [F.col("_key").asc_nulls_first(), F.col("_digest")], name="_at", start=0, group=["_group"]).checkpoint()
    sizes = held.groupBy("_group").agg(F.count("*").alias("size"))
    leaves = (held.select("_group", F.col("_at").alias("place"), F.col("_digest").alias("digest")).join(sizes, "_group")
              .select(F.col("_group").alias("tree"), "place", "size", "digest"))
    levels = _levels(leaves, fanout)

    groups = number_rows(_roots(levels), [F.col("tree")], name="place", start=0).checkpoint()
    count = F.lit(groups.count()).cast("long")
    upper = _levels(groups.select(F.lit("").alias("tree"), "place", count.alias("size"), "digest"), fanout)
    top = (groups.join(_ways(upper, fanout).select("place", F.col("way").alias("_upper")), "place")
           .crossJoin(F.broadcast(_roots(upper).select(F.col("digest").alias("root"))))
           .select(F.col("tree").alias("_group"), F.col("digest").alias("subroot"), "root", "_upper"))
    ways = _ways(levels, fanout).select(F.col("tree").alias("_group"), F.col("place").alias("_at"), F.col("way").alias("_way"))
    return (held.join(ways.hint("merge"), ["_group", "_at"]).join(top, "_group")
            .select(*rows.columns, "subroot", "root", F.concat("_way", "_upper").alias("way")))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, one tree per language, checked against documents of which
    about one in seven was tampered with: its stored length is one too many."""
    docs = spark.read.parquet(join_path(data_dir, "documents.parquet"))
    columns = lambda length: [F.col("doc_id"), F.col("source"), F.col("lang"), length, F.col("text")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select("doc_id", "lang", row_digest(*columns(F.col("n_chars"))).alias("leaf"),
                         F.when(tampered, row_digest(*columns(F.col("n_chars") + 1))).alias("seen"))
    # Stored first, as numbering reads its rows twice and would hash every text again.
    proven = manifest(_stored(leaves), "lang", "doc_id", "leaf")
    folded = fold(F.coalesce("seen", "leaf"), F.col("way"))
    return proven.select("doc_id", *[_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")],
                         _text(proof_digest(F.col("way"))).alias("proof_sha256"), _text(folded).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
