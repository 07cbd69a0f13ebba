"""Reply threads from quoted mail: quotes are linked to the messages they repeat, then removed.

The lines and paragraphs of each quote level are normalised and hashed, so that a quote may leave
out parts of a message. The nearest level with words of another message of the conversation names
the parent: the message that wrote most of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import checkpoint_dir

_MARKS = r"^(?:> ?)*"


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def quote_levels(text: Column) -> Column:
    """Array of (level, body) for the lines of a text; level counts the quote marks, which the body lacks."""
    marked = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"),
                         lambda x: F.struct(x.alias("line"), F.regexp_extract(x, _MARKS, 0).alias("marks")))
    return F.transform(marked, lambda x: F.struct(
        _count(x["marks"], ">").alias("level"), F.substr(x["line"], F.length(x["marks"]) + 1).alias("body")))


def passage(lines: Column, level: Column) -> Column:
    """The text at one quote level of ``quote_levels``."""
    own = F.filter(lines, lambda x: x["level"] == level)
    return F.btrim(F.array_join(F.transform(own, lambda x: x["body"]), "\n"), F.lit(" \n"))


def _parts(text: Column) -> Column:
    """Array of (digest, size) of a passage, its paragraphs, lines and pairs of lines, without regard to case and white space."""
    def tidy(pieces: Column) -> Column:
        return F.filter(F.transform(pieces, lambda x: F.lower(F.trim(F.regexp_replace(x, r"\s+", " ")))), lambda x: x != "")

    def joined(lines: Column) -> Column:
        last = F.greatest(F.size(lines) - 1, F.lit(0))
        pairs = F.zip_with(F.slice(lines, 1, last), F.slice(lines, 2, last), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.concat(lines, pairs, F.array(F.array_join(lines, " ")))

    # One-element arrays give a name to what is used twice, so that it is computed once.
    found = F.flatten(F.transform(F.array(text), lambda t: F.concat(
        F.flatten(F.transform(F.array(tidy(F.split(t, "\n"))), joined)), tidy(F.split(t, r"\n\s*\n")))))
    return F.transform(F.filter(F.array_distinct(found), lambda x: x != ""),
                       lambda x: F.struct(F.xxhash64(x).alias("digest"), F.length(x).alias("size")))


def _nearest_writers(quotes: DataFrame, written: DataFrame, block: int = 1024) -> DataFrame:
    """``quotes`` (conv_id, digest, turn, level, size) with ``source``, the latest earlier turn that wrote the same.

    Turns meet in blocks, and each block hands only its latest writer on, so that words repeated
    through a long conversation do not gather in one task.
    """
    keys = ["conv_id", "digest"]
    asked = quotes.withColumn("writer", F.lit(None).cast("long"))
    wrote = (written.join(quotes.select(*keys).distinct(), keys, "left_semi").distinct()
             .select(*keys, "turn", F.lit(None).cast("long").alias("level"), F.lit(None).cast("int").alias("size"), F.col("turn").alias("writer")))
    both = asked.unionByName(wrote).withColumn("block", F.floor(F.col("turn") / block))
    within = Window.partitionBy(*keys, "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    handed = both.groupBy(*keys, "block").agg(F.max("writer").alias("latest")).withColumn("handed", F.max("latest").over(before)).drop("latest")
    return (both.withColumn("near", F.max("writer").over(within)).where("writer is null").join(handed, [*keys, "block"])
            .select(*quotes.columns, F.coalesce("near", "handed").alias("source")))


def reply_threads(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, reply_to, root_turn, depth, role, text) for ``messages`` (conv_id, turn, role, text).

    ``reply_to`` is the turn of the message of which most is quoted, null if there is none before;
    what several messages wrote counts for the latest before the reply. Sorting by root_turn, depth and turn gives reply
    order. Messages of quotes only or without text are nobody's parent. Repeated rows are one message; messages without
    conv_id or turn are nobody's reply. No messages give no rows.
    """
    checkpoint_dir(messages.sparkSession)
    lines = F.col("lines")
    levels = F.filter(F.array_distinct(F.transform(lines, lambda x: x["level"])), lambda n: n > 0)
    quotes = F.flatten(F.transform(levels, lambda n: F.transform(_parts(passage(lines, n)), lambda x: F.struct(
        n.alias("level"), x["digest"].alias("digest"), x["size"].alias("size")))))
    posts = (messages.select("conv_id", "turn", "role", quote_levels(F.col("text")).alias("lines"))
             .select("conv_id", "turn", "role", passage(lines, F.lit(0)).alias("text"), quotes.alias("quotes"))
             .distinct().checkpoint())
    written = posts.select("conv_id", F.col("turn").cast("long").alias("turn"), F.inline(_parts(F.col("text")))).drop("size")
    span = written.groupBy("conv_id", "digest").agg(F.min("turn").alias("first"), F.max("turn").alias("last"))
    asked = (posts.select("conv_id", F.col("turn").cast("long").alias("turn"), F.inline("quotes")).join(span, ["conv_id", "digest"])
             .where("first < turn").select("conv_id", "digest", "turn", F.col("level").cast("long").alias("level"), "size", "last").checkpoint())
    # Only what was written both before and after a reply needs a search for the nearest writer.
    found = (asked.where("last < turn").withColumnRenamed("last", "source")
             .unionByName(_nearest_writers(asked.where("last >= turn").drop("last"), written)))
    parents = (found.groupBy("conv_id", "turn", "level", "source").agg(F.sum("size").alias("size"))
               .groupBy("conv_id", "turn").agg(F.min_by("source", F.struct("level", -F.col("size"), -F.col("source"))).alias("reply_to")))
    parents = parents.checkpoint()
    answered = parents.select("conv_id", F.col("turn").alias("reply_to"), F.lit(True).alias("open"))
    steps = (parents.join(answered, ["conv_id", "reply_to"], "left")
             .select("conv_id", "turn", "reply_to", F.col("reply_to").alias("root_turn"), F.lit(1).cast("long").alias("depth"),
                     F.coalesce("open", F.lit(False)).alias("open")).checkpoint())
    # A reply is open while the message it points at is a reply too; it then takes over that one's pointer.
    while not steps.where("open").isEmpty():
        above = steps.select("conv_id", F.col("turn").alias("root_turn"), F.col("root_turn").alias("next"),
                             F.col("depth").alias("more"), F.col("open").alias("still"))
        moved = steps.where("open").join(above, ["conv_id", "root_turn"]).select(
            "conv_id", "turn", "reply_to", F.col("next").alias("root_turn"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("still").alias("open"))
        steps = steps.where("not open").union(moved).checkpoint()
    return (posts.join(steps, ["conv_id", "turn"], "left")
            .select("conv_id", "turn", "reply_to", F.coalesce("root_turn", "turn").alias("root_turn"),
                    F.coalesce("depth", F.lit(0).cast("long")).alias("depth"), "role", "text"))
