"""Benchmark passages in documents, with a few edits allowed.

An item with a budget of k edits is cut into k + 1 pieces; any copy within the budget holds one
piece unchanged. Exact piece hits propose places, and Myers' bit-parallel distance confirms them.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import join_path


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def best_match(item: str, text: str) -> int:
    """Least edit distance between ``item`` and any substring of ``text`` (Myers 1999)."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best = score
    for c in text:
        eq = masks.get(c, 0)
        zero = ((((eq | down) & up) + up) ^ up) | eq | down
        plus, minus = down | (full & ~(zero | up)), up & zero
        score += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | (full & ~(zero | plus)), plus & zero
        best = min(best, score)
    return best


def _budget(item: str, edit_rate: float, exact_under: int) -> int:
    """Edits allowed in a copy of an item; short items allow none."""
    return int(len(item) * edit_rate) if len(item) >= exact_under else 0


def _within_word(text: str, at: int) -> bool:
    """Whether a word runs across this place; scripts written without spaces, from U+2E80 on, have no such words."""
    around = text[at - 1:at + 1] if at > 0 else ""
    return len(around) == 2 and around.isalnum() and max(around) < "\u2e80"


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[int, str], ...], edit_rate: float, exact_under: int):
    pieces: dict[str, list[tuple[int, int]]] = {}
    for n, (_, text) in enumerate(items):
        parts = _budget(text, edit_rate, exact_under) + 1
        cuts = [i * len(text) // parts for i in range(parts + 1)]
        for a, b in zip(cuts, cuts[1:]):
            pieces.setdefault(text[a:b], []).append((n, b))
    found = ahocorasick.Automaton()
    for piece, places in pieces.items():
        found.add_word(piece, places)
    found.make_automaton()
    return found


def matches(text: str, items: tuple[tuple[int, str], ...], edit_rate: float, exact_under: int = 40) -> dict[int, int]:
    """Item id -> edits of its best copy in ``text``, for the items found within their budget."""
    best: dict[int, int] = {}
    tried: set[tuple[int, int]] = set()
    for end, places in _automaton(items, edit_rate, exact_under).iter(text):
        for n, b in places:
            item_id, item = items[n]
            start, budget = end + 1 - b, _budget(item, edit_rate, exact_under)
            if best.get(item_id) == 0 or (n, start) in tried:
                continue
            tried.add((n, start))
            if len(item) < exact_under and (_within_word(text, start) or _within_word(text, start + len(item))):
                continue
            edits = 0 if text.startswith(item, max(start, 0)) else best_match(
                item, text[max(0, start - budget):start + len(item) + budget])
            if edits <= budget:
                best[item_id] = min(edits, best.get(item_id, edits))
    return best


def contaminated(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05, exact_under: int = 40,
                 block_chars: int = 4_000_000) -> DataFrame:
    """(doc_id, item_id, edits) for each benchmark item found in a document.

    Case and runs of white space are ignored. A copy may differ by ``edit_rate`` edits a character;
    items under ``exact_under`` characters count only unchanged and as whole words. Items are broadcast in blocks of about ``block_chars``, one pass over ``docs`` each.
    Null and empty texts and items match nothing; repeated rows give repeated results.
    """
    spark = docs.sparkSession

    def search(items):
        shared = spark.sparkContext.broadcast(tuple(items))

        def run(batches):
            for batch in batches:
                rows = [(d, i, e) for d, t in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                        for i, e in matches(normalised(t), shared.value, edit_rate, exact_under).items()]
                yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)],
                                                 ["doc_id", "item_id", "edits"])
        return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, edits long")

    found, block, size = None, [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        text = normalised(row.text)
        if text:
            block.append((row.item_id, text))
            size += len(text)
        if size >= block_chars:
            found, block, size = search(block) if found is None else found.union(search(block)), [], 0
    if block:
        found = search(block) if found is None else found.union(search(block))
    return spark.createDataFrame([], "doc_id long, item_id long, edits long") if found is None else found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return contaminated(*(spark.read.parquet(join_path(data_dir, f"{t}.parquet")) for t in ("documents", "benchmark")))
