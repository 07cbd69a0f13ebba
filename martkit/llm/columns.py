"""Names for working columns that leave a table's own columns alone."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare_name(frame: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``frame`` has that name in any case."""
    taken = {c.lower() for c in frame.columns}
    while base.lower() in taken:
        base += "_"
    return base
