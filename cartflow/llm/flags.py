"""Sets of hashes as tables of flags: small enough to send to every task, whatever the data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE = 32_768  # flags in one bitmap that Spark builds


def flag_table(found: DataFrame, bits: int, column: str = "flag") -> np.ndarray | None:
    """``2 ** bits`` packed flags with those in ``column`` set; None if there are none."""
    pages = found.groupBy((F.col(column) / PAGE).cast("int").alias("page")).agg(
        F.bitmap_construct_agg(F.col(column) % PAGE).alias("bits")).collect()
    if not pages:
        return None
    table = np.zeros(max(1 << bits, PAGE) // 8, dtype=np.uint8)
    for p in pages:
        table[p["page"] * PAGE // 8 : (p["page"] + 1) * PAGE // 8] = np.frombuffer(p["bits"], dtype=np.uint8)
    return table


def is_set(table: np.ndarray, flag: np.ndarray) -> np.ndarray:
    """Whether each ``flag`` is set."""
    return (table[flag >> 3] >> (flag & 7).astype(np.uint8)) & 1 > 0
