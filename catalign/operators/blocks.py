"""Split a table into hash blocks of bounded row count.

Used where a catalog side is broadcast: beyond the broadcast bound the catalog
is searched block by block, each block within the bound. Blocks are chosen by
hashing a key column; a block that comes out over the bound (hash blocks are
uneven on small tables) is split again with another hash seed. Each round
counts block sizes in one small aggregate job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 8


def bounded_blocks(df: DataFrame, key: str, max_rows: int, total: int | None = None) -> list[Column]:
    """Filters that split ``df`` into disjoint blocks of at most ``max_rows``
    rows each, covering every row. One ``True`` filter when ``df`` fits."""
    max_rows = max(1, int(max_rows))
    n = df.count() if total is None else total
    if n <= max_rows:
        return [F.lit(True)]
    done: list[Column] = []
    pending: list[tuple[Column, int]] = [(F.lit(True), n)]
    for salt in range(1, MAX_ROUNDS + 1):
        again: list[tuple[Column, int]] = []
        for cond, rows in pending:
            parts = -(-rows * 5 // (4 * max_rows))
            h = F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(parts))
            sizes = df.filter(cond).groupBy(h.alias("_block")).count().collect()
            for r in sizes:
                sub = cond & (h == F.lit(r["_block"]))
                if r["count"] <= max_rows:
                    done.append(sub)
                else:
                    again.append((sub, r["count"]))
        if not again:
            return done
        pending = again
    raise ValueError(f"cannot split {key} into blocks of {max_rows} rows: too many equal keys")
