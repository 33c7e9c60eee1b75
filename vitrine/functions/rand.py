"""Seeded randomness that depends only on a seed and row keys.

``F.rand(seed)`` changes with the partitioning of its input, so a rerun on a
different cluster would draw differently. Here a draw is a pure function of
``(seed, keys...)``: the first 52 bits of ``md5("seed:key1:key2...")`` scaled to
[0, 1). The same value is obtained in DuckDB with
``('0x' || substr(md5(text), 1, 13))::BIGINT / 4503599627370496``.

Equal seeds and keys give equal draws, so each job's seed also names its purpose
(``"7:random split"``); otherwise a sample and a split would pick the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def hash_text(seed, *keys) -> Column:
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"), F.lit("")) for k in keys]
    return F.concat_ws(":", *parts)


def uniform(seed, *keys) -> Column:
    """Uniform draw in [0, 1) from the seed and the key columns (names or Columns)."""
    h = F.md5(hash_text(seed, *keys))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / F.lit(TWO_POW_52)


def normal(seed, *keys) -> Column:
    """Standard normal draw by Box-Muller over two independent uniforms."""
    u1 = uniform(f"{seed}:a", *keys)
    u2 = uniform(f"{seed}:b", *keys)
    # 1 - u1 lies in (0, 1], so the logarithm is finite.
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def uniform_sql(seed, *key_sql: str) -> str:
    """The DuckDB text of ``uniform`` for oracle queries."""
    keys = " || ':' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in key_sql)
    text = f"'{seed}' || ':' || {keys}" if key_sql else f"'{seed}'"
    return f"(('0x' || substr(md5({text}), 1, 13))::BIGINT / 4503599627370496.0)"
