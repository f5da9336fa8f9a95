"""Blocked Bloom filters as small tables, for keeping rows that cannot match out of a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflux.session import checkpoint_root

#: 64-bit blocks of a filter: it has 262,144 rows at most, however many keys go in, so it can always be broadcast.
#: More keys only let more rows through to the exact join behind it.
FILTER_BLOCKS = 1 << 18

#: Bits that each key sets in its block.
BITS = 5


def bloom_filter(keys: DataFrame, key: str, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """The filter of a key column, as rows ``_block, _bits``."""
    return keys.groupBy(_block(key, blocks).alias("_block")).agg(F.bit_or(_mask(key)).alias("_bits"))


def probe(rows: DataFrame, key: str, bloom: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Add ``_possible``: false where the key is certainly not in the filter."""
    joined = rows.withColumn("_block", _block(key, blocks)).join(F.broadcast(bloom), "_block", "left")
    possible = F.coalesce(F.col("_bits").bitwiseAND(_mask(key)) == _mask(key), F.lit(False))
    return joined.select(*[joined[c] for c in rows.columns], possible.alias("_possible"))


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``dropped``; only rows that may be in it are shuffled. Null keys stay. Columns may have any name."""
    checkpoint_root(rows.sparkSession)
    keys = dropped.select(F.col(key).alias("key")).distinct().checkpoint()
    packed = rows.select(F.col(key).alias("key"), F.struct(*rows.columns).alias("row"))
    probed = probe(packed, "key", bloom_filter(keys, "key"))
    left = probed.where("_possible").join(keys, "key", "left_anti").select("row").union(probed.where("not _possible").select("row"))
    return left.select("row.*")


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _mask(key: str) -> Column:
    """Bits chosen by five groups of six bits of a second hash."""
    second = F.xxhash64(F.lit(1), key)
    mask = F.lit(0).cast("long")
    for n in range(BITS):
        place = F.shiftrightunsigned(second, 6 * n).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask
