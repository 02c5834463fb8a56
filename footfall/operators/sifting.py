"""Bitmap pre-filtering to avoid shuffling rows that cannot match a join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    xxhash64,
)

_BITMAP_WORDS = 2**20


def split_by_key_bitmap(
    df: DataFrame, lookup: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup`` and rows that cannot.

    ``lookup`` should be materialized. Its keys are broadcast as a fixed-size bitmap (a single-hash
    Bloom filter), so the false positive rate grows with the number of keys.
    """
    # Align the key types, since equal values of different types can hash differently.
    lookup = lookup.select(*(col(key).cast(df.schema[key].dataType) for key in keys))
    word_idx = pmod(xxhash64(*keys), _BITMAP_WORDS)
    bit_idx = pmod(xxhash64(*keys, *keys), 64).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_idx))
    bitmap = broadcast(
        lookup.groupBy(word_idx.alias("_word")).agg(bitmask.alias("_bits"))
    )
    is_set = (word_idx == col("_word")) & (getbit("_bits", bit_idx) == 1)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")
