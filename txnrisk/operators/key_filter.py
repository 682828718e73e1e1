"""A Bloom filter in Spark SQL that filters out most non-matching rows before a shuffle join.

Each key sets three bits of one 64-bit word. The words are stored in a table of at most `MAX_BLOCKS` rows (44 MB),
so a broadcast filter can cover about 40 times as many keys as broadcasting the keys directly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.functions.sql import array_of, named_columns, quote, with_columns
from txnrisk.sources.workspace import materialize

WORDS_PER_BLOCK = 16
BITS_PER_BLOCK = 64 * WORDS_PER_BLOCK
MAX_BLOCKS = 2**18

# The false positive rate is under 1% at BITS_PER_KEY and about 25% at MIN_BITS_PER_KEY.
BITS_PER_KEY = 16
MIN_BITS_PER_KEY = 3


def _bloom_position(key: StructType, blocks: int) -> dict[str, str]:
    """Return SQL expressions for a key's block, word and bit mask. Values are cast because the hash is type-dependent."""
    cast_exprs = (
        f"try_cast({quote(field.name)} AS {field.dataType.simpleString()})"
        for field in key
    )
    key_hash = f"xxhash64({', '.join(cast_exprs)})"
    return {
        "_filter_block": f"shiftrightunsigned({key_hash}, 32) % {blocks}",
        "_filter_word": f"int(shiftrightunsigned({key_hash}, 18) % {WORDS_PER_BLOCK})",
        "_filter_bits": " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
            for offset in (0, 6, 12)
        ),
    }


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches on the columns of `keys`, without shuffling them.

    Every row appears in exactly one output, and the comparison is null-safe. `key_count` is only used to size the
    filter. If it is too large for the filter to be effective, all rows are returned as possible matches.
    """
    if key_count * MIN_BITS_PER_KEY > MAX_BLOCKS * BITS_PER_BLOCK:
        return rows, rows.filter("false")
    position_exprs = _bloom_position(
        keys.schema,
        min(math.ceil((key_count + 1) * BITS_PER_KEY / BITS_PER_BLOCK), MAX_BLOCKS),
    )
    words_expr = array_of(
        f"bit_or(IF(_filter_word = {index}, _filter_bits, 0L))"
        for index in range(WORDS_PER_BLOCK)
    )
    bloom_df = (
        keys.select(*named_columns(**position_exprs))
        .groupBy("_filter_block")
        .agg(*named_columns(_filter_words=words_expr))
    )
    probed_df = with_columns(rows, **position_exprs).join(
        F.broadcast(materialize(bloom_df, "key_filter")), "_filter_block", "left"
    )
    might_contain = "(_filter_words[_filter_word] & _filter_bits) <=> _filter_bits"
    temp_columns = [*position_exprs, "_filter_words"]
    return probed_df.filter(might_contain).drop(*temp_columns), probed_df.filter(
        f"NOT ({might_contain})"
    ).drop(*temp_columns)
