"""Setting apart, without a shuffle, the few rows of a large table that a set of keys concerns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A filter takes at most 16 MB, which admits about one stranger in a hundred among ten million keys.
MAX_WORDS = 1 << 21

_HASH = "_key_hash"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright({_HASH}, {start}) & 63))" for start in (46, 52, 58)
)


def split_by_bloom_filter(
    rows: DataFrame, hashed: Column, wanted: DataFrame, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be wanted, and those whose key is surely not. Rows with equal keys stay together.

    ``hashed`` is a 64-bit hash of a row's key, and ``wanted`` has one column of such hashes. They are gathered into a
    Bloom filter of at most ``max_words`` words, a power of two. A crowded filter only adds rows to the first part.
    """
    word = F.expr(f"{_HASH} & {max_words - 1}")
    filled = (
        wanted.toDF(_HASH).groupBy(word).agg(F.bit_or(F.expr(_BIT_MASK_SQL))).toArrow()
    )
    words = np.zeros(min(1 << len(filled).bit_length(), max_words), np.int64)
    np.bitwise_or.at(words, filled[0].to_numpy() & len(words) - 1, filled[1].to_numpy())
    shared = rows.sparkSession.createDataFrame(
        pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    )
    own_word = F.get(shared.scalar(), F.expr(f"int({_HASH} & {len(words) - 1})"))
    may_be_wanted = own_word.bitwiseAND(F.expr(_BIT_MASK_SQL)) == F.expr(_BIT_MASK_SQL)
    # The generator keeps the hash from being computed again for each of its bits.
    rows = rows.withColumn(_HASH, F.explode(F.array(hashed)))
    return rows.filter(may_be_wanted).drop(_HASH), rows.filter(~may_be_wanted).drop(
        _HASH
    )
