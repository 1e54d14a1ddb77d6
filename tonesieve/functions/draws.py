"""Random draws that depend on nothing but a key.

``rand()`` and ``sample()`` depend on how rows are partitioned and ordered, so a task that is run again
after an executor is lost can draw other rows. A hash of the key gives the same answer every time, needs
no caching, and keeps all copies of a comment on the same side of a split.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 0

_DOUBLE_BITS = 53


def uniform(key: Column | str, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """A double in [0, 1). Draws for different purposes or seeds are independent."""
    digest = xxhash64(lit(f"{seed}:{purpose}"), key)
    return shiftrightunsigned(digest, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def portable_hash_bucket(key: Column | str, purpose: str, sides: int) -> Column:
    """An int below ``sides`` that any system can reproduce: 32 bits of the MD5 of ``purpose:key``."""
    digest = md5(concat(lit(f"{purpose}:"), key))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % sides).cast("int")
