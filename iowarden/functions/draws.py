"""Deterministic pseudo-random numbers derived from a hash of a row's values.

``rand``, ``sampleBy`` and ``randomSplit`` depend on row position, so their results change with the
file layout and can change when a task is retried. Hashing the values avoids both problems.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def hash_uniform(
    key_cols: Sequence[Column | str], salt: str, seed: int = SEED
) -> Column:
    """Return a uniform value in [0, 1) that is identical for rows with equal ``key_cols``.

    Different salts give independent values, so that sampling is not correlated with splitting.
    The 53-bit resolution supports even very small sampling fractions.
    """
    hash_value = F.xxhash64(F.lit(f"{salt}/{seed}"), *key_cols)
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)
