"""Sample test data consistently across tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_publish.errors import ConfigurationError
from table_publish.functions.names import column

_HASH_BUCKETS = 1_000_000


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Return all rows for approximately `fraction` of the non-null keys.

    Sampling depends only on a hash of the seed and the key cast to string, so every table and
    every run selects the same keys without a join or a stored key list.
    """
    if not 0 <= fraction <= 1:
        raise ConfigurationError(f"the share must lie between 0 and 1, not {fraction}")
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), column(key).cast("string")), F.lit(_HASH_BUCKETS)
    )
    return df.filter(
        column(key).isNotNull() & (bucket < round(fraction * _HASH_BUCKETS))
    )
