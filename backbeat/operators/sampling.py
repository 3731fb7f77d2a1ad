"""Deterministic sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import md5

_HEX_DIGITS = 16


def sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` distinct rows with the smallest MD5 digests of ``key``.

    Rows with the same key must be exact duplicates. Digests are uniformly distributed, so a cutoff
    is estimated from the row count and only rows below it are shuffled. If duplicates leave too
    few distinct keys, the cutoff is raised until there are enough or all rows are included.
    """
    digest = md5(key)
    candidates = df.distinct()
    fraction = 2 * max(sample_size, 1) / max(df.count(), 1)
    while fraction < 1:
        below_cutoff = df.where(
            digest < f"{int(fraction * 16**_HEX_DIGITS):0{_HEX_DIGITS}x}"
        )
        if below_cutoff.select(key).distinct().count() >= sample_size:
            candidates = below_cutoff.distinct()
            break
        fraction *= 16
    return candidates.orderBy(digest, key).limit(sample_size)
