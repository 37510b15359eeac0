"""Many-to-one lookup joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowake.workspace import Measured, materialize_with_size

# Outliers among the most frequent keys are salted. No other key holds more than
# 2 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Measured,
    join_keys: Sequence[str],
    how: str = "left",
    skewed: bool = True,
) -> DataFrame:
    """Join ``df`` to ``lookup`` with a ``left``, ``inner``, ``semi`` or ``anti`` join.

    The lookup table is measured first and broadcast only if it is small. Otherwise both sides are
    shuffled, with hot keys salted across all partitions. Detecting hot keys takes an extra pass
    over ``df``, so set ``skewed=False`` when skew is impossible. Null keys never match.
    """
    lookup = lookup if isinstance(lookup, Measured) else materialize_with_size(lookup)
    if lookup.is_small:
        return df.join(F.broadcast(lookup.frame), list(join_keys), how)
    if not skewed:
        return df.join(lookup.frame.hint("merge"), list(join_keys), how)
    return _salted_join(df, lookup.frame, join_keys, how)


def _salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*join_keys)
    top_key_counts = (
        df.groupBy(key_hash).count().orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    )
    baseline_count = (
        top_key_counts[-1]["count"] if len(top_key_counts) == MAX_HOT_KEYS else 0
    )
    hot_key_hashes = [
        key for key, count in top_key_counts if count > 2 * max(baseline_count, 1)
    ]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(key_hash.isin(hot_key_hashes), num_partitions).otherwise(1)

    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(
        replicated_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")
