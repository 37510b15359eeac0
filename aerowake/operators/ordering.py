"""Order-dependent operations that stay distributed when keys are skewed.

A plain window sends all rows of a key to one task. These helpers either reduce each key's rows
before the shuffle, or split them into buckets and carry one summary row from bucket to bucket.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowake.functions.periods import period_number

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
AggregateSpec = tuple[Callable[[Column | str], Column], Column]


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key.

    Nulls sort lowest, and null keys form their own group.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*order, *value_cols)).alias("_row"))
    return latest.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows for each key, with their row number in ``place``.

    Spark applies the limit both before and after the shuffle, so each task sends at most ``limit``
    rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def get_top_n(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows overall, with their row number in ``place``."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    folds: Mapping[str, AggregateSpec],
    inclusive: bool = True,
) -> DataFrame:
    """Add the running aggregates in ``folds``, partitioned by ``keys`` and sorted by ``order``.

    ``inclusive`` controls whether the current row is included. ``bucket`` must be non-decreasing
    in ``order``. Each bucket is aggregated independently, starting from a carry-over row that
    summarizes all preceding buckets.
    """
    df = df.withColumns(
        {"_bucket": bucket, **{name: spec[1] for name, spec in folds.items()}}
    )
    agg_exprs = {name: spec[0](name) for name, spec in folds.items()}

    bucket_window = Window.partitionBy(*keys).orderBy("_bucket")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_over = (
        df.groupBy(*keys, "_bucket")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_own", *order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        df.withColumn("_own", F.lit(True))
        .unionByName(
            carry_over.withColumn("_own", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter("_own")
        .drop("_own", "_bucket")
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    values: Sequence[str] = (),
) -> DataFrame:
    """Add a ``previous`` struct with the ``order`` and ``values`` columns of the preceding row.

    The struct is null for the first row of each key.
    """
    agg_specs = {"previous": (F.max, F.struct(*order, *values))}
    return with_running_aggregates(df, keys, order, bucket, agg_specs, inclusive=False)


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: int,
    folds: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Aggregate each key's rows into sessions, splitting on inactivity longer than ``gap``.

    Rows in the same period of length ``gap`` always share a session, so they are pre-aggregated
    before the shuffle. This leaves one row per key and period to sort, regardless of skew.
    """
    folds = {
        "start_time": (F.min, F.col(time_col)),
        "end_time": (F.max, F.col(time_col)),
        **folds,
    }
    period_aggs = df.groupBy(
        *keys, period_number(F.col(time_col), gap).alias("_period")
    ).agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in folds.items()))
    period_window = Window.partitionBy(*keys).orderBy("_period")
    is_new_session = F.col("start_time") > F.try_add(
        F.lag("end_time").over(period_window), F.lit(gap)
    )
    return (
        period_aggs.withColumn("_run", F.count_if(is_new_session).over(period_window))
        .groupBy(*keys, "_run")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in folds.items()))
        .drop("_run")
    )
