"""Quantile-based cutoffs for anomaly scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowake.functions.periods import HOUR, period_start
from aerowake.operators.joins import lookup_join
from aerowake.operators.quality import percentile_map
from aerowake.workspace import Measured

# Fraction of training samples that a model flags as anomalous.
CONTAMINATION = 0.05

# Scores span at most 1, so a model's histogram has no more bins than this.
_BINS = 1 << 16

_CUTOFF_ACCURACY = 5000


def compute_exact_cutoffs(
    scores: Measured, quantile: float = CONTAMINATION
) -> DataFrame:
    """Compute each model's ``samples``, interpolated ``cutoff`` and ``flagged`` count below it.

    Spark's exact percentile collects all values in one task. To avoid that on large inputs, a
    histogram locates the bins containing the two target ranks, and only their scores are sorted.
    """
    count = F.col("count")
    preceding = F.col("before")
    score = F.col("anomaly_score")
    rank = quantile * (F.col("samples") - 1)
    contains_rank = (preceding <= F.ceil(rank)) & (preceding + count > F.floor(rank))
    model_window = Window.partitionBy("model_id")

    def count_preceding(order_col: Column | str) -> Column:
        return F.sum(count).over(model_window.orderBy(order_col)) - count

    def build_histogram(df: DataFrame, bin_col: Column | str) -> DataFrame:
        totals = {
            "samples": F.sum(count).over(model_window),
            "before": count_preceding(bin_col),
        }
        return df.groupBy("model_id", bin_col).count().withColumns(totals)

    if scores.is_small:
        ranked = build_histogram(scores.frame, score)
    else:
        binned = scores.frame.select(
            "model_id", score, F.floor(score * _BINS).alias("bin")
        )
        target_bins = build_histogram(binned, "bin").filter(contains_rank).drop("count")
        ranked = (
            lookup_join(binned, target_bins, ["model_id", "bin"], "inner")
            .groupBy("model_id", "samples", "before", score)
            .count()
            .withColumn(
                "before", F.min(preceding).over(model_window) + count_preceding(score)
            )
        )
    cutoff = F.min(score) + (F.max(score) - F.min(score)) * (rank - F.floor(rank))
    flagged_count = F.when(cutoff > F.min(score), F.max(preceding)).otherwise(
        F.min(preceding)
    )
    return (
        ranked.filter(contains_rank)
        .groupBy("model_id", "samples")
        .agg(cutoff.alias("cutoff"), flagged_count.alias("flagged"))
    )


def estimate_hourly_cutoffs(
    scored: DataFrame, percentiles: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Estimate the anomaly score cutoff per hour at each of ``percentiles``."""
    cutoffs = percentile_map(F.col("anomaly_score"), percentiles, _CUTOFF_ACCURACY)
    return (
        scored.groupBy(period_start("received_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("records"), cutoffs.alias("cutoffs"))
        .select("*", F.explode("cutoffs").alias("pct", "cutoff"))
        .select("hour_start", "pct", "records", "cutoff")
    )
