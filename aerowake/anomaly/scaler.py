"""Feature standardization. The scale is the population standard deviation, or 1 for a constant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.functions.validity import fill_with_zero
from aerowake.schemas import FEATURES


def fit_scalers(samples: DataFrame, *keys: str) -> DataFrame:
    """Compute the ``samples`` count, ``feature_means`` and ``feature_scales`` for each group."""
    return samples.groupBy(*keys).agg(
        F.count("*").alias("samples"),
        F.array(*(F.avg(name) for name in FEATURES)).alias("feature_means"),
        F.array(*(_feature_scale(F.col(name)) for name in FEATURES)).alias(
            "feature_scales"
        ),
    )


def scaled_features(
    means: Column | list[float], scales: Column | list[float]
) -> dict[str, Column]:
    """Return ``(value - mean) / scale`` for each feature, treating null and NaN values as 0."""
    return {
        name: (fill_with_zero(name) - means[idx]) / scales[idx]
        for idx, name in enumerate(FEATURES)
    }


def explode_scaler(scaler: DataFrame) -> DataFrame:
    """Explode a scaler to one row per feature with its mean and scale, keeping other columns."""
    features = F.arrays_zip(F.lit(list(FEATURES)), "feature_means", "feature_scales")
    return scaler.select(
        F.inline(features).alias("feature", "feature_mean", "feature_scale"), "*"
    ).drop("feature_means", "feature_scales")


def _feature_scale(value: Column) -> Column:
    stddev = F.stddev_pop(value)
    return F.when((F.min(value) < F.max(value)) & (stddev > 0), stddev).otherwise(1.0)
