"""Outlier-robust feature means and scales, computed by iterative sigma clipping.

Row-level clipping would need a full scan per iteration. Instead, one scan builds a fine-grained
histogram with exact moments per bin, and each iteration drops whole bins. A feature is rescanned
only when a clipping bound falls between two values in the same bin.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.schemas import FEATURES

# The range is unknown on the first scan, so it bins on an asinh scale: each bin spans about 0.1%
# of its value, giving 30,000 bins for values up to 10^6. Later scans split the remaining range.
_BINS_PER_UNIT = 1024
_BINS_PER_RANGE = 1 << 17

_RESULT_SCHEMA = pa.schema(
    {
        "feature": pa.string(),
        "rounds": pa.int32(),
        "kept": pa.int64(),
        "dropped": pa.int64(),
        "feature_mean": pa.float64(),
        "feature_scale": pa.float64(),
    }
)


def fit_clipped_scaler(
    flights: DataFrame, num_stddevs: float = 4, max_clips: int = 10
) -> DataFrame:
    """Fit each feature's mean and scale, iteratively dropping values beyond ``num_stddevs``."""
    states = pending = [
        _ClippingState(feature, num_stddevs, max_clips) for feature in FEATURES
    ]
    while pending:
        bins = _compute_histograms(flights, pending)
        pending = [
            state
            for pos, state in enumerate(pending)
            if not state.settle(bins[bins.pos == pos])
        ]
    rows = [state.result() for state in states if state.kept]
    return flights.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _RESULT_SCHEMA)
    )


@dataclass
class _ClippingState:
    """Sigma-clipping state for one feature. The retained values always form an interval."""

    feature: str
    deviations: float
    max_clips: int
    low: float = -math.inf
    high: float = math.inf
    clips: int = 0
    total: int = 0
    kept: int = 0
    mean: float = 0.0
    scale: float = 1.0

    def binned(self) -> Column:
        """Return a struct of the feature's ``value`` and ``bin``, or null for a clipped value."""
        value = F.col(self.feature)
        bin_position = F.asinh(value) * _BINS_PER_UNIT
        if self.clips:
            bin_position = (
                F.try_divide(value - self.low, F.lit(self.high - self.low))
                * _BINS_PER_RANGE
            )
        binned = F.struct(value.alias("value"), F.floor(bin_position).alias("bin"))
        return F.when(value.between(self.low, self.high), binned)

    def settle(self, bins: pd.DataFrame) -> bool:
        """Clip ``bins`` until convergence or ``max_clips``; return False if a rescan is needed."""
        while len(bins):
            self._take_moments(bins)
            max_deviation = self.deviations * self.scale
            low = self.mean - max_deviation
            high = self.mean + max_deviation
            in_bounds = (bins.least >= low) & (bins.greatest <= high)
            if in_bounds.all() or self.clips == self.max_clips:
                break
            self.low, self.high = max(low, min(bins.least)), min(
                high, max(bins.greatest)
            )
            self.clips += 1
            if not (in_bounds | (bins.greatest < low) | (bins.least > high)).all():
                return False
            bins = bins[in_bounds]
        return True

    def result(self) -> dict:
        row = (
            self.feature,
            self.clips,
            self.kept,
            self.total - self.kept,
            self.mean,
            self.scale,
        )
        return dict(zip(_RESULT_SCHEMA.names, row))

    def _take_moments(self, bins: pd.DataFrame) -> None:
        self.kept = int(bins.records.sum())
        self.total = max(self.total, self.kept)
        self.mean = float(np.average(bins.centre, weights=bins.records))
        variance = np.average(
            bins.variance + (bins.centre - self.mean) ** 2, weights=bins.records
        )
        self.scale = (
            math.sqrt(variance) if bins.least.min() < bins.greatest.max() else 1.0
        )


def _compute_histograms(
    flights: DataFrame, states: Sequence[_ClippingState]
) -> pd.DataFrame:
    """Build a histogram of each feature's retained values; ``pos`` is its index in ``states``."""
    bins = (
        flights.select(F.posexplode(F.array(*(state.binned() for state in states))))
        .select("pos", "col.*")
        .filter(F.col("value").isNotNull())
        .groupBy("pos", "bin")
        .agg(
            F.count("*").alias("records"),
            F.avg("value").alias("centre"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )
    return bins.toArrow().sort_by("least").to_pandas()
