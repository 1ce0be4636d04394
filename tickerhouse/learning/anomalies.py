"""Detect price bars that pass all data quality rules but are outliers for their ticker.

Each bar is compared with a centred rolling median, on a log scale and after adjusting for recorded splits.
Thresholds are estimated per ticker from its median absolute daily change, so a few bad bars cannot inflate
their own threshold, and volatile stocks get a wider tolerance than stable ones.

A run of bars in the wrong unit can be longer than the rolling window, so the series is first segmented wherever it
jumps by a power of ten, and each segment is rescaled to the ticker's most common unit.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    count,
    exp,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    ln,
    median,
    min_by,
    rint,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tickerhouse.models.prices import (
    BAR_KEY,
    adjust_for_splits,
    trade_date_window,
    stage_bars,
)
from tickerhouse.operators.relational import any_of
from tickerhouse.quality.rules import declared_suites

_NEIGHBOURS = 5
_MIN_BARS = 3
# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826
_UNIT_TOLERANCE = math.log10(1.3)


class _MeasureThresholds(NamedTuple):
    """Bounds on a ticker's estimated daily volatility, and the minimum deviation to report."""

    least_sigma: float
    greatest_sigma: float
    least_move: float


_MEASURE_THRESHOLDS = {
    "log_price": _MeasureThresholds(0.005, 0.2, math.log(1.3)),
    "log_volume": _MeasureThresholds(0.1, 1.0, math.log(20)),
}


def _rolling_median(name: str, start: int, end: int) -> Column:
    """Return a measure's lower median over row offsets ``start`` to ``end``, or null if there are too few values."""
    values = sort_array(
        array_compact(
            F.slice(f"{name}_around", _NEIGHBOURS + 1 + start, end - start + 1)
        )
    )
    return when(
        size(values) >= _MIN_BARS,
        get(values, floor((size(values) - 1) / 2).cast("int")),
    )


def _round_to_magnitude_shift(log_change: Column) -> Column:
    """Round a log price change to whole orders of magnitude, or return 0 if it is not close to a power of ten."""
    exponent = log_change / math.log(10)
    return when(
        F.abs(exponent - rint(exponent)) <= _UNIT_TOLERANCE, rint(exponent)
    ).otherwise(0)


def _normalize_price_units(bars: DataFrame) -> DataFrame:
    """Rescale log prices to each ticker's most common unit by subtracting ``unit_offset``. Ties go to the larger unit.

    Jumps by a single factor of ten count only if they cancel out, since a permanent one is more likely a split.
    """
    by_ticker = Window.partitionBy("ticker")
    step = col("decades")
    tenfold_steps_cancel = F.sum(when(F.abs(step) == 1, step)).over(by_ticker) == 0
    modal_level = min_by("level", struct(-col("level_bars"), "level")).over(by_ticker)
    return (
        bars.withColumn(
            "decades",
            _round_to_magnitude_shift(
                col("log_price") - lag("log_price").over(trade_date_window())
            ),
        )
        .withColumn(
            "decades", when((F.abs(step) > 1) | tenfold_steps_cancel, step).otherwise(0)
        )
        .withColumn("level", F.sum(step).over(trade_date_window()))
        .withColumn(
            "level_bars", count("*").over(Window.partitionBy("ticker", "level"))
        )
        .withColumn("unit_offset", (col("level") - modal_level) * math.log(10))
        .withColumn("log_price", col("log_price") - col("unit_offset"))
    )


def _find_anomaly_candidates(bars: DataFrame) -> DataFrame:
    """Select bars with a wide rolling range or a unit offset, adding sigmas and deviations from the rolling medians."""
    row_offsets = range(-_NEIGHBOURS, _NEIGHBOURS + 1)
    window_values = {
        f"{name}_around": array(
            *[lead(name, k).over(trade_date_window()) for k in row_offsets]
        )
        for name in _MEASURE_THRESHOLDS
    }
    daily_changes = {
        f"{name}_step": col(name) - lag(name).over(trade_date_window())
        for name in _MEASURE_THRESHOLDS
    }

    def estimate_sigma(name: str, thresholds: _MeasureThresholds) -> Column:
        robust_sigma = (
            median(F.abs(f"{name}_step")).over(Window.partitionBy("ticker"))
            * _MAD_TO_SIGMA
        )
        return least(
            greatest(robust_sigma, lit(thresholds.least_sigma)),
            lit(thresholds.greatest_sigma),
        )

    has_wide_range = any_of(
        array_max(f"{name}_around") - array_min(f"{name}_around")
        >= thresholds.least_move
        for name, thresholds in _MEASURE_THRESHOLDS.items()
    )
    deviations = {
        f"{name}_offset": col(name) - _rolling_median(name, -_NEIGHBOURS, _NEIGHBOURS)
        for name in _MEASURE_THRESHOLDS
    }
    level_shift = _rolling_median("log_price", 0, _NEIGHBOURS - 1) - _rolling_median(
        "log_price", -_NEIGHBOURS, -1
    )
    return (
        bars.withColumns(window_values | daily_changes)
        .withColumns(
            {
                f"{name}_sigma": estimate_sigma(name, thresholds)
                for name, thresholds in _MEASURE_THRESHOLDS.items()
            }
        )
        .filter(has_wide_range | (col("unit_offset") != 0))
        .withColumns(deviations | {"log_price_shift": level_shift})
    )


def _build_anomaly_struct(
    anomaly_type: str, measure: str, observed_col: str, deviation: Column
) -> Column:
    return struct(
        lit(anomaly_type).alias("anomaly"),
        col(observed_col).cast("double").alias("observed"),
        try_divide(observed_col, exp(deviation)).alias("expected"),
        exp(deviation).alias("ratio"),
        (F.abs(deviation) / col(f"{measure}_sigma")).alias("score"),
    )


def find_anomalies(current_bars: DataFrame, sigmas: float = 8.0) -> DataFrame:
    """Return one row per anomalous bar, with its ``observed`` and ``expected`` values and a ``score`` in sigmas.

    ``anomaly`` is wrong_unit (the close is off by a power of ten, e.g. quoted in cents), price_spike (off
    by any other large factor), level_shift (a persistent jump, e.g. an unrecorded split) or volume_spike.
    """
    is_valid = ~any_of(
        rule.row_offends() for rule in declared_suites()["stock_prices"].rules
    )
    bars = adjust_for_splits(
        stage_bars(current_bars.withColumn("is_sound", is_valid))
    ).filter("is_sound")
    log_cols = {
        "log_price": ln("adj_close"),
        "log_volume": ln(col("volume") * col("split_factor")),
    }
    bars = _find_anomaly_candidates(_normalize_price_units(bars.withColumns(log_cols)))
    unit_offset = col("unit_offset")
    offset = col("log_price_offset")
    step = col("log_price_step")
    volume_offset = col("log_volume_offset")

    def is_outlier(change: Column, measure: str = "log_price") -> Column:
        return F.abs(change) >= greatest(
            sigmas * col(f"{measure}_sigma"),
            lit(_MEASURE_THRESHOLDS[measure].least_move),
        )

    is_power_of_ten = _round_to_magnitude_shift(offset) != 0
    is_persistent = is_outlier(col("log_price_shift")) & (
        step * col("log_price_shift") > 0
    )
    is_volume_spike = (volume_offset > 0) & is_outlier(volume_offset, "log_volume")
    finding = (
        when(
            unit_offset != 0,
            _build_anomaly_struct(
                "wrong_unit", "log_price", "close_price", unit_offset
            ),
        )
        .when(
            is_outlier(offset) & is_power_of_ten,
            _build_anomaly_struct("wrong_unit", "log_price", "close_price", offset),
        )
        .when(
            is_outlier(offset),
            _build_anomaly_struct("price_spike", "log_price", "close_price", offset),
        )
        .when(
            is_outlier(step) & is_persistent,
            _build_anomaly_struct("level_shift", "log_price", "close_price", step),
        )
        .when(
            is_volume_spike,
            _build_anomaly_struct(
                "volume_spike", "log_volume", "volume", volume_offset
            ),
        )
    )
    return (
        bars.withColumn("finding", finding)
        .filter(col("finding").isNotNull())
        .select(*BAR_KEY, "finding.*")
    )
