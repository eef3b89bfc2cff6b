"""How good forecasts and odds were in finished seasons."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolab.operators import smoothing
from rotolab.operators.forecast import FORECAST_STATS, Z80, Z95

for _module in (sys.modules[__name__], smoothing):  # executors need NumPy and PyArrow, not this package
    cloudpickle.register_pickle_by_value(_module)

TOGETHER = 64  # series forecast in one pass


def _replay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(start, TOGETHER)
            points = part.column(1)
            y, sizes = smoothing.padded(points, "running_total")
            steps = (smoothing.padded(points, "max_day")[0] - smoothing.padded(points, "active_day")[0]).astype(int)
            here = np.arange(y.shape[1]) < sizes[:, None]
            point, error = smoothing.daily_fits(y, steps)
            columns = {name: points.flatten().field(name) for name in ("running_total", "actual", "predicted_all", "predicted_trailing")}
            stats = part.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
            yield pa.RecordBatch.from_pydict({"stat_name": stats, "days_left": steps[here].astype(np.int32), **columns, "smooth": point[here], "error": error[here]})


REPLAYED = "stat_name string, days_left int, running_total double, actual double, predicted_all double, predicted_trailing double, smooth double, error double"


def replayed_forecasts(tested: DataFrame, stats=FORECAST_STATS) -> DataFrame:
    """The smoothing forecast of each series' final total on every day, beside the two lines of ``tested``.

    ``tested`` are points with their backtests.  A series is gathered into one row (at most
    one point per day of a season) and refitted on each day from the days so far.
    """
    point = F.struct("active_day", "max_day", *(F.col(x).cast("double").alias(x) for x in ("running_total", "actual", "predicted_all", "predicted_trailing")))
    series = tested.where(F.col("stat_name").isin(*stats)).groupBy("team_key", "stat_name").agg(F.array_sort(F.collect_list(point)).alias("points"))
    return series.select("stat_name", "points").mapInArrow(_replay, REPLAYED)


def forecast_accuracy(replayed: DataFrame) -> DataFrame:
    """Errors by stat and days left, over the points that all three methods can forecast.

    Mean absolute errors of the smoothing forecast and of both lines, the mean of forecast
    minus actual, and the share of actual totals inside the 80% and 95% intervals.
    """
    off = F.col("smooth") - F.col("actual")
    inside = lambda z: F.avg((F.abs(off) <= z * F.col("error")).cast("double"))
    usable = replayed.where((F.col("days_left") >= 1) & F.col("predicted_all").isNotNull() & F.col("predicted_trailing").isNotNull())
    miss = lambda name: F.avg(F.abs(F.col(name) - F.col("actual")))
    return usable.groupBy("stat_name", "days_left").agg(
        F.count("*").alias("n"), miss("smooth").alias("smooth_mae"), F.avg(off).alias("smooth_bias"),
        miss("predicted_all").alias("line_mae"), miss("predicted_trailing").alias("trailing_mae"),
        inside(Z80).alias("in_80"), inside(Z95).alias("in_95"),
    )
