"""Forecast error metrics as aggregate expressions that work with any grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("mae", "mse", "mape")
# Lower bound on the MAPE denominator, so an error on a day with zero calls is very large but finite.
EPSILON = 2.0**-52


def absolute_error(prediction: str, actual: str) -> Column:
    return F.abs(F.col(prediction).cast("double") - F.col(actual).cast("double"))


def squared_error(prediction: str, actual: str) -> Column:
    error = absolute_error(prediction, actual)
    return error * error


def mae(prediction: str, actual: str) -> Column:
    """Compute the mean absolute error."""
    return F.avg(absolute_error(prediction, actual))


def mse(prediction: str, actual: str) -> Column:
    """Compute the mean squared error (not RMSE)."""
    return F.avg(squared_error(prediction, actual))


def mape(prediction: str, actual: str) -> Column:
    """Compute the mean absolute percentage error as a fraction."""
    return F.avg(
        absolute_error(prediction, actual)
        / F.greatest(_absolute_actual(actual), F.lit(EPSILON))
    )


def wape(prediction: str, actual: str) -> Column:
    """Compute total absolute error divided by total volume, or null if there is no volume."""
    return F.try_divide(
        F.sum(absolute_error(prediction, actual)), F.sum(_absolute_actual(actual))
    )


def error_metrics(
    prediction: str = "prediction", actual: str = "label", prefix: str = ""
) -> list[Column]:
    """Return the aggregate columns `{prefix}mae`, `{prefix}mse` and `{prefix}mape`."""
    return [
        metric(prediction, actual).alias(prefix + name)
        for name, metric in zip(METRICS, (mae, mse, mape))
    ]


def _absolute_actual(actual: str) -> Column:
    return F.abs(F.col(actual).cast("double"))
