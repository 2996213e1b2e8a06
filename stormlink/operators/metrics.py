"""Regression metrics from one aggregation.

explained variance = avg((p - avg y)²) (not a ratio), MAE, MSE, RMSE and
R² = 1 - MSE / var_pop(y), null when the labels are constant. ``avg((p - ȳ)²)`` is computed as
``var_pop(p) + (avg p - avg y)²`` so a single pass suffices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ("explained_variance", "mae", "mse", "rmse", "r2")


def regression_metrics(df: DataFrame, prediction: str = "prediction", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    p, y = F.col(prediction), F.col(label)
    agg = df.groupBy(*by).agg(
        (F.var_pop(p) + F.pow(F.avg(p) - F.avg(y), 2)).alias("explained_variance"),
        F.avg(F.abs(p - y)).alias("mae"),
        F.avg(F.pow(p - y, 2)).alias("mse"),
        F.var_pop(y).alias("__var_y"),
    )
    return agg.select(
        *by,
        "explained_variance",
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("__var_y") > 0, 1 - F.col("mse") / F.col("__var_y")).alias("r2"),
    )
