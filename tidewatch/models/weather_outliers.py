"""Per-station multivariate outlier detection for weather reports, using Mahalanobis distance.

Each model consists of the mean vector and the Cholesky factor of the covariance matrix. With only
four dimensions, the linear algebra can be written as column expressions, so fitting takes one
aggregation and scoring one join.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_samp, least, sqrt, try_divide

from tidewatch.functions.values import exceeds, finite, is_non_empty

MEASURES = ("temperature", "humidity", "pressure", "wind_speed")

_MEASURE_INDICES = range(len(MEASURES))
_MIN_REPORTS = 30
# Below this correlation matrix determinant, a station's measures are too collinear to model.
_MIN_DETERMINANT = 1e-6


def filter_complete_reports(reports: DataFrame) -> DataFrame:
    return reports.filter(
        is_non_empty("station_id") & least(*map(finite, MEASURES))
    ).dropna(subset=MEASURES)


def station_models(reports: DataFrame) -> DataFrame:
    """Fit a model for each station with enough reports and a non-degenerate covariance matrix.

    Expects the output of ``filter_complete_reports``.
    """
    # In column-major order, each entry of the Cholesky factor depends only on earlier entries.
    entries = [
        (row, column)
        for column, row in combinations_with_replacement(_MEASURE_INDICES, 2)
    ]
    models = reports.groupBy("station_id").agg(
        count("*").alias("reports"),
        least(*(F.min(name) < F.max(name) for name in MEASURES)).alias("all_vary"),
        *(avg(name).alias(f"mean_{name}") for name in MEASURES),
        *(
            covar_samp(MEASURES[i], MEASURES[j]).alias(f"covariance_{i}{j}")
            for i, j in entries
        ),
    )
    for row, column in entries:
        explained = sum(
            _factor_column(row, k) * _factor_column(column, k) for k in range(column)
        )
        residual = col(f"covariance_{row}{column}") - explained
        entry = (
            sqrt(residual)
            if row == column
            else try_divide(residual, _factor_column(column, column))
        )
        models = models.withColumn(f"factor_{row}{column}", entry)
    determinant = math.prod(
        try_divide(_factor_column(i, i) ** 2, f"covariance_{i}{i}")
        for i in _MEASURE_INDICES
    )
    is_nonsingular = col("all_vary") & exceeds(determinant, _MIN_DETERMINANT)
    return models.filter(is_nonsingular & (col("reports") >= _MIN_REPORTS))


def score_reports(
    reports: DataFrame, models: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Compute the Mahalanobis distance and outlier flag for each report whose station has a model.

    Expects the output of ``filter_complete_reports``.
    """
    scored = reports.join(models, "station_id")
    whitened = [col(f"whitened_{dim}") for dim in _MEASURE_INDICES]
    for dim, name in enumerate(MEASURES):
        explained = sum(_factor_column(dim, k) * whitened[k] for k in range(dim))
        residual = col(name) - col(f"mean_{name}") - explained
        scored = scored.withColumn(
            f"whitened_{dim}", residual / _factor_column(dim, dim)
        )
    distance = sqrt(sum(component * component for component in whitened))
    return scored.select(
        "record_id",
        "station_id",
        distance.alias("outlier_score"),
        exceeds(distance, threshold).alias("is_outlier"),
    )


def _factor_column(row: int, column: int) -> Column:
    return col(f"factor_{row}{column}")
