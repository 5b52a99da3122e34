"""Multivariate outlier detection for readings whose measures are individually plausible."""

import operator
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.functions.times import HOUR, DateLike, period_number, time_literal
from roomtide.operators.balanced import spread_join
from roomtide.schemas import MEASURES, READING_KEY

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
OUTLIER_THRESHOLD = 16.27
MIN_DETERMINANT = 1e-6


def score_outliers(
    deduped_readings: DataFrame,
    train_until: DateLike,
    min_readings: int = 30,
    threshold: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Score complete readings from ``train_until`` onward by squared Mahalanobis distance.

    Each sensor's mean and covariance are estimated from its earlier readings. Sensors with too
    few training readings, or with constant or collinear measures, are excluded.
    """
    complete_df = deduped_readings.dropna(subset=list(MEASURES))
    is_training = F.col("timestamp") < time_literal(train_until)
    correlations = [
        F.try_divide(F.covar_samp(x, y), F.stddev(x) * F.stddev(y))
        for x, y in combinations(MEASURES, 2)
    ]
    r_th, r_tc, r_hc = (F.col("correlations")[i] for i in range(len(correlations)))
    determinant = 1 + 2 * r_th * r_tc * r_hc - r_th**2 - r_tc**2 - r_hc**2
    has_variance = reduce(
        operator.and_, (F.min(name) < F.max(name) for name in MEASURES)
    )
    models_df = (
        complete_df.filter(is_training)
        .groupBy("sensor_id")
        .agg(
            (has_variance & (F.count("*") >= min_readings)).alias("usable"),
            F.array(*correlations).alias("correlations"),
            *(F.avg(name).alias(f"mean_{name}") for name in MEASURES),
            *(F.stddev(name).alias(f"deviation_{name}") for name in MEASURES),
        )
        .filter(F.col("usable") & (determinant >= MIN_DETERMINANT))
    )
    t, h, c = (
        (F.col(m) - F.col(f"mean_{m}")) / F.col(f"deviation_{m}") for m in MEASURES
    )
    # Invert the 3x3 correlation matrix in closed form using its cofactors.
    squared_terms = t**2 * (1 - r_hc**2) + h**2 * (1 - r_tc**2) + c**2 * (1 - r_th**2)
    cross_terms = (
        t * h * (r_tc * r_hc - r_th)
        + t * c * (r_th * r_hc - r_tc)
        + h * c * (r_th * r_tc - r_hc)
    )
    hour = period_number("timestamp", HOUR)
    return (
        spread_join(complete_df.filter(~is_training), models_df, ["sensor_id"], hour)
        .select(
            *READING_KEY,
            ((squared_terms + 2 * cross_terms) / determinant).alias("score"),
        )
        .withColumn("outlier", F.col("score") > threshold)
    )
