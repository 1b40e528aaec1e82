"""Customer segmentation by clustering on recency, frequency and spend (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from martwright.operators.reuse import reused
from martwright.session import run_concurrently

MEASURES = ("recency_days", "tickets", "total_price")


def assign_segments(
    activity: DataFrame, num_segments: int = 5, num_restarts: int = 2
) -> DataFrame:
    """Add a `segment` column using k-means on the log-transformed, standardized RFM measures.

    The log transform stops a few outlying trade accounts from forming their own clusters. K-means can
    converge to a poor local optimum, so the lowest-cost model of several restarts is used.
    """
    log_columns = {
        f"_log_{name}": expr(f"log1p(greatest(double({name}), 0))") for name in MEASURES
    }
    log_transformed = activity.withColumns(log_columns)
    (has_variance,) = log_transformed.selectExpr(
        " OR ".join(f"min({name}) < max({name})" for name in log_columns)
    ).first()
    if not has_variance:
        return activity.withColumn("segment", lit(0))
    assembled = VectorAssembler(
        inputCols=list(log_columns), outputCol="_logs"
    ).transform(log_transformed)
    scaled = (
        StandardScaler(inputCol="_logs", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    with reused(scaled.select("features")) as features:
        estimators = [
            KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01)
            for seed in range(num_restarts)
        ]
        models = run_concurrently(
            activity.sparkSession,
            *[partial(estimator.fit, features) for estimator in estimators],
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(
        *activity.columns, col("prediction").alias("segment")
    )
