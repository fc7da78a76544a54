"""K-means customer segmentation on recency, frequency and monetary value (RFM), as an alternative to fixed thresholds."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    lit,
    log1p,
    posexplode,
    var_pop,
)

from tillroll.concurrency import map_concurrently
from tillroll.functions.dates import days_between
from tillroll.functions.ratios import ratio
from tillroll.learning.model_store import Metrics, ModelStore
from tillroll.models.orders import PERSON_KEY
from tillroll.storage.scratch import materialize, temporary_copies

NUM_CLUSTERS = 5

_PROFILE_COLUMNS = (PERSON_KEY, "recency_days", "total_transactions", "clv_usd")
_FEATURE_COLUMNS = ("recency_days", "log_orders", "log_value")

# k-means converges to a local optimum, so train with several seeds and keep the best model.
_SEEDS = (1, 2, 3, 4)

# Grid cell width in standard deviations. Cells are much narrower than clusters, so binning barely shifts the centroids.
_CELL_WIDTH = 0.1


@temporary_copies()
def cluster_customers(
    persons: DataFrame, as_of: date, clusters: int, store: ModelStore
) -> DataFrame:
    """Assign a ``cluster_id`` to each person with a key and a purchase date, and save the scaler and k-means model."""
    persons_with_features = persons.dropna(
        subset=[PERSON_KEY, "last_transaction_date"]
    ).withColumns(
        {
            "recency_days": days_between("last_transaction_date", lit(as_of)),
            "log_orders": log1p("total_transactions"),
            "log_value": log1p(greatest("clv_usd", lit(0))),
        }
    )
    features_df = materialize(
        persons_with_features.select(
            *dict.fromkeys(_PROFILE_COLUMNS + _FEATURE_COLUMNS)
        ),
        "points",
    )
    if features_df.isEmpty():
        return store.save_results(
            features_df.select(*_PROFILE_COLUMNS, lit(0).alias("cluster_id"))
        )

    assembler = VectorAssembler(inputCols=list(_FEATURE_COLUMNS), outputCol="point")
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    scaling_model = Pipeline(stages=[assembler, scaler]).fit(features_df)
    store.save(
        PipelineModel(
            [
                *scaling_model.stages,
                _fit_best_kmeans(scaling_model.transform(features_df), clusters),
            ]
        )
    )

    clustered_df = store.load().transform(features_df)
    store.report_quality(_evaluate_clusters(clustered_df))
    return store.save_results(clustered_df.select(*_PROFILE_COLUMNS, "cluster_id"))


def _fit_best_kmeans(scaled_df: DataFrame, clusters: int) -> KMeansModel:
    """Fit k-means once per seed and return the model with the lowest training cost.

    Training on the weighted cells of a fine grid keeps the iteration cost independent of the number of persons.
    """
    position = col("position")
    grid = scaled_df.select(vector_to_array("features").alias("position")).groupBy(
        *(floor(position[axis] / _CELL_WIDTH) for axis in range(len(_FEATURE_COLUMNS)))
    )
    cell_centroids = grid.agg(
        array_to_vector(
            array(*(avg(position[axis]) for axis in range(len(_FEATURE_COLUMNS))))
        ).alias("features"),
        count("*").alias("persons"),
    )
    train_df = materialize(cell_centroids.select("features", "persons"), "cells")
    # Spark's block solver fails when there are fewer distinct points than clusters.
    params = {
        "k": clusters,
        "weightCol": "persons",
        "predictionCol": "cluster_id",
        "tol": 1e-2,
        "solver": "row",
    }
    models = map_concurrently(
        scaled_df.sparkSession,
        lambda seed: KMeans(seed=seed, **params).fit(train_df),
        _SEEDS,
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _evaluate_clusters(clustered_df: DataFrame) -> Metrics:
    """Count non-empty clusters and compute ``unexplained_share``, the ratio of within-cluster to total sum of squares.

    The features are centred, so their overall mean is 0.
    """
    coordinates = clustered_df.select(
        "cluster_id", posexplode(vector_to_array("features")).alias("axis", "value")
    )
    sums_of_squares = coordinates.groupBy("cluster_id", "axis").agg(
        (var_pop("value") * count("*")).alias("within"),
        F.sum(col("value") ** 2).alias("overall"),
    )
    metrics = sums_of_squares.agg(
        count_distinct("cluster_id").alias("clusters_used"),
        ratio(F.sum("within"), F.sum("overall")).alias("unexplained_share"),
    )
    return metrics.first().asDict()
