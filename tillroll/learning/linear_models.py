"""Logistic and linear regression on named features. Rows with nulls or unseen categories still get a prediction.

Input DataFrames must already contain the feature columns added by ``Features.add_to``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, greatest, lit, zeroifnull

from tillroll.functions.ratios import ratio
from tillroll.learning.model_store import Metrics
from tillroll.operators.calendar import global_window
from tillroll.operators.rows import literal_rows, union_all
from tillroll.storage.scratch import materialize

# Feature hashing bounds the model size regardless of cardinality and avoids a pass to index the categories.
_HASH_BUCKETS = 1024

# Precision of the Gaussian prior on each logistic coefficient; it shrinks rare categories toward the mean.
_PRIOR_PRECISION = 1.0

# Weight of two pseudo-observations that keep the fit defined when the training set is empty or has only one label.
_ANCHOR_WEIGHT = 1e-3

_AUC_BINS = 10_000


@dataclass(frozen=True)
class Features:
    """Named model features. Null numeric values are imputed as 0, and null categories are ignored."""

    categories: Mapping[str, Column] = field(default_factory=dict)
    numbers: Mapping[str, Column] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [*self.categories, *self.numbers]

    def add_to(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: value.cast("string") for name, value in self.categories.items()}
            | {
                name: zeroifnull(value.cast("double"))
                for name, value in self.numbers.items()
            }
        )

    def encoders(self) -> list[Transformer]:
        stages, input_columns = [], list(self.numbers)
        if self.categories:
            stages.append(
                FeatureHasher(
                    inputCols=list(self.categories),
                    outputCol="hashed",
                    numFeatures=_HASH_BUCKETS,
                )
            )
            input_columns.append("hashed")
        return [*stages, VectorAssembler(inputCols=input_columns, outputCol="features")]


def _aggregate_examples(
    examples: DataFrame,
    features: Features,
    label: Column,
    weight: Column,
    by_label: bool,
) -> DataFrame:
    """Aggregate examples with identical features into one weighted row, so training does not rescan every example."""
    weighted_df = examples.withColumns(
        {"label": label.cast("double"), "weight": weight}
    )
    aggregated_df = weighted_df.groupBy(
        *features.names, *([col("label").alias("outcome")] if by_label else [])
    ).agg(
        (F.sum(col("label") * col("weight")) / F.sum("weight")).alias("label"),
        F.sum("weight").alias("weight"),
    )
    pseudo_observations = literal_rows(
        examples.sparkSession,
        ["label", "weight"],
        [(0.0, _ANCHOR_WEIGHT), (1.0, _ANCHOR_WEIGHT)],
    )
    pseudo_observations = pseudo_observations.withColumns(
        {name: lit(0.0) for name in features.numbers}
    ).coalesce(1)
    return materialize(
        union_all([aggregated_df.drop("outcome"), pseudo_observations]), "training"
    )


def _fit(
    estimator: Estimator, train_df: DataFrame, features: Features
) -> PipelineModel:
    encoders = features.encoders()
    return PipelineModel(
        [*encoders, estimator.fit(PipelineModel(encoders).transform(train_df))]
    )


def fit_classifier(
    examples: DataFrame, features: Features, label_column: str
) -> PipelineModel:
    """Fit a logistic regression on a boolean label column."""
    train_df = _aggregate_examples(
        examples, features, col(label_column), lit(1.0), by_label=True
    )
    reg_param = _PRIOR_PRECISION / train_df.agg(F.sum("weight")).first()[0]
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False, tol=1e-5
    )
    return _fit(estimator, train_df, features)


def fit_regression(
    examples: DataFrame,
    features: Features,
    label_column: str,
    weight: Column | None = None,
) -> PipelineModel:
    """Fit least squares in one pass using the normal equations. A small ridge penalty keeps them solvable."""
    train_df = _aggregate_examples(
        examples,
        features,
        col(label_column),
        lit(1.0) if weight is None else weight,
        by_label=False,
    )
    return _fit(
        LinearRegression(weightCol="weight", solver="normal", regParam=1e-3),
        train_df,
        features,
    )


def with_probability(
    df: DataFrame, model: PipelineModel, output_column: str
) -> DataFrame:
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_column)
    )


def with_prediction(
    df: DataFrame, model: PipelineModel, output_column: str
) -> DataFrame:
    """Add the regression model's prediction, clipping negative values to 0."""
    clipped_prediction = greatest("prediction", lit(0.0))
    return model.transform(df).select(
        *df.columns, clipped_prediction.alias(output_column)
    )


def evaluate_classifier(
    predictions: DataFrame, label_column: str, probability_column: str
) -> Metrics:
    """Compute ROC AUC from finely binned scores, along with the predicted and observed positive rates."""
    bins = predictions.groupBy(
        floor(col(probability_column) * _AUC_BINS).alias("bin")
    ).agg(
        count_if(label_column).alias("positives"),
        count_if(~col(label_column)).alias("negatives"),
        F.sum(probability_column).alias("expected"),
    )
    negatives_ranked_below = (
        F.sum("negatives").over(global_window().orderBy("bin")) - col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    metrics = bins.withColumn("wins", col("positives") * negatives_ranked_below).agg(
        zeroifnull(positives + negatives).alias("scored"),
        ratio(ratio(F.sum("wins"), positives), negatives).alias("area_under_roc"),
        ratio(F.sum("expected"), positives + negatives).alias("mean_probability"),
        ratio(positives, positives + negatives).alias("observed_rate"),
    )
    return metrics.first().asDict()
