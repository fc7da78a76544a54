"""Predict an order's freight cost from its products' weight and volume and its destination."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, count, isnotnull, when

from tillroll.functions.money import money_sum
from tillroll.functions.ratios import mean
from tillroll.learning.linear_models import Features, fit_regression, with_prediction
from tillroll.learning.model_store import ModelStore
from tillroll.operators.joins import lookup_join
from tillroll.storage.scratch import materialize, temporary_copies

# The asinh transform is roughly linear up to this many kilograms or litres and logarithmic beyond, so an outlier
# from a data entry error stays large without dominating the fit.
_ASINH_SCALE = 1000


def _scale_measurement(value: Column) -> Column:
    return when(
        (value > 0) & (value < float("inf")), _ASINH_SCALE * asinh(value / _ASINH_SCALE)
    )


def line_features() -> Features:
    weight_kg = _scale_measurement(col("product_weight_grams") / 1000)
    volume_litres = _scale_measurement(
        col("product_length_cm")
        * col("product_height_cm")
        * col("product_width_cm")
        / 1000
    )
    return Features(
        categories={"state": col("customer_state")},
        numbers={
            "kilograms": weight_kg,
            "litres": volume_litres,
            "lacks_weight": weight_kg.isNull(),
            "lacks_size": volume_litres.isNull(),
        },
    )


@temporary_copies()
def predict_freight(
    items: DataFrame,
    products: DataFrame,
    fact: DataFrame,
    cut_off: date,
    store: ModelStore,
) -> DataFrame:
    """Train a line-item freight model on orders before ``cut_off`` and sum its predictions for each remaining order."""
    features = line_features()
    items_with_freight = items.where(isnotnull("freight_value"))
    items_with_orders = lookup_join(
        items_with_freight, fact.where(isnotnull("order_date")), ["order_id"], "inner"
    )
    items_with_features = features.add_to(
        lookup_join(
            items_with_orders, products.dropDuplicates(["product_id"]), ["product_id"]
        )
    )
    line_items = materialize(
        items_with_features.select(
            "order_id", "order_date", "freight_value", *features.names
        ),
        "lines",
    )

    train_df = line_items.where(col("order_date") < cut_off)
    store.save(fit_regression(train_df, features, "freight_value"))
    item_predictions = with_prediction(
        line_items.where(col("order_date") >= cut_off), store.load(), "predicted"
    )
    order_predictions = store.save_results(
        item_predictions.groupBy("order_id").agg(
            count("*").alias("item_rows"),
            money_sum("freight_value").alias("freight_brl"),
            F.sum("predicted").alias("predicted_freight_brl"),
        )
    )

    flat_rate_baseline = (
        col("item_rows") * train_df.agg(mean("freight_value")).first()[0]
    )
    metrics = order_predictions.agg(
        count("*").alias("scored"),
        avg(F.abs(col("predicted_freight_brl") - col("freight_brl"))).alias(
            "mean_absolute_error"
        ),
        avg(F.abs(flat_rate_baseline - col("freight_brl")).cast("double")).alias(
            "flat_rate_error"
        ),
    )
    store.report_quality(metrics.first().asDict())
    return order_predictions
