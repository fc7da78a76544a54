"""Forecast each existing customer's payment volume over the coming months.

The model is trained on histories as of one forecast horizon before the cut-off, where the labels are already
known, and then applied to histories as of the cut-off. It is linear in recency-weighted orders and spending,
so it scales to a reseller with thousands of orders without extreme extrapolation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    percentile_approx,
    when,
)

from tillroll.functions.dates import days_between
from tillroll.functions.money import money_sum
from tillroll.functions.ratios import ratio
from tillroll.learning.linear_models import Features, fit_regression, with_prediction
from tillroll.learning.model_store import Metrics, ModelStore
from tillroll.models.orders import PERSON_KEY, filter_attributable_orders
from tillroll.storage.scratch import materialize, temporary_copies

# Days for an order's weight to decay to 1/e. A first order is a weaker, shorter-lived signal than a repeat order.
_FIRST_ORDER_DECAY_DAYS = 60
_REPEAT_ORDER_DECAY_DAYS = 240


def history_features() -> Features:
    first_order_age = col("first_order_age")
    return Features(
        numbers={
            "newness": exp(-first_order_age / _FIRST_ORDER_DECAY_DAYS),
            "repeat_orders": col("faded_orders")
            - exp(-first_order_age / _REPEAT_ORDER_DECAY_DAYS),
            "spending": col("faded_spending"),
        }
    )


def build_customer_histories(
    orders: DataFrame, cut_off: Column, months: int
) -> DataFrame:
    """For each person who bought before ``cut_off``, compute history features and spend over the next ``months``."""
    age_days = days_between("order_date", cut_off)
    paid_usd = col("total_paid_usd")
    is_past = age_days > 0
    decay_weight = when(is_past, exp(-age_days / _REPEAT_ORDER_DECAY_DAYS))
    orders_by_person = orders.where(
        col("order_date") < add_months(cut_off, months)
    ).groupBy(PERSON_KEY)
    histories = orders_by_person.agg(
        money_sum(when(is_past, paid_usd)).alias("past_clv_usd"),
        money_sum(when(~is_past, paid_usd)).alias("actual_usd"),
        count_if(is_past).alias("past_orders"),
        F.max(age_days).alias("first_order_age"),
        F.sum(decay_weight).alias("faded_orders"),
        F.sum(decay_weight * greatest(paid_usd, lit(0))).alias("faded_spending"),
    )
    return history_features().add_to(histories.where(col("past_orders") > 0))


@temporary_copies()
def forecast_customer_value(
    fact: DataFrame, cut_off: date, months: int, store: ModelStore
) -> DataFrame:
    orders = materialize(
        filter_attributable_orders(fact).select(
            PERSON_KEY, "order_date", "total_paid_usd"
        ),
        "orders",
    )
    train_df = build_customer_histories(
        orders.where(col("order_date") < cut_off),
        add_months(lit(cut_off), -months),
        months,
    )
    # The variance of future spending grows with the number of orders, so frequent buyers are down-weighted.
    store.save(
        fit_regression(
            train_df, history_features(), "actual_usd", weight=1 / col("past_orders")
        )
    )
    predictions = with_prediction(
        build_customer_histories(orders, lit(cut_off), months),
        store.load(),
        "predicted_usd",
    )
    forecasts = store.save_results(
        predictions.select(PERSON_KEY, "past_clv_usd", "actual_usd", "predicted_usd")
    )
    store.report_quality(_evaluate_forecasts(forecasts))
    return forecasts


def _evaluate_forecasts(forecasts: DataFrame) -> Metrics:
    top_decile_threshold = forecasts.agg(
        percentile_approx("predicted_usd", 0.9)
    ).first()[0]
    actual = col("actual_usd")
    metrics = forecasts.agg(
        count("*").alias("scored"),
        ratio(
            F.sum(when(col("predicted_usd") > top_decile_threshold, actual)),
            F.sum(actual),
        ).alias("top_tenth_share"),
        ratio(F.sum("predicted_usd"), F.sum(actual)).alias("predicted_over_actual"),
    )
    return metrics.first().asDict()
