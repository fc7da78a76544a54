"""Purchase-time classifiers for late deliveries, approval SLA breaches and repurchases.

Each model is trained only on outcomes known at a cut-off date and evaluated on later data.
To avoid leakage, features use only information available at purchase time.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    dayofweek,
    greatest,
    isnotnull,
    lead,
    lit,
    log1p,
    row_number,
    struct,
)

from tillroll.functions import rules
from tillroll.functions.dates import to_day, days_between
from tillroll.learning.linear_models import (
    Features,
    evaluate_classifier,
    fit_classifier,
    with_probability,
)
from tillroll.learning.model_store import ModelStore
from tillroll.models.orders import PERSON_KEY, filter_attributable_orders
from tillroll.storage.scratch import materialize, temporary_copies

REPURCHASE_WINDOW_DAYS = 180


def late_delivery_features() -> Features:
    """Return the late delivery features. State is a proxy for typical delivery time; promised days capture the slack."""
    promised_days = days_between("order_purchased_at", "order_estimated_delivery_date")
    return Features(
        categories={
            "state": col("customer_state"),
            "payment": col("primary_payment_type"),
        },
        numbers={"log_promised_days": log1p(greatest(promised_days, lit(0)))},
    )


def approval_features() -> Features:
    """Return the approval features. Payment type is crossed with weekday, as bank slips clear only on business days."""
    payment = col("primary_payment_type")
    weekday = dayofweek(to_day("order_purchased_at"))
    return Features(
        categories={
            "payment": payment,
            "payment_on_weekday": concat_ws("/", payment, weekday),
        }
    )


def first_order_features() -> Features:
    return Features(
        categories={
            "state": col("customer_state"),
            "payment": col("primary_payment_type"),
        },
        numbers={
            "on_installments": col("is_installment_payment"),
            "log_items": log1p("total_items"),
        },
    )


@temporary_copies()
def _fit_and_score(
    cases: DataFrame,
    features: Features,
    ids: list[str],
    outcome: str,
    probability: str,
    store: ModelStore,
) -> DataFrame:
    """Train on the rows flagged ``is_example`` and score the rows flagged ``is_scored`` with the saved model."""
    features_df = features.add_to(cases).where(col("is_example") | col("is_scored"))
    cases = materialize(
        features_df.select(*ids, outcome, "is_example", "is_scored", *features.names),
        "cases",
    )
    store.save(fit_classifier(cases.where("is_example"), features, outcome))
    scored = with_probability(cases.where("is_scored"), store.load(), probability)
    predictions = store.save_results(scored.select(*ids, outcome, probability))
    store.report_quality(evaluate_classifier(predictions, outcome, probability))
    return predictions


def predict_late_deliveries(
    fact: DataFrame, cut_off: date, store: ModelStore
) -> DataFrame:
    """Predict the late delivery probability for each delivered order purchased on or after ``cut_off``."""
    delivered = fact.dropna(
        subset=[
            "order_date",
            "order_estimated_delivery_date",
            "order_delivered_customer_date",
        ]
    )
    cases = delivered.withColumns(
        {
            "is_late": col("is_late_delivery"),
            "is_example": greatest(
                "order_date", to_day("order_delivered_customer_date")
            )
            < cut_off,
            "is_scored": col("order_date") >= cut_off,
        }
    )
    return _fit_and_score(
        cases,
        late_delivery_features(),
        ["order_id"],
        "is_late",
        "late_probability",
        store,
    )


def predict_approval_breaches(
    fact: DataFrame, cut_off: date, store: ModelStore
) -> DataFrame:
    """Predict the approval SLA breach probability for each approved order purchased on or after ``cut_off``."""
    cases = fact.where(isnotnull("days_to_approval")).withColumns(
        {
            "is_breached": rules.breaches_approval_sla("days_to_approval"),
            "is_example": greatest("order_date", to_day("order_approved_at")) < cut_off,
            "is_scored": col("order_date") >= cut_off,
        }
    )
    return _fit_and_score(
        cases,
        approval_features(),
        ["order_id"],
        "is_breached",
        "breach_probability",
        store,
    )


def get_first_orders(fact: DataFrame) -> DataFrame:
    """Return each customer's first order. ``came_back`` flags an order on a later day within the repurchase window."""
    details = struct(
        "order_purchased_at",
        col("order_id").alias("first_order_id"),
        "customer_state",
        "primary_payment_type",
        "is_installment_payment",
        "total_items",
    )
    # Aggregate to one row per customer and day so the number of days bounds the window partition size.
    daily_orders = (
        filter_attributable_orders(fact)
        .groupBy(PERSON_KEY, "order_date")
        .agg(F.min(details).alias("details"))
    )
    customer_window = Window.partitionBy(PERSON_KEY).orderBy("order_date")
    days_to_next = days_between("order_date", lead("order_date").over(customer_window))
    ranked = daily_orders.withColumns(
        {
            "day_number": row_number().over(customer_window),
            "came_back": coalesce(days_to_next <= REPURCHASE_WINDOW_DAYS, lit(False)),
        }
    )
    return ranked.where(col("day_number") == 1).select(
        PERSON_KEY, "order_date", "details.*", "came_back"
    )


def predict_repurchases(
    fact: DataFrame,
    train_before: date,
    score_from: date,
    score_to: date,
    store: ModelStore,
) -> DataFrame:
    """Predict the repurchase probability for each customer whose first order falls in the scoring period."""
    first_order_date = col("order_date")
    cases = get_first_orders(fact).withColumns(
        {
            "is_example": first_order_date < train_before,
            "is_scored": first_order_date.between(score_from, score_to),
        }
    )
    ids = [PERSON_KEY, "first_order_id"]
    return _fit_and_score(
        cases, first_order_features(), ids, "came_back", "return_probability", store
    )
