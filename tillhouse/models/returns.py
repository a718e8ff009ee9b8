"""Predict which customers will buy again, to identify those at risk of churn.

The model is trained with the cutoff shifted back one period: features come from each customer's
purchases before the cutoff, and the label is whether they returned in the following period.
"""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_sub,
    datediff,
    exp,
    lit,
    ln,
    log1p,
    when,
)

from tillhouse.functions.numbers import row_count
from tillhouse.operators.customers import known
from tillhouse.operators.enrichment import aggregate_by_period
from tillhouse.plans.scratch import checkpoint, workspace

# Half-lives, in days, of the decayed visit counts that capture short- and long-term behaviour.
_HALF_LIVES = (30, 180)
# Days added to the span between first and last visit, so a single visit does not inflate the rate.
_PRIOR_DAYS = 60


def _build_visit_features(visits: DataFrame, cutoff_date: datetime.date) -> DataFrame:
    """Build ``features`` and the ``later`` label for customers seen before ``cutoff_date``."""
    days_ago = datediff(lit(cutoff_date), "fecha")
    age = when(days_ago > 0, days_ago)
    count = F.count(age)
    recency = F.min(age)
    tenure = F.max(age)
    rate = count / (tenure - recency + _PRIOR_DAYS)
    # Sum as decimals so the result does not depend on row order.
    decayed = (
        F.sum(F.pow(0.5, age / days).cast("decimal(10,8)")) for days in _HALF_LIVES
    )
    missed_visits = rate * recency
    features = [
        *map(ln, (count, recency, tenure, rate)),
        *map(log1p, (missed_visits, *decayed)),
    ]
    customer_features = visits.groupBy("customer").agg(
        F.sum("tickets").alias("tickets_before"),
        date_sub(lit(cutoff_date), recency).alias("last_date"),
        array(*features).alias("features"),
        bool_or(days_ago <= 0).cast("int").alias("later"),
    )
    return customer_features.dropna(subset="last_date")


def _with_probability(customers: DataFrame, train_df: DataFrame) -> DataFrame:
    count, positives = train_df.agg(row_count(), count_if(col("later") == 1)).first()
    if positives in (0, count):
        return customers.withColumn("probability", lit((positives + 1) / (count + 2)))
    vectors = train_df.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(labelCol="later", regParam=1 / count, tol=1e-5).fit(
        vectors
    )
    terms = (
        col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.tolist())
    )
    return customers.withColumn(
        "probability", 1 / (1 + exp(-model.intercept - sum(terms)))
    )


def predict_returns(
    tickets: DataFrame, cutoff_date: datetime.date, days: int = 92
) -> DataFrame:
    """Predict each existing customer's ``probability`` of buying within ``days`` of the cutoff.

    Training uses only tickets before ``cutoff_date``; ``returned`` is the observed outcome. If the
    training set is empty or has only one class, every customer gets the same smoothed base rate.
    """
    by_day = aggregate_by_period(
        known(tickets), "fecha", ["customer"], row_count().alias("tickets")
    )
    with workspace(tickets.sparkSession, "returns") as store:
        visits = store(by_day)
        history = visits.filter(col("fecha") < cutoff_date)
        train_df = store(
            _build_visit_features(history, cutoff_date - datetime.timedelta(days))
        )
        future_visits = visits.filter(
            datediff("fecha", lit(cutoff_date)).between(0, days - 1)
        )
        scored = _with_probability(
            _build_visit_features(history, cutoff_date), train_df
        )
        predictions = scored.join(
            future_visits.groupBy("customer").count(), "customer", "left"
        )
        returned = col("count").isNotNull().alias("returned")
        return checkpoint(
            predictions.select(
                "customer", "tickets_before", "last_date", returned, "probability"
            )
        )
