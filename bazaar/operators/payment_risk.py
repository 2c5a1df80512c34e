"""The chance that a payment attempt fails, from what is known when it is made.

A logistic regression over the payment method, the size of the amount and how
soon after the order the attempt is made. Amounts go in by their share of all
amounts (ten steps), as risk does not grow evenly with money. Its chances add up to the
failures of the training rows, so they can be read as chances without a further step.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AMOUNT_STEPS = 10


def payment_attempts(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Every dated attempt that completed or failed, once, with what the model looks at."""
    known = payments.where(F.col("status").isin("completed", "failed") & F.col("payment_date").isNotNull())
    attempts = known.select("payment_id", "order_id", "payment_method", "amount", "payment_date", "status").distinct()
    dated = attempts.join(orders.select("order_id", "order_date"), "order_id", "left")
    hours = F.timestamp_diff("HOUR", F.col("order_date"), F.col("payment_date"))
    return dated.select(
        "payment_id",
        "payment_date",
        F.coalesce(F.nullif("payment_method", F.lit("")), F.lit("unknown")).alias("method"),
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("paid"),
        F.greatest(F.lit(0), F.least(F.lit(48), F.coalesce(hours, F.lit(0)))).cast("double").alias("hours"),
        (F.col("status") == "failed").cast("double").alias("failed"),
    )


def train_payment_risk(attempts: DataFrame) -> PipelineModel | None:
    """Learn from rows of :func:`payment_attempts`; None if there are none."""
    if attempts.isEmpty():
        return None
    stages = [
        StringIndexer(inputCol="method", outputCol="method_number", handleInvalid="keep"),
        QuantileDiscretizer(inputCol="paid", outputCol="paid_step", numBuckets=AMOUNT_STEPS),
        OneHotEncoder(inputCols=["method_number", "paid_step"], outputCols=["method_flags", "paid_flags"], handleInvalid="keep"),
        VectorAssembler(inputCols=["method_flags", "paid_flags", "hours"], outputCol="features"),
        LogisticRegression(labelCol="failed", regParam=1e-4, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(attempts)


def failure_chances(model: PipelineModel | None, attempts: DataFrame) -> DataFrame:
    """(payment_id, failure_probability) for every attempt; one half without a model."""
    if model is None:
        return attempts.select("payment_id", F.lit(0.5).alias("failure_probability"))
    chances = vector_to_array("probability")
    # A model that has only seen one outcome may know no chance for the other.
    return model.transform(attempts).select("payment_id", F.when(F.size(chances) > 1, F.get(chances, F.lit(1))).otherwise(0.0).alias("failure_probability"))
