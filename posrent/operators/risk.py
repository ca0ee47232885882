"""Scoring active leases for the chance of falling behind next month.

Training rows are (lease, month-end) pairs rebuilt from history: at the end of
month ``r`` a lease's months due count only the rent charges collected by
then; its features are its months due, rent and terminal count, and its
merchant's paid payments, collected charges and chargebacks during ``r``. The
label is whether it owes more than one month at the end of ``r + 1``. A
logistic regression (Spark ML, trained on the cluster) learns from the older
months, is measured on the most recent complete month held out, and scores
every active lease at the as-of day for the month ahead.

All per-merchant facts are aggregated per (merchant, month) first, and a
merchant's cumulative charges come from a running sum over its months, so a
merchant with very many payments never lands whole on one task. The feature rows
are computed once and stored, since training, measuring and scoring all read them.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posrent.defaults import REPORT_DAY
from posrent.functions.dates import as_date, within_days
from posrent.operators.forecast import month_index
from posrent.operators.statements import paid_payments
from posrent.session import checkpoint_root

FEATURES = ["months_due", "rent", "pos_count", "payments", "paid_amount", "charges", "chargebacks"]


def _month_end(idx) -> F.Column:
    """Last day of the month with index ``idx`` (year * 12 + month - 1)."""
    first = F.make_date((idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))
    return F.last_day(first)


def _first_day(idx: int) -> date:
    return date(idx // 12, idx % 12 + 1, 1)


def lease_months(leases: DataFrame, lease_charges: DataFrame, payments: DataFrame, chargebacks: DataFrame,
                 first: int, last: int) -> DataFrame:
    """Feature rows of status-1 leases at each month end ``first``..``last`` (month indexes)."""
    span = _first_day(first), _first_day(last + 1) - timedelta(days=1)
    months = F.sequence(F.lit(first), F.lit(last))
    rows = (leases.where(F.col("status") == 1)
            .select("retailer", F.col("amount").cast("double").alias("rent"),
                    F.col("pos_count").cast("double").alias("pos_count"), "created_at", "disabled_at")
            .withColumn("_lease", F.monotonically_increasing_id())
            .withColumn("_m", F.explode(months))
            .withColumn("_end", _month_end(F.col("_m")))
            .where(F.to_date("created_at") <= F.col("_end")))
    charged = (lease_charges.where(F.col("status") == 1)
               .groupBy("retailer", month_index(F.col("charged_at")).alias("_m"))
               .agg(F.count(F.lit(1)).alias("charges")))
    paid = (paid_payments(payments.where(within_days(F.col("generated_at"), *span)))
            .groupBy("retailer", month_index(F.col("generated_at")).alias("_m"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("double").alias("paid_amount")))
    # Counted per payment first, chargebacks meet the payments before copies of these are dropped: few
    # payments are charged back, so there is little left to compare.
    backs = (chargebacks.where(within_days(F.col("registered_at"), *span))
             .groupBy("payment_id", month_index(F.col("registered_at")).alias("_m"))
             .agg(F.count(F.lit(1)).alias("_n"))
             .join(payments.select("payment_id", "retailer"), "payment_id").distinct()
             .groupBy("retailer", "_m").agg(F.sum("_n").alias("chargebacks")))
    merchant_months = (rows.select("retailer", "_m").distinct()
                       .join(charged, ["retailer", "_m"], "full_outer")
                       .join(paid, ["retailer", "_m"], "left")
                       .join(backs, ["retailer", "_m"], "left")
                       .fillna(0, ["charges", "payments", "paid_amount", "chargebacks"]))
    running = Window.partitionBy("retailer").orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    merchant_months = merchant_months.withColumn("_collected", F.sum("charges").over(running))
    start = F.add_months(F.to_date("created_at"), -1)
    end = F.coalesce(F.least(F.to_date("disabled_at"), F.col("_end")), F.col("_end"))
    due = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start) - F.col("_collected")
    return (rows.join(merchant_months, ["retailer", "_m"], "left")
            .fillna(0, ["charges", "payments", "paid_amount", "chargebacks", "_collected"])
            .withColumn("months_due", due.cast("double")))


def delinquency_risk_model(leases: DataFrame, lease_charges: DataFrame, payments: DataFrame,
                           chargebacks: DataFrame, as_of: date = REPORT_DAY, train_months: int = 6) -> DataFrame:
    """Per active lease: months due now, the probability of owing more than one month next month,
    and the model's area under the ROC curve on the held-out month.

    Without past months to learn from, both are NULL.
    """
    d = as_date(as_of)
    now = d.year * 12 + d.month - 1
    first = now - train_months - 1
    # A lease has a row for every month from its first on, so its next row is the next month's.
    following = F.lead("months_due").over(Window.partitionBy("_lease").orderBy("_m"))
    checkpoint_root(leases.sparkSession)
    feats = (lease_months(leases, lease_charges, payments, chargebacks, first, now)
             .select("retailer", "_m", *FEATURES, (following > 1).cast("double").alias("label"))
             .checkpoint(eager=True))
    train = feats.where(F.col("_m") < now - 1)
    holdout = feats.where(F.col("_m") == now - 1)
    current = feats.where(F.col("_m") == now)
    plain = [F.col("retailer"), F.col("months_due").cast("int").alias("months_due"),
             F.col("rent").cast("decimal(18,2)").alias("rent")]
    if train.isEmpty():
        unknown = F.lit(None).cast("double")
        return current.select(*plain, unknown.alias("risk"), unknown.alias("holdout_auc"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(holdout))
    scored = model.transform(current)
    return scored.select(*plain,
                         vector_to_array("probability")[1].alias("risk"),
                         F.lit(float(auc)).alias("holdout_auc"))
