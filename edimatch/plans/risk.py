"""Late-delivery risk for open order lines, learned from delivered lines.

The label of a delivered line is whether it arrived after the requested date. An open
line is judged by what is known of it today, so every delivered line is learned from
twice, as it was seen on a day before it left and on a day while it was on its way.
Features describe who ships (supplier from the catalog), where to, what, how much, how
much time was given, the order month, how late the line left, and how overdue its
shipping and delivery were on that day. All are hashed into a vector of fixed width,
however many products and locations there are, and a logistic regression is fitted with
Spark ML, so training and scoring are distributed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edimatch.plans.matching import LINE_KEY
from edimatch.session import scratch_dir

CATEGORICAL = ("supplier_duns", "ship_to_duns", "upc_gtin", "order_month_of_year")
NUMERIC = ("log_ordered_qty", "requested_ship_days", "requested_delivery_days", "has_shipped", "ship_delay_days",
           "log_ship_overdue_days", "log_delivery_overdue_days")
# Width of the hashed feature vector, and so of the model.
HASHED_FEATURES = 2 ** 18
RISK_BANDS = ((0.5, "high"), (0.2, "medium"))


def with_supplier(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    products = catalog.select(F.col("gtin").alias("_gtin"), "supplier_duns")
    return lines.join(products, lines["upc_gtin"] == products["_gtin"], "left").drop("_gtin")


def features(lines: DataFrame) -> DataFrame:
    """Add what is known of each line on its day ``seen_on``; a NULL ``actual_ship_date`` means not shipped yet."""
    def log_overdue(requested: str) -> Column:
        return F.log1p(F.greatest(F.datediff("seen_on", requested), F.lit(0)).cast("double"))

    shipped = F.col("actual_ship_date").isNotNull()
    return lines.select(
        "*",
        F.log1p(F.greatest(F.col("ordered_qty").cast("double"), F.lit(0.0))).alias("log_ordered_qty"),
        F.datediff("ship_date_requested", "po_date").cast("double").alias("requested_ship_days"),
        F.datediff("delivery_date_requested", "po_date").cast("double").alias("requested_delivery_days"),
        F.month("po_date").cast("string").alias("order_month_of_year"),
        shipped.cast("double").alias("has_shipped"),
        F.datediff("actual_ship_date", "ship_date_requested").cast("double").alias("ship_delay_days"),
        F.when(~shipped, log_overdue("ship_date_requested")).alias("log_ship_overdue_days"),
        log_overdue("delivery_date_requested").alias("log_delivery_overdue_days"),
    ).fillna("unknown", subset=list(CATEGORICAL)).fillna(0.0, subset=list(NUMERIC))


def _day_between(first: str, last: str, label: str) -> Column:
    """A day from ``first`` up to the day before ``last``, spread evenly over the lines and fixed for each."""
    days = F.greatest(F.datediff(last, first), F.lit(1))
    return F.date_add(first, F.pmod(F.xxhash64(F.lit(label), *LINE_KEY), days).cast("int"))


def training_lines(shipment_match: DataFrame, catalog: DataFrame) -> DataFrame:
    """Delivered matched lines with a 0/1 ``late`` label, each as seen before and after it left."""
    delivered = shipment_match.dropna(subset=["actual_delivery_date", "actual_ship_date", "delivery_date_requested", "po_date"])
    labelled = delivered.withColumn("late", (F.col("actual_delivery_date") > F.col("delivery_date_requested")).cast("double"))
    waiting = labelled.withColumn("seen_on", _day_between("po_date", "actual_ship_date", "waiting")) \
        .withColumn("actual_ship_date", F.lit(None).cast("date"))
    on_its_way = labelled.withColumn("seen_on", _day_between("actual_ship_date", "actual_delivery_date", "on its way"))
    return features(with_supplier(waiting.unionByName(on_its_way), catalog))


def open_lines(shipment_match: DataFrame, catalog: DataFrame, as_of: _dt.date) -> DataFrame:
    """Order lines with no delivery recorded on any of their ship notices, as seen on ``as_of``.

    One row per order line key and order attributes; a line shipped in legs is
    open only while none of its legs has a delivery date.
    """
    attrs = ["ship_to_duns", "po_date", "ship_date_requested", "delivery_date_requested", "ordered_qty"]
    per_line = shipment_match.filter(F.col("po_date").isNotNull()).groupBy(*LINE_KEY, *attrs) \
        .agg(F.max("actual_delivery_date").alias("_delivered"),
             F.max("actual_ship_date").alias("actual_ship_date"))
    undelivered = per_line.filter(F.col("_delivered").isNull()).drop("_delivered").withColumn("seen_on", F.lit(as_of))
    return features(with_supplier(undelivered, catalog))


def fit(train: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    hasher = FeatureHasher(inputCols=[*CATEGORICAL, *NUMERIC], outputCol="features", numFeatures=HASHED_FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="late", regParam=reg_param, maxIter=max_iter)
    fitted = Pipeline(stages=[hasher, lr]).fit(train)
    # A freshly fitted model carries its training summary, and with it the session, which can't be sent to
    # tasks once an observation was made in it. The stored model has the coefficients only.
    with scratch_dir(train.sparkSession, "late-delivery-model") as path:
        fitted.save(path)
        return PipelineModel.load(path)


def score(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Lines with ``late_risk`` (probability of late delivery) and a coarse ``risk_band``."""
    scored = model.transform(lines).withColumn("late_risk", vector_to_array("probability")[1])
    band = F.when(F.col("late_risk") >= RISK_BANDS[0][0], F.lit(RISK_BANDS[0][1])) \
        .when(F.col("late_risk") >= RISK_BANDS[1][0], F.lit(RISK_BANDS[1][1])).otherwise(F.lit("low"))
    return scored.withColumn("risk_band", band)


def holdout_auc(train: DataFrame, cutoff_date: str, judged: str = "true") -> tuple[float, int, int]:
    """Fit on lines ordered before ``cutoff_date``; return (AUC, train rows, test rows) for later ones.

    ``judged`` is a condition that limits the later lines, such as ``has_shipped = 0``.
    """
    early = train.filter(F.col("po_date") < F.lit(cutoff_date).cast("date"))
    late = train.filter(F.col("po_date") >= F.lit(cutoff_date).cast("date")).filter(judged)
    auc = BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(fit(early).transform(late))
    return auc, early.count(), late.count()
