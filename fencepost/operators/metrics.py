"""Classifier metrics as DataFrame aggregates.

The confusion counts are one partially-aggregated group-by; every other
metric is arithmetic on those (at most four) rows, so nothing but counts
ever reaches the driver.  The area under the ROC curve uses MLlib's
evaluator without down-sampling, which sorts the distinct scores with a
range partitioning (distributed) and gives the tie-aware value: ties count
one half.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return df.groupBy(F.col(label).cast("int").alias("label"),
                      F.col(prediction).cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))


def _counts_row(confusion: DataFrame) -> DataFrame:
    lab, pred, n = F.col("label"), F.col("prediction"), F.col("n")
    return confusion.agg(
        F.coalesce(F.sum(F.when((lab == 1) & (pred == 1), n)), F.lit(0)).alias("tp"),
        F.coalesce(F.sum(F.when((lab == 0) & (pred == 1), n)), F.lit(0)).alias("fp"),
        F.coalesce(F.sum(F.when((lab == 1) & (pred == 0), n)), F.lit(0)).alias("fn"),
        F.coalesce(F.sum(F.when((lab == 0) & (pred == 0), n)), F.lit(0)).alias("tn"),
    )


def _ratio(a: str, b: str) -> str:
    return f"coalesce(try_divide(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)), 0D)"


def _per_class(counts: DataFrame) -> DataFrame:
    """precision, recall, f1 and support of classes 0 and 1 (0 on 0/0)."""
    rows = (
        f"'0', {_ratio('tn', 'tn + fn')}, {_ratio('tn', 'tn + fp')}, tn + fp, "
        f"'1', {_ratio('tp', 'tp + fp')}, {_ratio('tp', 'tp + fn')}, tp + fn"
    )
    per = counts.selectExpr(f"stack(2, {rows}) AS (class_name, precision, recall, support)")
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return per.select("class_name", "precision", "recall", f1.alias("f1"),
                      F.col("support").cast("bigint"))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and
    weighted averages, from confusion counts."""
    counts = _counts_row(confusion)
    per = _per_class(counts)
    total = F.sum("support")
    macro = per.agg(F.lit("macro avg").alias("class_name"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                    total.alias("support"))
    weighted = per.agg(
        F.lit("weighted avg").alias("class_name"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
        total.alias("support"))
    n = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    accuracy = counts.select(
        F.lit("accuracy").alias("class_name"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), n.cast("double")).alias("f1"),
        n.cast("bigint").alias("support"))
    return (per.select("class_name", "precision", "recall", "f1", "support")
            .unionByName(accuracy).unionByName(macro).unionByName(weighted))


def metric_rows(confusion: DataFrame) -> DataFrame:
    """accuracy and precision_c, recall_c, f1_c, support_c as (metric, value) rows."""
    counts = _counts_row(confusion)
    per = _per_class(counts)
    long = per.selectExpr(
        "stack(4, concat('precision_', class_name), precision, concat('recall_', class_name), "
        "recall, concat('f1_', class_name), f1, concat('support_', class_name), "
        "CAST(support AS DOUBLE)) AS (metric, value)")
    n = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    acc = counts.select(F.lit("accuracy").alias("metric"),
                        F.try_divide((F.col("tp") + F.col("tn")).cast("double"),
                                     n.cast("double")).alias("value"))
    return acc.unionByName(long)


def roc_auc(df: DataFrame, score: str, label: str = "label") -> float | None:
    """Tie-aware area under the ROC curve of ``score`` against a 0/1 label.

    None when either class is absent.
    """
    rows = df.select(F.col(score).cast("double").alias("score"),
                     F.col(label).cast("double").alias("label"))
    counts = rows.agg(F.count(F.when(F.col("label") == 1, 1)).alias("p"),
                      F.count(F.when(F.col("label") == 0, 1)).alias("q")).first()
    if not counts["p"] or not counts["q"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(rows))
