"""Predictive jobs: features, scalers, the intrusion classifier and its metrics.

Modelling rows are history records with a 0/1 label and all three features.
Records whose id is divisible by five are held out for testing; the rest
train.  The split is by key, so it is the same on every run and on any
partitioning.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.operators import model as ml
from fencepost.operators.drift import largest_difference
from fencepost.operators.frames import frames_as_history
from fencepost.operators.history import FEATURES
from fencepost.operators.metrics import confusion_counts, metric_rows, roc_auc
from fencepost.operators import history as hs
from fencepost.plans.feeds import CLEAN_FRAMES_SQL, clean_frame_rows
from fencepost.plans.history import history
from fencepost.session import cut_lineage, run_folder


def modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable history records: label 0/1 and all three features present."""
    rows = history(spark, data_dir, [*FEATURES, "label"])
    return hs.usable_rows(rows).select("record_id", *FEATURES, "label")


def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    test = F.col("record_id") % 5 == 0
    return rows.filter(~test), rows.filter(test)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each modelling row's three features as one array, in fixed order."""
    rows = ml.assemble_features(modelling_rows(spark, data_dir))
    return rows.select("record_id", "label", ml.as_array("features").alias("features"))


def standard_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features divided by their sample standard deviation, not centred."""
    rows = ml.standard_scale(ml.assemble_features(modelling_rows(spark, data_dir)))
    return rows.select("record_id", ml.as_array("scaled_features").alias("scaled_features"))


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw features rescaled to [0, 1]."""
    rows = ml.minmax_scale(ml.assemble_features(modelling_rows(spark, data_dir)))
    return rows.select("record_id", ml.as_array("features_minmax").alias("features_minmax"))


def train_model(spark: SparkSession, data_dir: str, cols: list[str] = FEATURES
                ) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit the classifier on the training rows; returns (model, train, test)."""
    train, test = split(modelling_rows(spark, data_dir))
    return ml.fit_classifier(train, cols), train, test


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def intrusion_model_training(spark: SparkSession, data_dir: str,
                             model_dir: str | None = None) -> DataFrame:
    """Train the intrusion classifier, save it with its scaling, and check that
    the saved model scores the training rows identically.

    Returns one row: training counts, forest size and training AUC.
    """
    path = model_dir or f"{run_folder(spark, 'intrusion_model')}/model"
    model, train, _ = train_model(spark, data_dir)
    save_model(model, path)
    reloaded = PipelineModel.load(path)
    scored = ml.predict(model, train).withColumnRenamed("probability", "p_fit").drop("prediction")
    both = ml.predict(reloaded, scored)
    drift = both.filter(F.col("probability") != F.col("p_fit")).count()
    if drift:
        raise RuntimeError(f"saved model scores {drift} training rows differently")
    auc = roc_auc(both, "probability")
    counts = train.agg(F.count(F.lit(1)).alias("n_train"),
                       F.count(F.when(F.col("label") == 1, 1)).alias("n_positive"))
    return counts.select(
        "n_train", "n_positive", F.lit(ml.NUM_TREES).alias("num_trees"),
        F.lit(ml.MAX_DEPTH).alias("max_depth"), F.lit(auc).cast("double").alias("train_auc"))


def intrusion_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out records scored: class-1 probability and predicted class."""
    model, _, test = train_model(spark, data_dir)
    return ml.predict(model, test).select("record_id", "label", "prediction", "probability")


def intrusion_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC, accuracy and per-class precision, recall, F1 and support on
    held-out records."""
    scored = intrusion_predictions(spark, data_dir).persist()
    try:
        auc = roc_auc(scored, "probability")
        metrics = metric_rows(confusion_counts(scored)).collect()
    finally:
        scored.unpersist()
    rows = [("auc", auc)] + [(r["metric"], r["value"]) for r in metrics]
    return spark.createDataFrame(rows, "metric string, value double")


def sensor_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC of the classifier retrained with each feature left out."""
    train, test = split(modelling_rows(spark, data_dir))
    train = train.persist()
    test = test.persist()
    try:
        n_test = test.count()
        rows = []
        for omitted in ["none", *FEATURES]:
            cols = [c for c in FEATURES if c != omitted]
            model = ml.fit_classifier(train, cols)
            rows.append((omitted, roc_auc(ml.predict(model, test), "probability"), n_test))
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(rows, "omitted string, auc double, n_test bigint")


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tie-aware ROC AUC of each raw feature used alone as an intrusion score."""
    rows = history(spark, data_dir, [*FEATURES, "label"]).filter(
        F.col("label").isin(0, 1)).persist()
    try:
        out = []
        for c in FEATURES:
            x = F.col(c)
            used = rows.filter(x.isNotNull() & ~F.isnan(x)).select(x.alias("score"), "label")
            n = used.agg(F.count(F.when(F.col("label") == 1, 1)).alias("p"),
                         F.count(F.when(F.col("label") == 0, 1)).alias("q")).first()
            auc = roc_auc(used, "score") if n["p"] and n["q"] else None
            out.append((c, auc, n["p"], n["q"]))
    finally:
        rows.unpersist()
    return spark.createDataFrame(out, "column_name string, auc double, n_pos bigint, n_neg bigint")


def feature_values(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys, feature, value``: one row for each feature of each row."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURES]
    return rows.select(*keys, F.inline(F.array(*pairs)))


def live_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's live frames lie from the classifier's training data.

    One row for each day and feature: the means of both, and ``drift``, the
    largest difference between the shares of values up to any limit (0 for equal
    distributions, 1 for ones that don't overlap).  A classifier that sees other
    values than it learned from is due for retraining.
    """
    train = feature_values(split(modelling_rows(spark, data_dir))[0])
    frames = frames_as_history(clean_frame_rows(spark, data_dir).withColumn("day", F.to_date(F.timestamp_millis("time"))), "day")
    live = cut_lineage(feature_values(frames, "day"))
    drift = largest_difference(live.withColumnRenamed("day", "sample"), train).withColumnRenamed("sample", "day")
    means = train.groupBy("feature").agg(F.avg("value").alias("train_mean"))
    return (live.groupBy("day", "feature").agg(F.count("*").alias("n_frames"), F.avg("value").alias("live_mean"))
            .join(means, "feature", "left").join(drift, ["day", "feature"], "left")
            .select("day", "feature", "n_frames", "live_mean", "train_mean", "drift"))


def both_labels(rows: DataFrame) -> bool:
    return rows.select("label").distinct().count() == 2


def cross_validated_auc(train: DataFrame, depths: list[int], folds: int = 5) -> dict[int, float | None]:
    """The mean area under the ROC curve of each tree depth over the folds of ``train``.

    Fold k holds the rows with ``record_id % folds = k``; its rows take part in
    neither the forest nor the scaling that score it.  Folds in which either
    side lacks a label are left out.
    """
    found: dict[int, list[float]] = {depth: [] for depth in depths}
    fold = F.col("record_id") % folds
    for k in range(1, folds):
        rest, held_out = train.filter(fold != k).persist(), train.filter(fold == k).persist()
        try:
            if both_labels(rest) and both_labels(held_out):
                for depth in depths:
                    model = ml.fit_classifier(rest, max_depth=depth)
                    found[depth].append(roc_auc(ml.predict(model, held_out), "probability"))
        finally:
            rest.unpersist()
            held_out.unpersist()
    return {depth: sum(areas) / len(areas) if areas else None for depth, areas in found.items()}


def intrusion_model_selection(spark: SparkSession, data_dir: str, depths: tuple[int, ...] = (3, 5, 10),
                              model_dir: str | None = None) -> DataFrame:
    """Choose the classifier's tree depth by cross-validation on the training rows.

    The best depth (of equally good ones, the smallest) is fitted again to all
    training rows, saved with its scaling in ``model_dir``, and measured on the
    test rows, which had no part in the choice.
    """
    train, test = split(modelling_rows(spark, data_dir))
    train = train.persist()
    try:
        areas = cross_validated_auc(train, sorted(depths))
        best = max((d for d in areas if areas[d] is not None), key=lambda d: (areas[d], -d), default=None)
        test_auc = None
        if best is not None:
            model = ml.fit_classifier(train, max_depth=best)
            save_model(model, model_dir or f"{run_folder(spark, 'selected_model')}/model")
            test_auc = roc_auc(ml.predict(model, test), "probability")
    finally:
        train.unpersist()
    rows = [(depth, area, depth == best, test_auc if depth == best else None) for depth, area in areas.items()]
    return spark.createDataFrame(rows, "max_depth int, mean_auc double, selected boolean, test_auc double")


# ------------------------------------------------------------ SQL statements

_MODEL_ROWS_CTE = """
hist AS (SELECT DISTINCT ON (record_id) * FROM sensor_history),
model_rows AS (
  SELECT record_id, doppler_frequency, weight, CAST(IR_Sensor AS DOUBLE) AS ir, label
  FROM hist
  WHERE label IN (0, 1) AND doppler_frequency IS NOT NULL AND NOT isnan(doppler_frequency)
    AND weight IS NOT NULL AND NOT isnan(weight) AND IR_Sensor IS NOT NULL
)
"""

ASSEMBLED_FEATURES_SQL = f"""WITH {_MODEL_ROWS_CTE}
SELECT record_id, label, [doppler_frequency, weight, ir] AS features FROM model_rows
"""

STANDARD_SCALED_SQL = f"""WITH {_MODEL_ROWS_CTE},
s AS (SELECT stddev_samp(doppler_frequency) AS sd, stddev_samp(weight) AS sw,
             stddev_samp(ir) AS si FROM model_rows)
SELECT record_id,
       [CASE WHEN sd <> 0 THEN doppler_frequency * (1.0 / sd) ELSE 0.0 END,
        CASE WHEN sw <> 0 THEN weight * (1.0 / sw) ELSE 0.0 END,
        CASE WHEN si <> 0 THEN ir * (1.0 / si) ELSE 0.0 END] AS scaled_features
FROM model_rows, s
"""

MINMAX_SCALED_SQL = f"""WITH {_MODEL_ROWS_CTE},
m AS (SELECT min(doppler_frequency) AS ld, max(doppler_frequency) AS hd, min(weight) AS lw,
             max(weight) AS hw, min(ir) AS li, max(ir) AS hi FROM model_rows)
SELECT record_id,
       [CASE WHEN hd <> ld THEN (doppler_frequency - ld) / (hd - ld) ELSE 0.5 END,
        CASE WHEN hw <> lw THEN (weight - lw) / (hw - lw) ELSE 0.5 END,
        CASE WHEN hi <> li THEN (ir - li) / (hi - li) ELSE 0.5 END] AS features_minmax
FROM model_rows, m
"""

SINGLE_FEATURE_AUC_SQL = """
WITH hist AS (SELECT DISTINCT ON (record_id) * FROM sensor_history WHERE label IN (0, 1)),
long AS (
  SELECT 'doppler_frequency' AS column_name, doppler_frequency AS score, label FROM hist
  UNION ALL SELECT 'weight', weight, label FROM hist
  UNION ALL SELECT 'IR_Sensor', CAST(IR_Sensor AS DOUBLE), label FROM hist
),
used AS (SELECT * FROM long WHERE score IS NOT NULL AND NOT isnan(score)),
ranked AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY column_name, score) - 1) / 2.0
                    AS r
           FROM used WINDOW w AS (PARTITION BY column_name ORDER BY score)),
agg AS (SELECT column_name, count(*) FILTER (WHERE label = 1) AS n_pos,
               count(*) FILTER (WHERE label = 0) AS n_neg,
               sum(r) FILTER (WHERE label = 1) AS rank_sum
        FROM ranked GROUP BY column_name)
SELECT column_name,
       CASE WHEN n_pos > 0 AND n_neg > 0
            THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc,
       n_pos, n_neg
FROM agg
"""

LIVE_DRIFT_SQL = f"""WITH {_MODEL_ROWS_CTE},
train AS (SELECT doppler_frequency, weight, ir FROM model_rows WHERE record_id % 5 <> 0),
frames AS (SELECT CAST(make_timestamp(time * 1000) AS DATE) AS day, * FROM ({CLEAN_FRAMES_SQL})),
trained AS (
  SELECT 'doppler_frequency' AS feature, doppler_frequency AS value FROM train
  UNION ALL SELECT 'weight', weight FROM train UNION ALL SELECT 'IR_Sensor', ir FROM train
),
live AS (
  SELECT day, 'doppler_frequency' AS feature, mw_value AS value FROM frames
  UNION ALL SELECT day, 'weight', pressure_value FROM frames UNION ALL SELECT day, 'IR_Sensor', ir_fence_value FROM frames
),
days AS (SELECT day, feature, count(*) AS n_frames, avg(value) AS live_mean FROM live GROUP BY ALL),
means AS (SELECT feature, count(*) AS n_train, avg(value) AS train_mean FROM trained GROUP BY ALL),
-- Every day against all training values: the shares of both up to each value.
both_sides AS (
  SELECT day, feature, value, 0 AS trained, 1 AS seen FROM live
  UNION ALL SELECT day, feature, value, 1, 0 FROM days JOIN trained USING (feature)
),
shares AS (
  SELECT day, feature, sum(trained) OVER w AS trained, sum(seen) OVER w AS seen
  FROM both_sides WINDOW w AS (PARTITION BY day, feature ORDER BY value)
)
SELECT day, feature, n_frames, live_mean, train_mean, max(abs(trained / n_train - seen / n_frames)) AS drift
FROM shares JOIN days USING (day, feature) LEFT JOIN means USING (feature) GROUP BY ALL
"""
