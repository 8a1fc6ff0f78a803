"""Descriptive jobs over the labelled sensor history.

The history export may repeat a row under the same ``record_id``; every job
starts from one row per record.  Only small results (counts, statistics,
bins) leave the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.operators import history as hs
from fencepost.operators import profiling as pf
from fencepost.operators.metrics import classification_report, confusion_counts
from fencepost.session import run_folder
from fencepost.sources.tables import drop_copies, read_distinct, read_table

HISTORY_COLUMNS = ["record_id", "time", "doppler_frequency", "weight", "IR_Sensor", "label"]


def history(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """One row per history record, with the declared types.

    ``cols`` (record_id is always kept) are selected before the copies are
    dropped, so the scan reads only those columns.
    """
    if cols is None:
        return read_distinct(spark, data_dir, "sensor_history")
    keep = ["record_id"] + [c for c in cols if c != "record_id"]
    return drop_copies(read_table(spark, data_dir, "sensor_history").select(*keep),
                       ["record_id"])


def typed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History with NaN features as NULL, the clock hour and ``usable``."""
    return hs.type_history(history(spark, data_dir))


def history_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the history with declared types (time kept as text), mark the rows
    usable for modelling, and write the typed table."""
    out = out_dir or run_folder(spark, "history_load")
    typed_history(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def history_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's clock hour and part of day."""
    return hs.with_daypart(history(spark, data_dir, ["time"])).select(
        "record_id", "time", "hour", "daypart")


def human_movement_rows(spark: SparkSession, data_dir: str, lo: float = 90,
                        hi: float = 120) -> DataFrame:
    """Records whose Doppler frequency lies strictly inside the movement band."""
    rows = hs.movement_band(read_table(spark, data_dir, "sensor_history"), lo, hi)
    return drop_copies(rows.select(*HISTORY_COLUMNS), ["record_id"])


def movement_by_daypart(spark: SparkSession, data_dir: str, lo: float = 90,
                        hi: float = 120) -> DataFrame:
    """Human-movement readings per part of day: the descriptive job's answer."""
    rows = hs.movement_band(read_table(spark, data_dir, "sensor_history"), lo, hi)
    rows = drop_copies(rows.select("record_id", "time", "doppler_frequency"), ["record_id"])
    return hs.movement_by_daypart(rows, lo, hi)


def history_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-missing count of each history column."""
    return pf.column_info(history(spark, data_dir))


def history_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact descriptive statistics of the numeric history columns."""
    return pf.describe_exact(history(spark, data_dir, hs.NUMERIC_COLUMNS), hs.NUMERIC_COLUMNS)


def history_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics with sketch quartiles, for very large histories."""
    return pf.summary_approx(history(spark, data_dir, hs.NUMERIC_COLUMNS), hs.NUMERIC_COLUMNS)


def history_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric history columns."""
    return pf.correlation_matrix(history(spark, data_dir, hs.NUMERIC_COLUMNS),
                                 hs.NUMERIC_COLUMNS)


def history_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of each numeric history column."""
    return pf.histogram(history(spark, data_dir, hs.NUMERIC_COLUMNS), hs.NUMERIC_COLUMNS, bins)


def history_pair_density(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Two-dimensional bin counts for each pair of numeric history columns."""
    return pf.pair_density(history(spark, data_dir, hs.NUMERIC_COLUMNS), hs.NUMERIC_COLUMNS,
                           bins)


def _rule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    d = F.col("doppler_frequency")
    rows = read_table(spark, data_dir, "sensor_history").filter(
        F.col("label").isin(0, 1) & d.isNotNull() & ~F.isnan(d))
    return hs.movement_rule(drop_copies(
        rows.select("record_id", "doppler_frequency", "label"), ["record_id"]))


def movement_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the movement band used as an intrusion rule."""
    return confusion_counts(_rule_rows(spark, data_dir))


def movement_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the movement-band rule."""
    return classification_report(confusion_counts(_rule_rows(spark, data_dir)))


# ------------------------------------------------------------ SQL statements

_HISTORY_CTE = """
hist AS (SELECT DISTINCT ON (record_id) * FROM sensor_history),
clean AS (
  SELECT record_id, time,
         CASE WHEN isnan(doppler_frequency) THEN NULL ELSE doppler_frequency END
           AS doppler_frequency,
         CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
         IR_Sensor, label
  FROM hist
),
clocked AS (
  SELECT *,
    CASE WHEN regexp_full_match(time, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})')
          AND CAST(regexp_extract(time, '^([0-9]+)', 1) AS INTEGER) <= 23
          AND CAST(regexp_extract(time, ':([0-9]+):', 1) AS INTEGER) <= 59
          AND CAST(regexp_extract(time, ':([0-9]+)$', 1) AS INTEGER) <= 59
         THEN CAST(regexp_extract(time, '^([0-9]+)', 1) AS INTEGER) END AS hour
  FROM clean
),
parted AS (
  SELECT *, CASE WHEN hour <= 11 THEN 'morning' WHEN hour = 12 THEN 'noon'
                 WHEN hour <= 15 THEN 'evening' WHEN hour <= 23 THEN 'night' END AS daypart
  FROM clocked
)
"""

TYPED_HISTORY_SQL = f"""WITH {_HISTORY_CTE}
SELECT record_id, time, doppler_frequency, weight, IR_Sensor, label, hour,
       coalesce(label IN (0, 1) AND doppler_frequency IS NOT NULL AND weight IS NOT NULL
                AND IR_Sensor IS NOT NULL, FALSE) AS usable
FROM clocked
"""

HISTORY_DAYPART_SQL = f"WITH {_HISTORY_CTE} SELECT record_id, time, hour, daypart FROM parted"

HUMAN_MOVEMENT_SQL = f"""WITH {_HISTORY_CTE}
SELECT * FROM hist WHERE doppler_frequency > 90 AND doppler_frequency < 120
  AND NOT isnan(doppler_frequency)
"""

MOVEMENT_BY_DAYPART_SQL = f"""WITH {_HISTORY_CTE}
SELECT daypart, count(doppler_frequency) AS n FROM parted
WHERE doppler_frequency > 90 AND doppler_frequency < 120 AND daypart IS NOT NULL
GROUP BY daypart ORDER BY daypart
"""

HISTORY_COLUMN_INFO_SQL = f"""WITH {_HISTORY_CTE}
SELECT * FROM (VALUES
  (1, 'record_id', 'bigint', (SELECT count(record_id) FROM hist)),
  (2, 'time', 'string', (SELECT count(time) FROM hist)),
  (3, 'doppler_frequency', 'double', (SELECT count(doppler_frequency) FROM clean)),
  (4, 'weight', 'double', (SELECT count(weight) FROM clean)),
  (5, 'IR_Sensor', 'bigint', (SELECT count(IR_Sensor) FROM hist)),
  (6, 'label', 'int', (SELECT count(label) FROM hist))
) t(position, column_name, data_type, non_null), (SELECT count(*) AS total_rows FROM hist)
"""


def _stats_sql(quartiles: str) -> str:
    parts = []
    for c in ("doppler_frequency", "weight", "IR_Sensor", "label"):
        parts.append(f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean,
       stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min,
       {quartiles.format(c=c, q='0.25')} AS p25, {quartiles.format(c=c, q='0.5')} AS p50,
       {quartiles.format(c=c, q='0.75')} AS p75, CAST(max({c}) AS DOUBLE) AS max
FROM clean""")
    return f"WITH {_HISTORY_CTE} " + "\nUNION ALL\n".join(parts)


HISTORY_DESCRIBE_SQL = _stats_sql("quantile_cont(CAST({c} AS DOUBLE), {q})")

_PAIRS = [(a, b) for a in ("doppler_frequency", "weight", "IR_Sensor", "label")
          for b in ("doppler_frequency", "weight", "IR_Sensor", "label")]


def _corr_sql() -> str:
    parts = []
    for a, b in _PAIRS:
        r = (f"CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 THEN 1.0 END" if a == b else
             f"CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 "
             f"THEN corr({b}, {a}) END")
        parts.append(f"SELECT '{a}' AS col_x, '{b}' AS col_y, {r} AS r, count(*) AS n "
                     f"FROM clean WHERE {a} IS NOT NULL AND {b} IS NOT NULL")
    return f"WITH {_HISTORY_CTE} " + "\nUNION ALL\n".join(parts)


HISTORY_CORRELATION_SQL = _corr_sql()

_NUM = ("doppler_frequency", "weight", "IR_Sensor", "label")


def _bin_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN e.hi_{c} = e.lo_{c} THEN 1 "
            f"ELSE least(greatest(CAST(floor(({c} - e.lo_{c}) / ((e.hi_{c} - e.lo_{c}) / 10))"
            f" AS BIGINT) + 1, 1), 10) END")


_EDGES = ", ".join(f"CAST(min({c}) AS DOUBLE) AS lo_{c}, CAST(max({c}) AS DOUBLE) AS hi_{c}"
                   for c in _NUM)

HISTORY_HISTOGRAM_SQL = f"""WITH {_HISTORY_CTE},
edges AS (SELECT {_EDGES} FROM clean),
binned AS (SELECT {', '.join(_bin_sql(c) + ' AS b_' + c for c in _NUM)} FROM clean, edges e),
counts AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, b_{c} AS bin, count(*) AS n FROM binned WHERE b_{c} IS NOT NULL GROUP BY 2" for c in _NUM)}
),
grid AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, lo_{c} AS lo, hi_{c} AS hi FROM edges" for c in _NUM)}
),
bins AS (
  SELECT column_name, lo, hi, (hi - lo) / 10 AS w, unnest(CASE WHEN lo = hi THEN [1] ELSE range(1, 11) END) AS bin
  FROM grid WHERE lo IS NOT NULL
)
SELECT column_name, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * w AS bin_lo, lo + bin * w AS bin_hi,
       coalesce(n, 0) AS n
FROM bins LEFT JOIN counts USING (column_name, bin)
"""

HISTORY_PAIR_DENSITY_SQL = f"""WITH {_HISTORY_CTE},
edges AS (SELECT {_EDGES} FROM clean),
binned AS (SELECT {', '.join(_bin_sql(c) + ' AS b_' + c for c in _NUM)} FROM clean, edges e)
{' UNION ALL '.join(f"SELECT '{a}' AS col_x, '{b}' AS col_y, CAST(b_{a} AS INTEGER) AS bin_x, CAST(b_{b} AS INTEGER) AS bin_y, count(*) AS n FROM binned WHERE b_{a} IS NOT NULL AND b_{b} IS NOT NULL GROUP BY 3, 4" for i, a in enumerate(_NUM) for b in _NUM[i + 1:])}
"""

_RULE_CTE = """
rule AS (
  SELECT label, CASE WHEN doppler_frequency > 90 AND doppler_frequency < 120 THEN 1 ELSE 0 END
           AS prediction
  FROM (SELECT DISTINCT ON (record_id) * FROM sensor_history)
  WHERE label IN (0, 1) AND doppler_frequency IS NOT NULL AND NOT isnan(doppler_frequency)
)
"""

MOVEMENT_RULE_CONFUSION_SQL = (
    f"WITH {_RULE_CTE} SELECT label, prediction, count(*) AS n FROM rule GROUP BY ALL")

MOVEMENT_RULE_REPORT_SQL = f"""WITH {_RULE_CTE},
c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM rule
),
per AS (
  SELECT '0' AS class_name,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS precision,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS recall,
         tn + fp AS support FROM c
  UNION ALL
  SELECT '1',
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END,
         tp + fn FROM c
),
per_f1 AS (
  SELECT class_name, precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
              ELSE 0 END AS f1, support
  FROM per
)
SELECT class_name, CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall,
       CAST(f1 AS DOUBLE) AS f1, support FROM per_f1
UNION ALL
SELECT 'accuracy', NULL, NULL, (SELECT CAST(tp + tn AS DOUBLE) / (tp + tn + fp + fn) FROM c),
       (SELECT tp + tn + fp + fn FROM c)
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT)
FROM per_f1
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
       CAST(sum(support) AS BIGINT)
FROM per_f1
"""
