"""Jobs over scored held-out trips: the quality of each training run.

The scored table holds one row per held-out trip per run.  A batch may be
written twice, so a (run_name, row_key) pair counts once; rows without a
label or a score are ignored.  A row is positive when its label is 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.operators import evaluate as ev
from tripweave.operators.paired import paired_auc_gain
from tripweave.sources.tables import read_table

RUN = ["run_name"]


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable scored rows, one per (run_name, row_key), with ``y`` = 1 for positives."""
    return ev.usable_scores(read_table(spark, tables_dir, "trip_scores"))


_USABLE_CTE = """u AS (
  SELECT DISTINCT run_name, model, feature_set, row_key, label, score,
         CASE WHEN label = 1 THEN 1 ELSE 0 END AS y
  FROM trip_scores WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score))"""

_RANKED_CTES = _USABLE_CTE + """,
c AS (SELECT run_name, score, SUM(y) AS pos, COUNT(*) - SUM(y) AS neg FROM u GROUP BY run_name, score),
r AS (SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY run_name ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
              COALESCE(SUM(pos) OVER (PARTITION BY run_name ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_below,
              SUM(pos) OVER (PARTITION BY run_name) AS p_all,
              SUM(neg) OVER (PARTITION BY run_name) AS n_all
      FROM c),
a AS (SELECT run_name, CASE WHEN MAX(p_all) > 0 AND MAX(n_all) > 0
             THEN SUM(pos * (neg_below + 0.5 * neg)) / (MAX(p_all) * MAX(n_all)) END AS auc
      FROM r GROUP BY run_name)"""

_LOSS = ("-(y * ln(LEAST(GREATEST(score, 1e-15), 1 - 1e-15)) "
         "+ (1 - y) * ln(1 - LEAST(GREATEST(score, 1e-15), 1 - 1e-15)))")


def run_log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows and mean binary cross-entropy per run."""
    return ev.log_loss(scored_rows(spark, tables_dir), RUN)


LOG_LOSS_SQL = f"WITH {_USABLE_CTE}\nSELECT run_name, COUNT(*) AS n, AVG({_LOSS}) AS log_loss FROM u GROUP BY run_name"


def run_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows per run whose prediction (score above 0.5) matches the label."""
    return ev.accuracy(scored_rows(spark, tables_dir), RUN)


ACCURACY_SQL = (f"WITH {_USABLE_CTE}\nSELECT run_name, "
                "AVG(CASE WHEN (score > 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy FROM u GROUP BY run_name")


def run_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per run, stored label and prediction."""
    return ev.confusion_matrix(scored_rows(spark, tables_dir), RUN)


CONFUSION_MATRIX_SQL = (f"WITH {_USABLE_CTE}\nSELECT run_name, label, "
                        "CAST(CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction, COUNT(*) AS n "
                        "FROM u GROUP BY 1, 2, 3")


def run_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve per run."""
    return ev.auc(scored_rows(spark, tables_dir), RUN)


AUC_SQL = f"WITH {_RANKED_CTES}\nSELECT run_name, auc FROM a"


def run_approx_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve per run from a score histogram, within 0.005 of the exact value."""
    return ev.approx_auc(scored_rows(spark, tables_dir), RUN)


def run_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points per run at every distinct score, plus the (0, 0) start."""
    return ev.roc_curve(scored_rows(spark, tables_dir), RUN)


ROC_CURVE_SQL = f"""WITH {_RANKED_CTES}
SELECT run_name, score AS threshold,
       CASE WHEN n_all > 0 THEN (n_all - neg_below) / n_all END AS fpr,
       CASE WHEN p_all > 0 THEN (p_all - pos_below) / p_all END AS tpr
FROM r
UNION ALL
SELECT run_name, NULL AS threshold,
       CASE WHEN COUNT(*) - SUM(y) > 0 THEN 0.0 END AS fpr,
       CASE WHEN SUM(y) > 0 THEN 0.0 END AS tpr
FROM u GROUP BY run_name"""


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: model, feature set, size, positives, log loss, AUC and accuracy."""
    metrics = ev.binary_metrics(scored_rows(spark, tables_dir), RUN, carried=["model", "feature_set"])
    return metrics.select(
        "run_name", "model", "feature_set", "n", "positives", "log_loss", "auc", "accuracy")


RUN_METRICS_SQL = f"""WITH {_RANKED_CTES},
m AS (SELECT run_name, MAX(model) AS model, MAX(feature_set) AS feature_set, COUNT(*) AS n,
             SUM(y) AS positives, AVG({_LOSS}) AS log_loss,
             AVG(CASE WHEN (score > 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM u GROUP BY run_name)
SELECT m.run_name, m.model, m.feature_set, m.n, CAST(m.positives AS BIGINT) AS positives, m.log_loss,
       a.auc, m.accuracy
FROM m JOIN a ON m.run_name = a.run_name"""


def metrics_by_feature_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: baseline and graph AUC, log loss and accuracy side by side, and the AUC gain."""
    per_set = ev.binary_metrics(scored_rows(spark, tables_dir), ["model", "feature_set"])

    def pick(metric: str, feature_set: str):
        return F.max(F.when(F.col("feature_set") == feature_set, F.col(metric))).alias(f"{metric}_{feature_set}")

    wide = per_set.groupBy("model").agg(
        pick("auc", "baseline"), pick("auc", "graph"),
        pick("log_loss", "baseline"), pick("log_loss", "graph"),
        pick("accuracy", "baseline"), pick("accuracy", "graph"))
    return wide.select("model", "auc_baseline", "auc_graph",
                       (F.col("auc_graph") - F.col("auc_baseline")).alias("auc_gain"),
                       "log_loss_baseline", "log_loss_graph", "accuracy_baseline", "accuracy_graph")


METRICS_BY_FEATURE_SET_SQL = f"""WITH {_USABLE_CTE},
c AS (SELECT model, feature_set, score, SUM(y) AS pos, COUNT(*) - SUM(y) AS neg
      FROM u GROUP BY model, feature_set, score),
r AS (SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY model, feature_set ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
              SUM(pos) OVER (PARTITION BY model, feature_set) AS p_all,
              SUM(neg) OVER (PARTITION BY model, feature_set) AS n_all
      FROM c),
a AS (SELECT model, feature_set, CASE WHEN MAX(p_all) > 0 AND MAX(n_all) > 0
             THEN SUM(pos * (neg_below + 0.5 * neg)) / (MAX(p_all) * MAX(n_all)) END AS auc
      FROM r GROUP BY model, feature_set),
m AS (SELECT model, feature_set, AVG({_LOSS}) AS log_loss,
             AVG(CASE WHEN (score > 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM u GROUP BY model, feature_set),
s AS (SELECT m.model, m.feature_set, a.auc, m.log_loss, m.accuracy FROM m JOIN a
      ON m.model = a.model AND m.feature_set = a.feature_set)
SELECT model,
       MAX(CASE WHEN feature_set = 'baseline' THEN auc END) AS auc_baseline,
       MAX(CASE WHEN feature_set = 'graph' THEN auc END) AS auc_graph,
       MAX(CASE WHEN feature_set = 'graph' THEN auc END) - MAX(CASE WHEN feature_set = 'baseline' THEN auc END)
         AS auc_gain,
       MAX(CASE WHEN feature_set = 'baseline' THEN log_loss END) AS log_loss_baseline,
       MAX(CASE WHEN feature_set = 'graph' THEN log_loss END) AS log_loss_graph,
       MAX(CASE WHEN feature_set = 'baseline' THEN accuracy END) AS accuracy_baseline,
       MAX(CASE WHEN feature_set = 'graph' THEN accuracy END) AS accuracy_graph
FROM s GROUP BY model"""


def graph_gain_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and pair of its runs: what graph features add to the AUC, and whether it could be chance.

    A baseline and a graph run are compared on the trips that both have scored with the same label.
    """
    rows = scored_rows(spark, tables_dir).select("run_name", "model", "feature_set", "row_key", "label", "y", "score")
    pairs = [rows.where(F.col("feature_set") == feature_set).select(
        "model", F.col("run_name").alias(f"{feature_set}_run"), "row_key", "label", F.col("score").alias(f"{feature_set}_score"), *more)
        for feature_set, more in (("baseline", ["y"]), ("graph", []))]
    return paired_auc_gain(pairs[0].join(pairs[1], ["model", "row_key", "label"]), ["model", "baseline_run", "graph_run"],
                           "baseline_score", "graph_score")


GRAPH_GAIN_TEST_SQL = f"""WITH {_USABLE_CTE},
p AS (SELECT b.model, b.run_name AS baseline_run, g.run_name AS graph_run, b.row_key, b.y, b.score AS sb, g.score AS sg
      FROM u b JOIN u g ON b.model = g.model AND b.row_key = g.row_key AND b.label = g.label
      WHERE b.feature_set = 'baseline' AND g.feature_set = 'graph'),
d AS (SELECT i.model, i.baseline_run, i.graph_run, i.row_key AS i, j.row_key AS j,
             (sign(i.sg - j.sg) - sign(i.sb - j.sb)) / 2.0 AS d
      FROM p i JOIN p j ON i.model = j.model AND i.baseline_run = j.baseline_run AND i.graph_run = j.graph_run
      WHERE i.y = 1 AND j.y = 0),
a AS (SELECT model, baseline_run, graph_run, var_samp(m) / COUNT(*) AS v
      FROM (SELECT model, baseline_run, graph_run, i, AVG(d) AS m FROM d GROUP BY ALL) GROUP BY ALL),
b AS (SELECT model, baseline_run, graph_run, var_samp(m) / COUNT(*) AS v
      FROM (SELECT model, baseline_run, graph_run, j, AVG(d) AS m FROM d GROUP BY ALL) GROUP BY ALL),
g AS (SELECT model, baseline_run, graph_run, AVG(d) AS gain FROM d GROUP BY ALL),
n AS (SELECT model, baseline_run, graph_run, CAST(SUM(y) AS BIGINT) AS n_pos, CAST(COUNT(*) - SUM(y) AS BIGINT) AS n_neg
      FROM p GROUP BY ALL)
SELECT n.model, n.baseline_run, n.graph_run, n.n_pos, n.n_neg, g.gain AS auc_gain, sqrt(a.v + b.v) AS std_error,
       CASE WHEN a.v + b.v > 0 THEN g.gain / sqrt(a.v + b.v) END AS z
FROM n LEFT JOIN g USING (model, baseline_run, graph_run) LEFT JOIN a USING (model, baseline_run, graph_run)
LEFT JOIN b USING (model, baseline_run, graph_run)"""
