"""Jobs that build model features, labels and splits, and train, load and apply the success model."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators import features as fx
from seatwise.operators import model as ml
from seatwise.operators import vectors as vec
from seatwise.operators.allocation import materialize
from seatwise.session import checkpoint_root, new_run_dir
from seatwise.sources.tables import TableSet

log = logging.getLogger(__name__)


def registry_path(spark: SparkSession) -> str:
    """Folder of saved success-model versions, the same for every session of a cluster.

    It lies in the folder that ``spark.seatwise.models.dir`` names, or else ``spark.checkpoint.dir``.
    """
    folder = (spark.conf.get("spark.seatwise.models.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
              or checkpoint_root(spark))
    return f"{folder.rstrip('/')}/seatwise/models/success"


class NoSavedModelError(RuntimeError):
    """Scoring was asked for but no success model has been saved."""


def enrich_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct applied-to pair with student and internship attributes (null when unknown)."""
    ts = TableSet(spark, tables_dir)
    pairs = ts.applications.select("student_id", "internship_id").distinct()
    out = fx.enrich(pairs, ts.students, ts.internships, how="left")
    return out.select("student_id", "internship_id", "gpa", "past_internships", "education", "category",
                      "student_location", "capacity", "internship_location", "reserved_for", "company")


def _vector_pairs(ts: TableSet) -> DataFrame:
    pairs = fx.with_similarity(ts.applied_pairs, vec.current_vectors(ts.profile_vectors))
    return fx.enrich(pairs, ts.students, ts.internships)


def row_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _vector_pairs(TableSet(spark, tables_dir))
    cols = fx.row_feature_columns()
    return base.select("student_id", "internship_id",
                       *[fx.finite_or_zero(cols[n]).alias(n) for n in fx.ROW_FEATURES])


def tier_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    s = ts.students.select(F.lit("student").alias("kind"), "id", fx.academic_tier(F.col("gpa")).alias("academic_tier"),
                           F.lit(None).cast("int").alias("capacity_tier"))
    i = ts.internships.select(F.lit("internship").alias("kind"), "id", F.lit(None).cast("int").alias("academic_tier"),
                              fx.capacity_tier(F.col("capacity")).alias("capacity_tier"))
    return s.unionByName(i)


def competition_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.competition(TableSet(spark, tables_dir).applied_pairs)


def minmax_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = TableSet(spark, tables_dir)
    base = fx.enrich(ts.applied_pairs, ts.students, ts.internships)
    base = base.join(fx.competition(base), "internship_id").withColumnRenamed("competition_level", "competition")
    out = fx.minmax(base, ["gpa", "capacity", "competition"])
    return out.select("student_id", "internship_id", "gpa_normalized", "capacity_normalized",
                      "competition_normalized")


def feature_table(ts: TableSet) -> DataFrame:
    """student_id, internship_id, features (24 doubles), checkpointed for reuse."""
    named = fx.model_features(ts.applied_pairs, ts.students, ts.internships, vec.current_vectors(ts.profile_vectors))
    return materialize(fx.as_array(named))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_table(TableSet(spark, tables_dir))


def labelled_table(ts: TableSet, seed: int = ml.LABEL_SEED) -> DataFrame:
    return ml.synthetic_labels(feature_table(ts), seed)


def synthetic_labels(spark: SparkSession, tables_dir: str, seed: int = ml.LABEL_SEED) -> DataFrame:
    return labelled_table(TableSet(spark, tables_dir), seed).select("student_id", "internship_id", "p", "label")


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores of the 24 features; the fitted means and deviations are stored for scoring.

    The statistics are written to the run's folder and applied from there, so a
    later scoring job can read exactly what these scores used.
    """
    ts = TableSet(spark, tables_dir)
    feats = feature_table(ts)
    out = new_run_dir(spark, "standardize_features")
    fx.fit_standardizer(feats).write.parquet(f"{out}/scaler")
    stats = spark.read.parquet(f"{out}/scaler")
    return fx.apply_standardizer(feats, stats).select("student_id", "internship_id", "scaled")


def stratified_split(spark: SparkSession, tables_dir: str, seed: int = ml.LABEL_SEED) -> DataFrame:
    labelled = labelled_table(TableSet(spark, tables_dir))
    return ml.stratified_split(labelled, 0.2, seed).select("student_id", "internship_id", "label", "split")


def prepared(ts: TableSet) -> tuple[DataFrame, DataFrame]:
    """(labelled, split and scaled pairs; scaler statistics)."""
    labelled = labelled_table(ts)
    stats = materialize(fx.fit_standardizer(labelled))
    split = ml.stratified_split(labelled)
    parts = ml.training_partitions(labelled.count())
    return materialize(fx.apply_standardizer(split, stats).repartition(parts)), stats


def train(ts: TableSet, params: ml.BoostParams = ml.BoostParams()) -> tuple[dict, DataFrame]:
    """Train on the train split, score the test split, save a version; returns (version, test scores)."""
    spark = ts.spark
    data, stats = prepared(ts)
    model = ml.fit(data.where(F.col("split") == "train"), params)
    test = materialize(ml.score(model, data.where(F.col("split") == "test")))
    test_auc = ml.auc(test, "probability")
    true_auc = ml.auc(test, "p")
    metrics = {"test_auc": test_auc, "true_p_auc": true_auc,
               "params": params.__dict__, "tables": ts.root}
    folder = ml.save_version(spark, registry_path(spark), model, stats, metrics)
    log.info("saved success model %s with test AUC %.4f (true p %.4f)", folder, test_auc, true_auc)
    version = {"path": folder, "feature_names": list(fx.FEATURE_NAMES), "metrics": metrics}
    return version, test


def train_success_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, test = train(TableSet(spark, tables_dir))
    return test.select("student_id", "internship_id", "label", "probability")


def load_or_train(ts: TableSet, force_retrain: bool = False) -> tuple[str, dict]:
    """('loaded' | 'trained', version). A version that fails to load is replaced by a new one."""
    spark = ts.spark
    if not force_retrain:
        version = ml.latest_version(spark, registry_path(spark), ts.root)
        if version is not None:
            try:
                ml.load_version(spark, version)
                return "loaded", version
            except Exception as err:  # a damaged or partial version: train a fresh one
                log.warning("saved model %s could not be loaded (%s); retraining", version["path"], err)
    version, _ = train(ts)
    return "trained", version


def model_load_or_train(spark: SparkSession, tables_dir: str, force_retrain: bool = False) -> DataFrame:
    source, version = load_or_train(TableSet(spark, tables_dir), force_retrain)
    return spark.createDataFrame([(source, len(version["feature_names"]), float(version["metrics"]["test_auc"]))],
                                 "source string, feature_count int, test_auc double")


def predict_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every feature pair with the latest model saved for these tables; fails when there is none."""
    ts = TableSet(spark, tables_dir)
    version = ml.latest_version(spark, registry_path(spark), ts.root)
    if version is None:
        raise NoSavedModelError(f"no success model of {ts.root} saved under {registry_path(spark)}")
    model, stats = ml.load_version(spark, version)
    return ml.predict(model, stats, feature_table(ts))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved (or newly trained) model's feature importances, normalised to sum 1, ranked."""
    _, version = load_or_train(TableSet(spark, tables_dir))
    model, _ = ml.load_version(spark, version)
    values = [float(v) for v in model.featureImportances.toArray()]
    total = sum(values)
    names = version["feature_names"]
    rows = [(n, (v / total if total > 0 else 0.0), i) for i, (n, v) in enumerate(zip(names, values))]
    ranked = sorted(rows, key=lambda r: (-r[1], r[2]))
    return spark.createDataFrame([(n, v, k + 1) for k, (n, v, _) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


def cross_validate_auc(spark: SparkSession, tables_dir: str, folds: int = 5,
                       params: ml.BoostParams = ml.BoostParams()) -> DataFrame:
    """Stratified k-fold AUC of the boosted-tree model over all labelled pairs.

    The folds are independent, so their models are trained concurrently from
    driver threads (as Spark ML's cross-validator does); the scheduler then
    runs the tasks of all folds side by side.
    """
    ts = TableSet(spark, tables_dir)
    labelled = labelled_table(ts)
    stats = fx.fit_standardizer(labelled)
    parts = ml.training_partitions(labelled.count())
    data = materialize(fx.apply_standardizer(ml.stratified_folds(labelled, folds), stats).repartition(parts))

    def fold_auc(k: int) -> float:
        model = ml.fit(data.where(F.col("fold") != k), params)
        return ml.auc(ml.score(model, data.where(F.col("fold") == k)), "probability")

    with ThreadPoolExecutor(max_workers=folds) as pool:
        aucs = list(pool.map(fold_auc, range(folds)))
    mean = sum(aucs) / folds
    std = (sum((a - mean) ** 2 for a in aucs) / folds) ** 0.5
    log.info("fold AUCs: %s", aucs)
    return spark.createDataFrame([(folds, mean, std)], "folds int, mean_auc double, std_auc double")


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and AUC of stored success probabilities against outcomes."""
    p = TableSet(spark, tables_dir).placements
    status = F.lower(F.trim(F.col("status")))
    rows = (p.where(status.isin("confirmed", "declined") & F.col("success_probability").isNotNull())
            .select(F.when(status == "confirmed", 1).otherwise(0).alias("label"), "success_probability"))
    pred = (F.col("success_probability") >= 0.5).cast("int")
    counts = rows.agg(F.count("*").alias("n"),
                      F.sum(((pred == 1) & (F.col("label") == 1)).cast("long")).alias("tp"),
                      F.sum(((pred == 1) & (F.col("label") == 0)).cast("long")).alias("fp"),
                      F.sum(((pred == 0) & (F.col("label") == 1)).cast("long")).alias("fn"),
                      F.sum(((pred == 0) & (F.col("label") == 0)).cast("long")).alias("tn"))
    c = counts.first()
    n, tp, fp, fn, tn = (int(c[k] or 0) for k in ("n", "tp", "fp", "fn", "tn"))
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    accuracy = (tp + tn) / n if n else 0.0
    both = (tp + fn) > 0 and (fp + tn) > 0
    area = ml.auc(rows, "success_probability") if both else None
    return spark.createDataFrame([(n, accuracy, precision, recall, f1, area)],
                                 "n bigint, accuracy double, precision double, recall double, f1 double, auc double")


# Reference SQL (DuckDB dialect) for the pair-level jobs above.
_CURRENT_STUDENTS = "SELECT * FROM students QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1"
_CURRENT_INTERNSHIPS = ("SELECT * FROM internships "
                        "QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1")

ENRICH_PAIRS_SQL = f"""
SELECT p.student_id, p.internship_id, s.gpa, s.past_internships, s.education, s.category,
       s.location AS student_location, i.capacity, i.location AS internship_location, i.reserved_for, i.company
FROM (SELECT DISTINCT student_id, internship_id FROM applications) p
LEFT JOIN ({_CURRENT_STUDENTS}) s ON s.id = p.student_id
LEFT JOIN ({_CURRENT_INTERNSHIPS}) i ON i.id = p.internship_id"""

COMPETITION_LEVEL_SQL = f"""
SELECT a.internship_id, count(DISTINCT a.student_id) AS competition_level FROM applications a
JOIN ({_CURRENT_STUDENTS}) s ON s.id = a.student_id
JOIN ({_CURRENT_INTERNSHIPS}) i ON i.id = a.internship_id
GROUP BY a.internship_id"""

TIER_BUCKETS_SQL = f"""
SELECT 'student' AS kind, id,
       CASE WHEN coalesce(gpa, 0) <= 6.5 THEN 0 WHEN gpa <= 7.5 THEN 1 WHEN gpa <= 8.5 THEN 2 ELSE 3 END
         AS academic_tier, NULL::INT AS capacity_tier
FROM ({_CURRENT_STUDENTS})
UNION ALL
SELECT 'internship', id, NULL::INT,
       CASE WHEN coalesce(capacity, 0) <= 3 THEN 0 WHEN capacity <= 6 THEN 1 ELSE 2 END
FROM ({_CURRENT_INTERNSHIPS})"""

MINMAX_FEATURES_SQL = f"""
WITH p AS (
  SELECT a.student_id, a.internship_id, s.gpa, i.capacity
  FROM (SELECT DISTINCT student_id, internship_id FROM applications) a
  JOIN ({_CURRENT_STUDENTS}) s ON s.id = a.student_id
  JOIN ({_CURRENT_INTERNSHIPS}) i ON i.id = a.internship_id),
c AS (SELECT p.*, count(*) OVER (PARTITION BY internship_id) AS competition FROM p),
r AS (SELECT min(gpa) AS g0, max(gpa) AS g1, min(capacity) AS c0, max(capacity) AS c1,
             min(competition) AS k0, max(competition) AS k1 FROM c)
SELECT student_id, internship_id,
       CASE WHEN gpa IS NULL OR g1 = g0 THEN 0.0 ELSE (gpa - g0) / (g1 - g0) END AS gpa_normalized,
       CASE WHEN capacity IS NULL OR c1 = c0 THEN 0.0 ELSE (capacity::DOUBLE - c0) / (c1 - c0) END
         AS capacity_normalized,
       CASE WHEN k1 = k0 THEN 0.0 ELSE (competition::DOUBLE - k0) / (k1 - k0) END AS competition_normalized
FROM c, r"""
