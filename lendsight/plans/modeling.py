"""The default-model job: split, preprocess, fit, tune, compare, select, score,
explain and publish, over the model feature table.

``DefaultModelJob`` fits each object once per run and keeps it, so the many
reports that read the same split, preprocessing and models share them. The
training and test vectors are written once to the run folder and read back,
which both cuts the lineage and lets every fit scan compact vectors.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.functions.expressions import percent
from lendsight.operators import gold, modeling, ranking, trees
from lendsight.operators.logistic import default_probabilities, fit_together
from lendsight.plans.lake import CreditRiskLake, lake_for
from lendsight.plans.refresh import default_lakehouse
from lendsight.sources import sinks

log = logging.getLogger("lendsight")

KEY, LABEL = "SK_ID_CURR", "TARGET"
SEED = 42
TEST_FRACTION = 0.2
FOLDS = 3
BASE_MODELS = ("Logistic Regression", "Decision Tree", "Random Forest")
FINAL_MODELS = ("Tuned Logistic Regression", "Tuned Decision Tree", "Random Forest")
LOGISTIC_GRID = [(c, w) for c in (0.01, 0.1, 1.0, 10.0) for w in ("balanced", "none")]
TREE_GRID = [(d, s, w) for d in (5, 8, 12, 16) for s in (2, 10, 20) for w in ("balanced", "none")]
ROWS_PER_FOREST_PARTITION = 50_000
# Fewer rows than that are dealt to up to this many tasks, each with a worthwhile share.
FOREST_PARTITIONS, LEAST_ROWS_PER_FOREST_PARTITION = 24, 4_000
# Each task of a tree's fit holds counts for every node, feature and threshold, which costs
# more than the rows do: few tasks, each with many rows.
TREE_PARTITIONS, ROWS_PER_TREE_PARTITION = 2, 100_000
# Grid points fitted at once; each fit is itself distributed.
PARALLEL_FITS = 8


class DefaultModelJob:
    def __init__(self, lake: CreditRiskLake, test_fraction: float = TEST_FRACTION):
        """``test_fraction`` 0 fits on all labelled rows, for a model that is tested elsewhere."""
        self.lake = lake
        self.test_fraction = test_fraction
        self.spark = lake.spark
        self._cache: dict[str, object] = {}
        # Models are fitted side by side; what several of them need is built by the
        # first and awaited by the others.
        self._lock = threading.Lock()
        self._locks: dict[str, threading.RLock] = defaultdict(threading.RLock)

    def _once(self, name, build):
        with self._lock:
            lock = self._locks[name]
        with lock:
            if name not in self._cache:
                self._cache[name] = build()
            return self._cache[name]

    def _write(self, df: DataFrame, name: str) -> DataFrame:
        # ``rebalance`` lets adaptive execution size the files to the data, so
        # the iterative fits that scan these tables run as many tasks as the
        # data needs: one for a small sample, advisory-sized splits at scale.
        path = self.lake.path("model", name)
        df.hint("rebalance").write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # -- data -------------------------------------------------------------
    def features(self) -> DataFrame:
        return self.lake.ml_features()

    def roles(self):
        return self._once("roles", lambda: modeling.feature_roles(self.features(), KEY, LABEL))

    def split(self) -> DataFrame:
        """Labelled feature rows with SPLIT 'test' or 'train' (exact stratified 80/20)."""
        def build():
            labelled = self.features().where(F.col(LABEL).isNotNull())
            if not self.test_fraction:
                return self._write(labelled.withColumn("SPLIT", F.lit("train")), "split")
            b = ranking.stratified_buckets(labelled, LABEL, [self.test_fraction], seed=SEED, bucket_col="__bucket",
                                           hash_columns=self._hash_columns(labelled))
            out = b.withColumn("SPLIT", F.when(F.col("__bucket") == 0, "test").otherwise("train")).drop("__bucket")
            return self._write(out, "split")
        return self._once("split", build)

    @staticmethod
    def _hash_columns(df: DataFrame) -> list[str]:
        """Columns the seeded split hashes: those computed row by row, so the
        same input rows hash the same however the history sums were ordered.
        Two rows of one key still differ in them (their summaries are equal)."""
        return [c for c in gold.ROW_LEVEL_COLUMNS if c in df.columns]

    def train(self) -> DataFrame:
        return self.split().where(F.col("SPLIT") == "train").drop("SPLIT")

    def test(self) -> DataFrame:
        return self.split().where(F.col("SPLIT") == "test").drop("SPLIT")

    def preprocessor(self) -> modeling.Preprocessor:
        return self._once("pre", lambda: modeling.fit_preprocessor(self.train(), self.roles()))

    def weights(self) -> dict:
        return self._once("weights", lambda: modeling.class_weights(self.train(), LABEL))

    def train_vectors(self) -> DataFrame:
        def build():
            vec = self.preprocessor().transform(self.train(), keep=[KEY, LABEL])
            return self._write(modeling.with_weights(vec, self.weights(), LABEL), "train_vectors")
        return self._once("train_vec", build)

    def test_vectors(self) -> DataFrame:
        return self._once("test_vec", lambda: self._write(
            self.preprocessor().transform(self.test(), keep=[KEY, LABEL]), "test_vectors"))

    # -- base models ----------------------------------------------------------
    @staticmethod
    def _logistic(C: float, balanced: bool, weights: dict):
        total = sum(n * (w if balanced else 1.0) for n, w in weights.values())
        return modeling.logistic_regression(C, total, LABEL, modeling.WEIGHT if balanced else None)

    @staticmethod
    def _in_few_tasks(vectors: DataFrame) -> DataFrame:
        return vectors.coalesce(max(TREE_PARTITIONS, -(-vectors.count() // ROWS_PER_TREE_PARTITION)))

    def _fit_tree(self, vectors: DataFrame, depth: int, balanced: bool):
        data = vectors if balanced else vectors.withColumn(modeling.WEIGHT, F.lit(1.0))
        return modeling.decision_tree(depth, 1, SEED, LABEL).fit(self._in_few_tasks(data))

    def _grown_tree(self, vectors: DataFrame, depth: int, balanced: bool) -> trees.GrownTree:
        folder = self.lake.path("model", f"tree_{uuid.uuid4().hex[:12]}")
        return trees.GrownTree(self.spark, self._fit_tree(vectors, depth, balanced), folder)

    @staticmethod
    def _fixed_layout(vectors: DataFrame) -> DataFrame:
        """The rows in partitions and an order that depend on the rows alone. The
        forest draws its samples partition by partition, so the same rows then
        give the same forest whatever the session's settings."""
        rows = vectors.count()
        parts = max(1, -(-rows // ROWS_PER_FOREST_PARTITION), min(FOREST_PARTITIONS, -(-rows // LEAST_ROWS_PER_FOREST_PARTITION)))
        return vectors.repartition(parts, KEY).sortWithinPartitions(KEY, LABEL, vector_to_array(modeling.FEATURES))

    def base_model(self, name: str):
        def build():
            vec = self.train_vectors()
            if name == "Logistic Regression":
                return self._logistic(1.0, True, self.weights()).fit(vec)
            if name == "Decision Tree":
                return self._fit_tree(vec, 8, True)
            return modeling.random_forest(100, 10, SEED, LABEL).fit(self._fixed_layout(vec))
        return self._once(f"model:{name}", build)

    def scored(self, name: str) -> DataFrame:
        """Test-row predictions of a named model (base or tuned)."""
        def build():
            model = self.model(name)
            return self._write(modeling.score(model, self.test_vectors(), KEY, LABEL), "scored_" + name.lower().replace(" ", "_"))
        return self._once(f"scored:{name}", build)

    def model(self, name: str):
        if name == "Tuned Logistic Regression":
            return self.tuned_logistic()[1]
        if name == "Tuned Decision Tree":
            return self.tuned_tree()[1]
        return self.base_model(name)

    def evaluation(self, name: str) -> dict:
        def build():
            scored = self.scored(name)
            out = modeling.metrics_from_counts(modeling.confusion_counts(scored))
            out["ROC_AUC"] = modeling.roc_auc(scored)
            return out
        return self._once(f"eval:{name}", build)

    def evaluations(self, names) -> list[dict]:
        """The evaluation of each named model. Every fit is a chain of short jobs that
        leaves most cores idle, so the models are fitted side by side."""
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            return list(pool.map(self.evaluation, names))

    # -- tuning -----------------------------------------------------------
    def folds(self) -> list[tuple[DataFrame, DataFrame, dict]]:
        """Three stratified folds of the training rows, each with the
        preprocessing and weights fitted on the other two."""
        def build():
            train = self.train()
            marked = self._write(
                ranking.stratified_buckets(train, LABEL, [1 / 3, 2 / 3], seed=SEED, bucket_col="__fold",
                                           hash_columns=self._hash_columns(train)), "folds")
            roles = self.roles()

            def fold(f):
                fit_rows = marked.where(F.col("__fold") != f).drop("__fold")
                held = marked.where(F.col("__fold") == f).drop("__fold")
                pre = modeling.fit_preprocessor(fit_rows, roles)
                weights = modeling.class_weights(fit_rows, LABEL)
                fit_vec = self._write(modeling.with_weights(pre.transform(fit_rows, keep=[KEY, LABEL]), weights, LABEL),
                                      f"fold{f}_fit")
                held_vec = self._write(pre.transform(held, keep=[KEY, LABEL]), f"fold{f}_held")
                return fit_vec, held_vec, weights

            # The folds are independent; their small fitting jobs run side by side.
            with ThreadPoolExecutor(max_workers=FOLDS) as pool:
                return list(pool.map(fold, range(FOLDS)))
        return self._once("folds", build)

    @staticmethod
    def _best(aucs: list[list[float | None]]) -> tuple[list[float | None], int]:
        """The mean over the folds at each grid point, and the first point with the highest."""
        known = [[auc for auc in point if auc is not None] for point in aucs]
        scores = [sum(point) / len(point) if point else None for point in known]
        return scores, max(range(len(scores)), key=lambda i: (scores[i] if scores[i] is not None else -1.0, -i))

    def tuned_logistic(self):
        """All grid points are fitted to a fold, and scored on the rest, in the same passes over the rows."""
        def build():
            def grid_aucs(fold):
                fit_vec, held_vec, weights = fold
                grid = [self._logistic(c, weighting == "balanced", weights) for c, weighting in LOGISTIC_GRID]
                return modeling.roc_aucs(held_vec, LABEL, default_probabilities(fit_together(fit_vec, grid)))

            folds = self.folds()
            with ThreadPoolExecutor(max_workers=FOLDS) as pool:
                found = list(pool.map(grid_aucs, folds))
            scores, best = self._best([[aucs[point] for aucs in found] for point in range(len(LOGISTIC_GRID))])
            return scores, self._fit_logistic_at(best), best
        return self._once("tuned_logistic", build)

    def tuned_tree(self):
        """One deep tree for each fold and weighting gives the score of every grid point."""
        def build():
            deepest = max(depth for depth, *_ in TREE_GRID)

            def grid_aucs(work):
                (fit_vec, held_vec, _), weighting = work
                grown = self._grown_tree(fit_vec, deepest, weighting == "balanced")
                counts = grown.leaf_counts(held_vec, LABEL)
                return {point: trees.auc_at_leaves(counts, grown.cut(*point[:2]).probabilities())
                        for point in TREE_GRID if point[2] == weighting}

            work = [(fold, weighting) for fold in self.folds() for weighting in ("balanced", "none")]
            with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
                found = list(pool.map(grid_aucs, work))
            scores, best = self._best([[aucs[point] for aucs in found if point in aucs] for point in TREE_GRID])
            return scores, self._fit_tree_at(best), best
        return self._once("tuned_tree", build)

    def _fit_logistic_at(self, point: int):
        """The logistic regression of a grid point on all training rows."""
        c, weighting = LOGISTIC_GRID[point]
        return self._logistic(c, weighting == "balanced", self.weights()).fit(self.train_vectors())

    def _fit_tree_at(self, point: int) -> trees.CutTreeModel:
        """The tree of a grid point on all training rows."""
        depth, min_split, weighting = TREE_GRID[point]
        grown = self._grown_tree(self.train_vectors(), depth, weighting == "balanced")
        return trees.CutTreeModel.of(grown, grown.cut(depth, min_split))

    def refitted(self, name: str, tuned: DefaultModelJob):
        """A model of the same kind and parameters as ``tuned`` has under this name, on this job's rows."""
        if name == "Tuned Logistic Regression":
            return self._fit_logistic_at(tuned.tuned_logistic()[2])
        if name == "Tuned Decision Tree":
            return self._fit_tree_at(tuned.tuned_tree()[2])
        return self.base_model(name)

    # -- selection and outputs ------------------------------------------------
    def selected(self) -> str:
        aucs = [(found["ROC_AUC"] or -1.0) for found in self.evaluations(FINAL_MODELS)]
        return FINAL_MODELS[max(range(3), key=lambda i: (aucs[i], -i))]

    def predictions(self) -> DataFrame:
        return modeling.risk_level(self.scored(self.selected()))

    def importance_pairs(self) -> list[tuple[str, float]]:
        return modeling.importances(self.model(self.selected()), self.preprocessor().feature_names)


def model_job(spark: SparkSession, raw_dir: str) -> DefaultModelJob:
    """The model job of this session's run over ``raw_dir``, fitted lazily once."""
    lake = lake_for(spark, raw_dir)
    with lake._lock:
        job = lake.extras.get("model_job")
        if job is None:
            job = lake.extras["model_job"] = DefaultModelJob(lake)
    return job


# -- job entry points -----------------------------------------------------------
def feature_roles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Model input columns split into numeric and categorical features, key and label
    excluded."""
    return spark.createDataFrame(model_job(spark, raw_dir).roles(), "column_name string, position int, role string")


def stratified_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Labelled feature rows split 80/20 into train and test with the default rate kept
    in both."""
    return model_job(spark, raw_dir).split().select(KEY, LABEL, "SPLIT")


def feature_preprocessing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The preprocessing fitted on training rows: fill values, centres and scales, one-
    hot categories."""
    return spark.createDataFrame(
        model_job(spark, raw_dir).preprocessor().report_rows(),
        "feature_name string, source_column string, fill_value double, center double, scale double, category string")


def balanced_weights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Class weights that balance defaulters and non-defaulters in training."""
    rows = [(c, n, w) for c, (n, w) in model_job(spark, raw_dir).weights().items()]
    return spark.createDataFrame(rows, "TARGET int, class_count bigint, weight double")


def logistic_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Coefficients and intercept of the class-balanced L2 logistic regression."""
    job = model_job(spark, raw_dir)
    model = job.base_model("Logistic Regression")
    rows = list(zip(job.preprocessor().feature_names, map(float, model.coefficients.toArray())))
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature_name string, coefficient double")


def decision_tree_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Test-row predictions of the class-balanced Gini tree of depth at most 8."""
    return model_job(spark, raw_dir).scored("Decision Tree")


def random_forest_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Test-row predictions of the class-balanced forest of 100 trees of depth at most
    10."""
    return model_job(spark, raw_dir).scored("Random Forest")


def classification_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each base model on the test rows, as
    percentages."""
    job = model_job(spark, raw_dir)
    rows = []
    for name, e in zip(BASE_MODELS, job.evaluations(BASE_MODELS)):
        rows.append((name, e["ACCURACY"], e["PRECISION"], e["RECALL"], e["F1"]))
    return spark.createDataFrame(rows, "MODEL string, ACCURACY double, PRECISION double, RECALL double, F1 double")


def roc_auc(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Test ROC AUC of each base model's default probability."""
    job = model_job(spark, raw_dir)
    rows = [(name, e["ROC_AUC"]) for name, e in zip(BASE_MODELS, job.evaluations(BASE_MODELS))]
    return spark.createDataFrame(rows, "MODEL string, ROC_AUC double")


def confusion_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Four cells per base model, empty cells included with count 0."""
    job = model_job(spark, raw_dir)
    job.evaluations(BASE_MODELS)
    parts = []
    for name in BASE_MODELS:
        a, p = F.col("ACTUAL_TARGET"), F.col("PREDICTED_TARGET")
        cells = [(x, y) for x in (0, 1) for y in (0, 1)]
        agg = job.scored(name).agg(*[F.count_if((a == x) & (p == y)).alias(f"c{x}{y}") for x, y in cells])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("MODEL"), F.lit(x).alias("ACTUAL_TARGET"), F.lit(y).alias("PREDICTED_TARGET"),
                     F.col(f"c{x}{y}").alias("RECORD_COUNT")) for x, y in cells])).alias("r")).select("r.*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def logistic_tuning(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean three-fold cross-validated AUC of each regularisation and weighting, best
    refitted."""
    scores, _, best = model_job(spark, raw_dir).tuned_logistic()
    rows = [(c, w, s, i == best) for i, ((c, w), s) in enumerate(zip(LOGISTIC_GRID, scores))]
    return spark.createDataFrame(rows, "C double, class_weight string, mean_cv_auc double, selected boolean")


def tree_tuning(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean three-fold cross-validated AUC of each depth, split size and weighting, best
    refitted."""
    scores, _, best = model_job(spark, raw_dir).tuned_tree()
    rows = [(d, s, w, sc, i == best) for i, ((d, s, w), sc) in enumerate(zip(TREE_GRID, scores))]
    return spark.createDataFrame(
        rows, "max_depth int, min_samples_split int, class_weight string, mean_cv_auc double, selected boolean")


def _comparison_rows(job: DefaultModelJob, rounded: bool = True):
    job.evaluations(list(dict.fromkeys(BASE_MODELS + FINAL_MODELS)))
    rows = []
    for comparison, names in (("base", BASE_MODELS), ("final", FINAL_MODELS)):
        for pos, name in enumerate(names, start=1):
            e = job.evaluation(name)
            auc = e["ROC_AUC"] * 100.0 if e["ROC_AUC"] is not None else None
            vals = [e["ACCURACY"], e["PRECISION"], e["RECALL"], e["F1"], auc]
            if rounded:
                vals = [round(v, 2) if v is not None else None for v in vals]
            rows.append((comparison, pos, name, *vals))
    return rows


def model_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Five test metrics of the base models, then of the tuned models and the forest."""
    return spark.createDataFrame(
        _comparison_rows(model_job(spark, raw_dir)),
        "COMPARISON string, POSITION int, MODEL string, ACCURACY double, PRECISION double, RECALL double,"
        " F1 double, ROC_AUC double")


def model_selection(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The final model: highest test AUC among tuned logistic regression, tuned tree and
    forest."""
    job = model_job(spark, raw_dir)
    name = job.selected()
    auc = job.evaluation(name)["ROC_AUC"]
    return spark.createDataFrame([(name, auc * 100.0 if auc is not None else None)], "MODEL string, ROC_AUC double")


def _published(spark: SparkSession, raw_dir: str, root: str | None, table: str, build) -> DataFrame:
    """Replace a gold table with the model job's result, once for each job and root."""
    job = model_job(spark, raw_dir)
    root = root or default_lakehouse(spark, raw_dir)
    return job._once(f"published:{root}:{table}", lambda: sinks.replace_table(build(job), root, "gold", table))


def credit_risk_predictions(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Test applications scored by the selected model, with predicted class and risk
    level, written to the gold layer's predictions table."""
    return _published(spark, raw_dir, root, "credit_risk_predictions", lambda job: job.predictions())


def feature_importance(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """The 20 encoded features that matter most to the selected model, written to the
    gold layer's importance table."""
    return _published(spark, raw_dir, root, "credit_risk_feature_importance",
                      lambda job: modeling.top_features(spark, job.importance_pairs(), 20))


def prediction_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted defaulters and non-defaulters among the test applications, by class and
    risk level."""
    preds = model_job(spark, raw_dir).predictions()
    by_class = preds.groupBy(F.col("PREDICTED_TARGET").cast("string").alias("GROUP_VALUE")).agg(
        F.count(F.lit(1)).alias("RECORD_COUNT")).withColumn("GROUP_TYPE", F.lit("PREDICTED_TARGET"))
    by_level = preds.groupBy(F.col("RISK_LEVEL").alias("GROUP_VALUE")).agg(
        F.count(F.lit(1)).alias("RECORD_COUNT")).withColumn("GROUP_TYPE", F.lit("RISK_LEVEL"))
    return by_class.unionByName(by_level).select("GROUP_TYPE", "GROUP_VALUE", "RECORD_COUNT")


def publish_model_outputs(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Replace the predictions and feature-importance tables, then count them
    back from storage."""
    preds = credit_risk_predictions(spark, raw_dir, root)
    imp = feature_importance(spark, raw_dir, root)
    return spark.createDataFrame(
        [("CREDIT_RISK_PREDICTIONS", preds.count()), ("CREDIT_RISK_FEATURE_IMPORTANCE", imp.count())],
        "TABLE_NAME string, ROW_COUNT bigint")


def default_model_training(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole model job; returns the final comparison with the selected model."""
    job = model_job(spark, raw_dir)
    published = {r.TABLE_NAME: r.ROW_COUNT for r in publish_model_outputs(spark, raw_dir).collect()}
    log.info("published %s", published)
    chosen = job.selected()
    rows = []
    for name in FINAL_MODELS:
        auc = job.evaluation(name)["ROC_AUC"]
        rows.append((name, auc * 100.0 if auc is not None else None, name == chosen))
    return spark.createDataFrame(rows, "MODEL string, ROC_AUC double, SELECTED boolean")


def high_risk_applications(spark: SparkSession, raw_dir: str, k: int = 100) -> DataFrame:
    """The k highest-probability HIGH_RISK predictions with segments and flags.

    ``orderBy(...).limit(k)`` plans as a top-k: each task keeps its own k best
    rows, so only k rows per task are shuffled."""
    job = model_job(spark, raw_dir)
    preds = job.predictions().where(F.col("RISK_LEVEL") == "HIGH_RISK")
    fact = job.lake.fact().select(KEY, *gold.SEGMENTS, *gold.FLAGS)
    joined = preds.select(KEY, "DEFAULT_PROBABILITY").join(fact, KEY, "inner")
    top = joined.orderBy(F.desc("DEFAULT_PROBABILITY"), F.asc(KEY)).limit(k)
    # The window ranks the k kept rows only.
    ranked = top.withColumn("RANK", F.row_number().over(
        Window.orderBy(F.desc("DEFAULT_PROBABILITY"), F.asc(KEY))).cast("int"))
    return ranked.select("RANK", KEY, "DEFAULT_PROBABILITY", *gold.SEGMENTS, *gold.FLAGS)


def predicted_risk_by_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per segment, mean predicted default probability and high-risk share beside the
    actual default rate of the scored test applications."""
    job = model_job(spark, raw_dir)
    preds = job.predictions().select(KEY, "DEFAULT_PROBABILITY", "RISK_LEVEL", "ACTUAL_TARGET")
    joined = preds.join(job.lake.fact().select(KEY, *gold.SEGMENTS), KEY, "inner")
    names = {col: t for t, col in (("INCOME", "INCOME_SEGMENT"), ("AGE", "AGE_SEGMENT"),
                                   ("CREDIT_EXPOSURE", "CREDIT_EXPOSURE_SEGMENT"))}
    long = joined.unpivot(["DEFAULT_PROBABILITY", "RISK_LEVEL", "ACTUAL_TARGET"], list(names), "SEGMENT_COLUMN", "SEGMENT")
    mapping = F.create_map(*[x for kv in names.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    grouped = long.withColumn("SEGMENT_TYPE", mapping[F.col("SEGMENT_COLUMN")]).groupBy("SEGMENT_TYPE", "SEGMENT").agg(
        F.count(F.lit(1)).alias("SCORED_COUNT"), F.avg("DEFAULT_PROBABILITY").alias("AVG_PREDICTED_PROBABILITY"),
        F.count_if(F.col("RISK_LEVEL") == "HIGH_RISK").alias("__high"), F.sum("ACTUAL_TARGET").alias("__defaults"))
    return grouped.select("SEGMENT_TYPE", "SEGMENT", "SCORED_COUNT", "AVG_PREDICTED_PROBABILITY",
                          percent("__high", "SCORED_COUNT").alias("HIGH_RISK_PERCENT"),
                          percent("__defaults", "SCORED_COUNT").alias("ACTUAL_DEFAULT_RATE_PERCENT"))


def calibration(predictions: DataFrame) -> DataFrame:
    """Mean predicted probability and observed default rate per probability decile.

    A row's decile follows from the share of rows with a strictly lower
    probability, so equal ones share a decile. Rows below are counted through
    slices of the probability range; no task ranks all rows.
    """
    values = predictions.groupBy("DEFAULT_PROBABILITY").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("ACTUAL_TARGET") == 1).alias("defaults"))
    values = values.withColumn("slice", F.floor(F.col("DEFAULT_PROBABILITY") * 10_000))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = values.groupBy("slice").agg(F.sum("n").alias("in_slice"))  # at most 10,001 rows
    slices = slices.select("slice", F.coalesce(F.sum("in_slice").over(before), F.lit(0)).alias("before"),
                           F.sum("in_slice").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("slice").orderBy("DEFAULT_PROBABILITY").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0))
    decile = (F.expr("lower * 10 DIV total") + 1).cast("int")
    return (values.join(slices, "slice").withColumn("lower", lower).groupBy(decile.alias("DECILE"))
            .agg(F.sum("n").alias("APPLICATION_COUNT"),
                 (F.sum(F.col("DEFAULT_PROBABILITY") * F.col("n")) / F.sum("n")).alias("AVG_PREDICTED_PROBABILITY"),
                 F.sum("defaults").alias("DEFAULT_COUNT"), (F.sum("defaults") / F.sum("n")).alias("OBSERVED_DEFAULT_RATE")))


def model_calibration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether the selected model's probabilities can be read as default rates, by decile."""
    return calibration(model_job(spark, raw_dir).predictions())
