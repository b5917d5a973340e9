"""Model jobs: fitting, holdout reports, scoring, tuning and persistence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import columns as C
from cardwatch.functions.arrays import pack
from cardwatch.functions.numeric import all_present
from cardwatch.operators import classifiers
from cardwatch.operators.detectors import DetectorState, fit_detectors, split_history
from cardwatch.operators.evaluation import threshold_curve
from cardwatch.operators.iforest import fit_isolation_forest
from cardwatch.operators.sampling import fold_of, random_oversample, split_side
from cardwatch.operators.scaling import fit_minmax
from cardwatch.plans.feed import feed_rows
from cardwatch.plans.features import standard_scale_rows
from cardwatch.session import scratch_path
from cardwatch.sources.tables import read_history

REPORT_SCHEMA = "approach string, n_test long, tn long, fp long, fn long, tp long, auc double"
MODEL_REPORT_SCHEMA = "model string, n_test long, tn long, fp long, fn long, tp long, auc double"


def detector_state(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DetectorState:
    """The saved live detectors in ``model_dir``, or freshly fitted ones."""
    if model_dir and DetectorState.exists(model_dir, spark):
        return DetectorState.load(model_dir, spark)
    state, _ = fit_detectors(read_history(spark, data_dir))
    if model_dir:
        state.save(model_dir, spark)
    return state


def startup_fit(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fits the live detectors on the history, saves them, and reports each on
    the complete test rows."""
    state, test = fit_detectors(read_history(spark, data_dir))
    state.save(model_dir or scratch_path(spark, "models"), spark)
    test = state.fences.flag(test, "iqr_flag")
    test = state.forest_scores(test)
    test = state.isolation_flags(test).persist()
    rows = [
        ("IQR", *classifiers.holdout_report(test, C.LABEL, "iqr_flag")),
        ("RandomForest", *classifiers.holdout_report(test, C.LABEL, "rf_flag", "probability")),
        ("IsolationForest", *classifiers.holdout_report(test, C.LABEL, "if_flag")),
    ]
    test.unpersist()
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def forest_threshold_curve(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """What the live random forest would flag and catch on the complete test rows at every
    threshold on its fraud probability, to choose the alert threshold from."""
    state = detector_state(spark, data_dir, model_dir)
    test = split_history(read_history(spark, data_dir)).where("split = 'test'")
    return threshold_curve(state.forest_scores(test), "probability", C.LABEL)


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    h = read_history(spark, data_dir).where(all_present(C.MODEL_FEATURES))
    return h.withColumn("features", pack(C.MODEL_FEATURES)).withColumn("split", split_side([C.TXN_ID]))


def random_forest_train(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The library forest (scaled, depth 20) and the notebook forest (unscaled,
    depth 5), trained on the balanced training side, reported on the test side."""
    rows = _model_rows(spark, data_dir).persist()
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    balanced = random_oversample(train).persist()
    scaler = fit_minmax(balanced, C.MODEL_FEATURES)
    library = classifiers.fit(classifiers.random_forest(20, 20, 32), scaler.transform(balanced), "scaled")
    notebook = classifiers.fit(classifiers.random_forest(20, 5, 32, "gini"), balanced, "features")
    folder = model_dir or scratch_path(spark, "forests")
    scaler.save(f"{folder}/scaler", spark)
    library.write().overwrite().save(f"{folder}/library")
    notebook.write().overwrite().save(f"{folder}/notebook")
    out = []
    for name, model, col, data in [
        ("library", library, "scaled", scaler.transform(test)),
        ("notebook", notebook, "features", test),
    ]:
        scored = classifiers.fraud_probability(model, data, col).withColumn(
            "pred", (F.col("probability") > 0.5).cast("int")
        ).persist()
        out.append((name, *classifiers.holdout_report(scored, C.LABEL, "pred", "probability")))
        scored.unpersist()
    balanced.unpersist()
    rows.unpersist()
    return spark.createDataFrame(out, MODEL_REPORT_SCHEMA)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _model_rows(spark, data_dir)
    train = random_oversample(rows.where("split = 'train'"))
    model = classifiers.fit_logistic(train, "features")
    scored = classifiers.fraud_probability(model, rows, "features")
    return scored.select(C.TXN_ID, "split", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"))


def iqr_forest_cascade(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Only IQR outliers reach the forest; the forest's class is the verdict."""
    state = detector_state(spark, data_dir, model_dir)
    rows = read_history(spark, data_dir).where(all_present(C.MODEL_FEATURES)).drop(C.LABEL)
    survivors = state.fences.flag(rows, "iqr_flag").where(F.col("iqr_flag") == 1)
    scored = state.forest_scores(survivors)
    return scored.select(C.TXN_ID, "iqr_flag", "probability", F.col("rf_flag").alias("is_anomaly"))


def random_forest_flag(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    state = detector_state(spark, data_dir, model_dir)
    rows = feed_rows(spark, data_dir)
    rows = rows.where(all_present(C.KMEANS_COLUMNS)).drop(C.LABEL)
    scored = state.forest_scores(rows)
    return scored.select("file_name", "line_no", "probability", F.col("rf_flag").alias("is_anomaly"))


def random_forest_retrain(
    spark: SparkSession, data_dir: str, from_batch: int = 20, model_dir: str | None = None, replace_live: bool = False
) -> DataFrame:
    """Retrains the forest on recent labelled feed rows (balanced once).

    With ``replace_live`` it becomes the forest of the saved state in ``model_dir``; the other
    detectors there stay as they are."""
    rows = feed_rows(spark, data_dir).where((F.col("batch_id") >= from_batch) & all_present(C.TRANSACTION_COLUMNS))
    rows = rows.withColumn("txn_id", F.xxhash64("file_name", "line_no")).withColumn(
        "split", split_side(["file_name", "line_no"])
    ).persist()
    balanced = random_oversample(rows.where("split = 'train'"))
    scaler = fit_minmax(balanced, C.MODEL_FEATURES)
    forest = classifiers.fit(classifiers.random_forest(20, 20, 32), scaler.transform(balanced), "scaled")
    if replace_live and model_dir:
        DetectorState.load(model_dir, spark).with_forest(forest, scaler).save(model_dir, spark)
    scored = classifiers.fraud_probability(forest, scaler.transform(rows.where("split = 'test'")), "scaled")
    scored = scored.withColumn("pred", (F.col("probability") > 0.5).cast("int")).persist()
    report = ("retrained", *classifiers.holdout_report(scored, C.LABEL, "pred", "probability"))
    scored.unpersist()
    rows.unpersist()
    return spark.createDataFrame([report], MODEL_REPORT_SCHEMA)


GRID = [
    {"num_trees": t, "max_depth": d, "max_bins": b}
    for t in (20, 50, 100) for d in (10, 15, 20) for b in (32, 64, 128)
]


def forest_grid_search(spark: SparkSession, data_dir: str, model_dir: str | None = None, parallelism: int = 4) -> DataFrame:
    """3-fold cross-validated AUC over 27 forest settings; folds by txn_id, only
    the fitting folds balanced; the winner is refitted and saved."""
    rows = _model_rows(spark, data_dir).where("split = 'train'").withColumn("fold", fold_of([C.TXN_ID])).persist()
    folds = [(random_oversample(rows.where(F.col("fold") != k)), rows.where(F.col("fold") == k)) for k in range(3)]
    avg = classifiers.grid_search(folds, GRID, "features", C.LABEL, parallelism)
    best = max(range(len(GRID)), key=lambda i: (avg[i], -GRID[i]["num_trees"], -GRID[i]["max_depth"], -GRID[i]["max_bins"]))
    winner = classifiers.fit(classifiers.random_forest(**GRID[best]), random_oversample(rows), "features")
    winner.write().overwrite().save(f"{model_dir or scratch_path(spark, 'tuned')}/best_forest")
    rows.unpersist()
    out = [(g["num_trees"], g["max_depth"], g["max_bins"], avg[i], int(i == best)) for i, g in enumerate(GRID)]
    return spark.createDataFrame(out, "num_trees int, max_depth int, max_bins int, avg_auc double, is_best int")


def iforest_flag(spark: SparkSession, data_dir: str, n_trees: int = 200) -> DataFrame:
    """Isolation forest fitted on the standard-scaled rows it scores; flags the
    most isolated one percent."""
    rows = standard_scale_rows(spark, data_dir).select(C.TXN_ID, "scaled").persist()
    model = fit_isolation_forest(rows, "scaled", [C.TXN_ID], n_trees=n_trees, contamination=0.01, seed=3345)
    out = model.flag(rows, "scaled").select(C.TXN_ID, "score", "is_anomaly")
    return out


def model_roundtrip(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fits and saves the live detectors, reloads them in a new session, and
    scores every history row with both copies."""
    folder = model_dir or scratch_path(spark, "roundtrip")
    state, _ = fit_detectors(read_history(spark, data_dir))
    state.save(folder, spark)
    other = spark.newSession()
    reloaded = DetectorState.load(folder, other)
    h = read_history(spark, data_dir)

    def scores(s: DetectorState, suffix: str) -> DataFrame:
        d = s.fences.flag(h, "iqr")
        d = s.forest_scores(d)
        d = s.isolation_flags(d)
        return d.select(
            C.TXN_ID,
            F.explode(
                F.array(
                    F.struct(F.lit("IQR").alias("approach"), F.lit(None).cast("double").alias("score"), F.col("iqr").alias("flag")),
                    F.struct(F.lit("RandomForest").alias("approach"), F.col("probability").alias("score"), F.col("rf_flag").alias("flag")),
                    F.struct(F.lit("IsolationForest").alias("approach"), F.col("if_score").alias("score"), F.col("if_flag").alias("flag")),
                )
            ).alias("r"),
        ).select(C.TXN_ID, "r.approach", F.col("r.score").alias(f"score_{suffix}"), F.col("r.flag").alias(f"flag_{suffix}"))

    before = scores(state, "before")
    after = scores(reloaded, "after")
    return before.join(after, [C.TXN_ID, "approach"]).select(
        C.TXN_ID, "approach", "score_before", "score_after", "flag_before", "flag_after"
    )
