"""Feature building, model training and comparison, the saved bundle, scoring.

Trained state lives in a bundle folder per run (``<bundle root>/<run id>``):
the fitted feature state as JSON, the subcategory encoding as Parquet, every
model in Spark ML's format, the trials and the metrics. Scoring jobs load the
latest run (greatest run id); when an input folder has no bundle yet, one is
trained and saved first.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipmetrics.functions.quantiles import percentiles
from clipmetrics.operators import features as FE
from clipmetrics.operators import models as M
from clipmetrics.operators import profile as P
from clipmetrics.operators import requests as RQ
from clipmetrics.session import new_work_dir, path_exists, use_utc, work_root
from clipmetrics.sources import dataset_store, tables

# Trials per model kind in the seeded search.
TRIALS = dict.fromkeys(M.MODEL_KINDS, 27)
SEED = 42
#: Parts of models saved or loaded at the same time.
PARTS_AT_ONCE = 8
#: Text models fitted at the same time; each holds its own copy of the train rows' features.
TEXT_FITS_AT_ONCE = 3
LOADERS = {"forest_regressor": RandomForestRegressionModel, "boosted_regressor": GBTRegressionModel,
           "forest_classifier": RandomForestClassificationModel, "boosted_classifier": GBTClassificationModel}


@dataclass
class Bundle:
    run_id: str
    state: FE.FeatureState
    encoding: DataFrame
    models: dict
    winners: dict
    trials: list = field(default_factory=list)
    metrics: list = field(default_factory=list)


def bundle_root(spark: SparkSession, root: str) -> str:
    """Where bundles trained from the posts of one input folder are kept; changed files have a place of their own."""
    files = spark.read.format("binaryFile").load(tables.table_path(root, "posts")).select("path", "length", "modificationTime")
    version = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
    key = hashlib.sha1(f"{os.path.abspath(root)}:{version}".encode()).hexdigest()[:16]
    return os.path.join(work_root(spark), "clipmetrics", "bundles", key)


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S_%f")


def save_bundle(b: Bundle, root: str) -> str:
    path = os.path.join(root, b.run_id)
    spark = b.encoding.sparkSession
    b.encoding.write.mode("overwrite").parquet(os.path.join(path, "encoding"))
    meta = {"run_id": b.run_id, "winners": b.winners, "models": {}}
    for kind, f in b.models.items():
        meta["models"][kind] = {"params": f.params, "rounds": f.rounds, "parts": len(f.models)}
    parts = [(m, os.path.join(path, "models", kind, str(i))) for kind, f in b.models.items() for i, m in enumerate(f.models)]
    with ThreadPoolExecutor(PARTS_AT_ONCE) as pool:
        list(pool.map(lambda part: part[0].write().overwrite().save(part[1]), parts))
    spark.createDataFrame([(b.state.to_json(), json.dumps(meta))], "state string, meta string") \
        .write.mode("overwrite").json(os.path.join(path, "meta"))
    if b.trials:
        spark.createDataFrame(b.trials).write.mode("overwrite").parquet(os.path.join(path, "trials"))
    if b.metrics:
        spark.createDataFrame(b.metrics, METRICS_SCHEMA).write.mode("overwrite").parquet(os.path.join(path, "metrics"))
    # The marker is written last: a run without it is incomplete and is never loaded.
    spark.createDataFrame([(b.run_id,)], "run_id string").write.mode("overwrite").json(os.path.join(path, "_complete"))
    return path


def list_runs(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    runs = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_complete")):
            runs.append(name)
    return sorted(runs)


def load_bundle(spark: SparkSession, root: str, run_id: str | None = None) -> Bundle:
    """Load a run; by default the latest (greatest run id)."""
    runs = list_runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"no bundle under {root}")
    run_id = run_id or runs[-1]
    path = os.path.join(root, run_id)
    row = spark.read.json(os.path.join(path, "meta")).first()
    state = FE.FeatureState.from_json(row["state"])
    meta = json.loads(row["meta"])
    models = {}
    with ThreadPoolExecutor(PARTS_AT_ONCE) as pool:
        loading = {kind: [pool.submit(LOADERS[kind].load, os.path.join(path, "models", kind, str(i)))
                          for i in range(info["parts"])] for kind, info in meta["models"].items()}
        for kind, info in meta["models"].items():
            models[kind] = M.Fitted(kind, info["params"], [part.result() for part in loading[kind]], info["rounds"])
    enc = spark.read.parquet(os.path.join(path, "encoding"))
    trials = ([r.asDict() for r in spark.read.parquet(os.path.join(path, "trials")).collect()]
              if path_exists(spark, os.path.join(path, "trials")) else [])
    metrics = ([tuple(r) for r in spark.read.parquet(os.path.join(path, "metrics")).collect()]
               if path_exists(spark, os.path.join(path, "metrics")) else [])
    return Bundle(run_id, state, enc, models, meta["winners"], trials, metrics)


# ---------------------------------------------------------------------------
# Training.

def prepared(spark: SparkSession, root: str, fit_on: str = "train"):
    use_utc(spark)
    rows, state, enc = FE.build_training_rows(tables.posts(spark, root), fit_on)
    data = FE.assemble(rows, state, enc).persist()
    return data, state, enc


def _with_class_weights(train: DataFrame) -> DataFrame:
    """Balanced class weights n / (k * n_class) so rare tiers are learned."""
    counts = {r["viral_tier"]: r["n"] for r in train.groupBy("viral_tier").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    w = F.lit(1.0)
    for c, k in counts.items():
        w = F.when(F.col("viral_tier") == c, F.lit(n / (len(counts) * k))).otherwise(w)
    return train.withColumn("weight", w)


METRICS_SCHEMA = ("model string, task string, split string, mae double, rmse double, r2 double, "
                  "accuracy double, macro_f1 double, winner boolean")


def evaluate(fitted: dict, data: DataFrame, splits=("val", "test")) -> list[tuple]:
    """Metrics per model and split; winners chosen on validation."""
    rows = []
    part = data.where(F.col("split").isin(*splits))
    for kind, f in fitted.items():
        out = M.predict(f, part)
        if kind.endswith("regressor"):
            out = out.select("split", F.expm1("virality_score_log").alias("t"), F.expm1("log_pred").alias("p"))
            for r in M.regression_metrics(out, "t", "p", ["split"]).collect():
                rows.append([kind, "regression", r["split"], r["mae"], r["rmse"], r["r2"], None, None, False])
        else:
            for r in M.classification_metrics(out, "viral_tier", "predicted_tier", ["split"]).collect():
                rows.append([kind, "classification", r["split"], None, None, None, r["accuracy"], r["macro_f1"], False])
    winners = {}
    for task, key, better in [("regression", 3, min), ("classification", 7, max)]:
        val = [r for r in rows if r[1] == task and r[2] == "val" and r[key] is not None]
        if val:
            best = better(val, key=lambda r: r[key])
            winners[task] = best[0]
    for r in rows:
        r[8] = winners.get(r[1]) == r[0]
    return [tuple(r) for r in rows], winners


ROWS_PER_TRAINING_PARTITION = 100_000


def _sized(df: DataFrame, rows: int) -> DataFrame:
    """Repartition to about ``ROWS_PER_TRAINING_PARTITION`` rows per partition.

    Tree learners run several jobs per round, each with one task per
    partition; on small inputs the task overhead dominates, on large ones
    the partitions keep every core busy."""
    return df.repartition(max(1, -(-rows // ROWS_PER_TRAINING_PARTITION)))


def _search(data: DataFrame, trials: dict, seed: int, kinds: list[str]) -> tuple[list[dict], dict]:
    """The trials of all model kinds, and the best model of each."""
    counts = {r["split"]: r["n"] for r in data.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    train = _sized(_with_class_weights(data.where(F.col("split") == "train")), counts.get("train", 0)).persist()
    val = _sized(data.where(F.col("split") == "val").withColumn("weight", F.lit(1.0)), counts.get("val", 0)).persist()
    # Each kind's search is seeded on its own, so the kinds are tuned on
    # parallel driver threads: one kind's long sequential boosted fit then
    # overlaps the others' trials instead of leaving the cluster idle.
    with ThreadPoolExecutor(len(kinds)) as pool:
        tuned = list(pool.map(lambda k: M.tune(k, train, val, trials[k], seed), kinds))
    return [row for rows, _ in tuned for row in rows], {kind: f for kind, (_, f) in zip(kinds, tuned)}


def train_all(spark: SparkSession, root: str, trials: dict | None = None, seed: int = SEED,
              kinds: list[str] | None = None) -> Bundle:
    """Tune and compare the four models; returns an unsaved bundle."""
    data, state, enc = prepared(spark, root)
    trial_rows, fitted = _search(data, trials or TRIALS, seed, kinds or M.MODEL_KINDS)
    metrics, winners = evaluate(fitted, data)
    return Bundle(new_run_id(), state, enc, fitted, winners, trial_rows, list(metrics))


def latest_or_train(spark: SparkSession, root: str, kind: str | None = None) -> Bundle:
    """The latest saved bundle for this input folder, training one if none exists.

    A job that reads only the model of one ``kind`` names it. Without a full bundle, only that model is tuned then,
    which gives the same model, and saved in a folder of its own, where scoring jobs do not look for winners."""
    broot = bundle_root(spark, root)
    if list_runs(spark, broot):
        return load_bundle(spark, broot)
    if kind:
        broot = os.path.join(broot, kind)
        if list_runs(spark, broot):
            return load_bundle(spark, broot)
    b = train_all(spark, root, kinds=[kind] if kind else None)
    save_bundle(b, broot)
    return load_bundle(spark, broot, b.run_id)


# ---------------------------------------------------------------------------
# Jobs.

def _store_dataset(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, str]:
    """Store the model-ready rows of a new run, and the state fitted for them; returns the labelled rows and the run."""
    use_utc(spark)
    rows, state, enc = FE.build_training_rows(tables.posts(spark, root), "train")
    run_id = new_run_id()
    folder = os.path.join(out, "state", run_id)
    enc.write.parquet(os.path.join(folder, "encoding"))
    spark.createDataFrame([(state.to_json(),)], "state string").write.json(os.path.join(folder, "feature_state"))
    dataset_store.write_dataset(FE.dataset(rows, state, enc), os.path.join(out, "dataset"), run_id)
    return rows, run_id


def post_feature_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Labelled train/val/test rows with state fitted on train only. Stores
    them with their features as a run, and the fitted state beside them."""
    rows, _ = _store_dataset(spark, root, out or new_work_dir(spark, "features"))
    return rows.select("post_id", "split", *FE.LABELS)


def training_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store a run's model-ready dataset and read the latest run back: labels,
    category and scaled features of every row, enough to train from."""
    out = out or new_work_dir(spark, "features")
    _store_dataset(spark, root, out)
    return dataset_store.read_dataset(spark, os.path.join(out, "dataset")).select(
        "post_id", "split", "virality_score_log", "viral_tier", "category", *[f"{c}_scaled" for c in FE.NUMERIC_FEATURES],
        "subcategory_encoded_scaled")


def train_virality_models(spark: SparkSession, root: str) -> DataFrame:
    """Tune, fit and compare four models; save the bundle; return the metrics."""
    b = train_all(spark, root)
    save_bundle(b, bundle_root(spark, root))
    return spark.createDataFrame(b.metrics, METRICS_SCHEMA)


def tune_models(spark: SparkSession, root: str) -> DataFrame:
    """All trials of the seeded search for all four models, run on the given posts."""
    data, _, _ = prepared(spark, root)
    rows, _ = _search(data, TRIALS, SEED, M.MODEL_KINDS)
    return spark.createDataFrame(rows, "model string, trial int, params string, val_metric double, best boolean")


def feature_importance(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Top feature importances of the forest regressor, ranked."""
    b = latest_or_train(spark, root, "forest_regressor")
    imp = M.importances(b.models["forest_regressor"], b.state.feature_order)
    ranked = sorted(imp, key=lambda x: (-x[1], x[0]))[:top]
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def tier_classifier_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Boosted three-class tier predictions with normalised probabilities
    for every validation and test post."""
    b = latest_or_train(spark, root, "boosted_classifier")
    data, _, _ = prepared(spark, root)
    out = M.predict(b.models["boosted_classifier"], data.where(F.col("split").isin("val", "test")))
    return out.select("post_id", "split", "predicted_tier", "p_low_viral", "p_mega_viral", "p_viral")


def _stand_in_rows(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    rows, _, _ = FE.build_training_rows(tables.posts(spark, root), "train")
    return rows


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of a stand-in score prediction (train median of the log score
    per main category, overall median for null or unseen) per split."""
    rows = _stand_in_rows(spark, root).persist()
    train = rows.where(F.col("split") == "train")
    overall = P.percentile_values(train, "virality_score_log", [0.5])[0]
    med = percentiles(train.where(F.col("raw_main_category").isNotNull()), "virality_score_log", [0.5],
                      ["raw_main_category"]).select("raw_main_category", F.col("value").alias("_m"))
    pred = rows.join(med, "raw_main_category", "left").select(
        "split", F.expm1("virality_score_log").alias("t"), F.expm1(F.coalesce("_m", F.lit(overall))).alias("p"))
    return M.regression_metrics(pred, "t", "p", ["split"])


def _tier_stand_in(spark: SparkSession, root: str) -> DataFrame:
    rows = _stand_in_rows(spark, root).persist()
    lo, hi = P.percentile_values(rows.where(F.col("split") == "train"), "views", [0.20, 0.95])
    v = F.col("views")
    pred = F.when(v <= F.lit(lo), "low_viral").when(v > F.lit(hi), "mega_viral").otherwise("viral")
    return rows.select("split", "viral_tier", pred.alias("predicted"))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of a stand-in tier prediction from train views percentiles per split."""
    return M.classification_metrics(_tier_stand_in(spark, root), "viral_tier", "predicted", ["split"])


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every (true, predicted) tier pair per split for the stand-in rule."""
    return M.confusion(_tier_stand_in(spark, root), "viral_tier", "predicted", ["split"])


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per request and item: valid, the error and the missing required names."""
    v = RQ.validate(RQ.unwrap(tables.score_requests(spark, root)))
    return v.select("request_id", "item", "valid", "error", "missing")


def apply_features(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests as scaled feature rows, with encoding and scaler fitted
    on all scored posts."""
    use_utc(spark)
    scored = P.enrich(tables.posts(spark, root)).where(F.col("virality_score").isNotNull()).persist()
    enc, g = P.target_encoding(scored)
    enc = enc.select("subcategory", "encoded").persist()
    unseen = enc.agg(F.avg("encoded")).first()[0]
    stats = {r["feature"]: (r["mean"], r["scale"]) for r in P.standardize_stats(scored, FE.NUMERIC_FEATURES).collect()}
    state = FE.FeatureState(0.0, 0.0, {}, [], {k: v[0] for k, v in stats.items()},
                            {k: v[1] for k, v in stats.items()}, unseen if unseen is not None else g or 0.0, g or 0.0)
    reqs = RQ.validate(RQ.unwrap(tables.score_requests(spark, root))).where("valid")
    cols = FE.feature_columns(RQ.feature_rows(reqs), state, enc)
    return cols.select("request_id", "item", *[f"{c}_scaled" for c in FE.NUMERIC_FEATURES], "subcategory_encoded")


def predictions(b: Bundle, feats: DataFrame) -> DataFrame:
    """Assembled rows with the winning regressor's ``log_pred`` and the winning
    classifier's tier probabilities, ``predicted_tier`` and ``confidence``."""
    reg = M.predict(b.models[b.winners.get("regression", "forest_regressor")], feats)
    return M.predict(b.models[b.winners.get("classification", "forest_classifier")], reg)


def score(b: Bundle, reqs: DataFrame) -> DataFrame:
    """Score valid request items with the bundle's winning models."""
    out = predictions(b, FE.assemble(RQ.feature_rows(reqs), b.state, b.encoding))
    vs = F.expm1("log_pred")
    return out.select(
        "request_id", "item", F.col("log_pred").alias("log_score"), vs.alias("virality_score"),
        F.col("predicted_tier").alias("viral_tier"), F.col("confidence").alias("tier_confidence"),
        M.interpretation(vs, b.state.low_threshold, b.state.mega_threshold).alias("interpretation"),
        *[F.col(f"p_{c}") for c in FE.CLASSES], *[F.col(f"{c}_scaled") for c in FE.NUMERIC_FEATURES])


def nested_results(b: Bundle, scored: DataFrame, top: list[tuple[str, float]]) -> DataFrame:
    """The full scoring record: predictions, probabilities, thresholds, the
    five globally most important features with the row's scaled values."""
    probs = F.create_map(*[x for c in FE.CLASSES for x in (F.lit(c), F.col(f"p_{c}"))])
    code = F.array_position(F.array(*[F.lit(c) for c in FE.CLASSES]), F.col("viral_tier")) - 1
    tops = F.array(*[F.struct(F.lit(n).alias("feature"), F.lit(v).alias("importance"),
                              (F.col(f"{n}_scaled") if n in FE.NUMERIC_FEATURES else F.lit(None).cast("double")).alias("value"))
                     for n, v in top])
    return scored.select(
        "request_id", "item", "virality_score", "viral_tier", "tier_confidence",
        F.struct(F.struct(F.col("virality_score").alias("score"), F.col("log_score"),
                          F.col("interpretation")).alias("regression"),
                 F.struct(F.col("viral_tier").alias("tier"), code.cast("int").alias("tier_encoded"),
                          F.col("tier_confidence").alias("confidence"), probs.alias("probabilities")
                          ).alias("classification")).alias("predictions"),
        F.struct(F.lit(b.state.low_threshold).alias("low_threshold"),
                 F.lit(b.state.mega_threshold).alias("mega_threshold")).alias("thresholds"),
        F.struct(tops.alias("top_5_features")).alias("feature_contributions"),
        F.struct(F.lit(b.run_id).alias("model_timestamp"),
                 F.current_timestamp().alias("prediction_timestamp")).alias("metadata"))


SCORE_COLUMNS = ["request_id", "item", "log_score", "virality_score", "viral_tier", "tier_confidence",
                 "interpretation"]


def batch_score_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate requests, score the valid ones with the saved winners, write
    rejects with their reason and the nested results."""
    use_utc(spark)
    b = latest_or_train(spark, root)
    checked = RQ.validate(RQ.unwrap(tables.score_requests(spark, root))).persist()
    out = out or new_work_dir(spark, "scores")
    (checked.where(~F.col("valid"))
     .select("request_id", "item", "received_at", "payload",
             F.coalesce("error", F.concat(F.lit("missing: "), F.array_join("missing", ", "))).alias("reason"))
     .write.mode("overwrite").parquet(os.path.join(out, "rejects")))
    scored = score(b, checked.where("valid")).persist()
    top = sorted(M.importances(b.models["forest_regressor"], b.state.feature_order), key=lambda x: (-x[1], x[0]))[:5]
    nested_results(b, scored, top).write.mode("overwrite").json(os.path.join(out, "results"))
    return scored.select(*SCORE_COLUMNS)


def score_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per day of arrival, the scored requests' mean predicted log score and
    tier mix beside the training split's, scored by the same bundle: a shift
    or a large tier distance means the requests no longer look like the posts
    the models learned from."""
    use_utc(spark)
    b = latest_or_train(spark, root)
    reqs = RQ.validate(RQ.unwrap(tables.score_requests(spark, root))).where("valid")
    scored = predictions(b, FE.assemble(RQ.feature_rows(reqs), b.state, b.encoding))
    rows, _, _ = FE.build_training_rows(tables.posts(spark, root), "train")
    train = predictions(b, FE.assemble(rows.where(F.col("split") == "train"), b.state, b.encoding))
    return M.score_drift(scored, train)


def bundle_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save the trained bundle under a new run id, reload the latest run in a
    separate session and score the requests both ways.

    The bundle is the latest one trained from this input (training one when
    there is none), so checking persistence does not refit every model."""
    use_utc(spark)
    b = latest_or_train(spark, root)
    b.run_id = new_run_id()
    broot = bundle_root(spark, root)
    save_bundle(b, broot)
    fresh = spark.newSession()
    use_utc(fresh)
    reloaded = load_bundle(fresh, broot)
    reqs = RQ.validate(RQ.unwrap(tables.score_requests(spark, root))).where("valid").persist()
    a = score(b, reqs).select("request_id", "item", "log_score", "viral_tier", "tier_confidence")
    c = score(reloaded, RQ.validate(RQ.unwrap(tables.score_requests(fresh, root))).where("valid")).select(
        "request_id", "item", F.col("log_score").alias("r_log"), F.col("viral_tier").alias("r_tier"),
        F.col("tier_confidence").alias("r_conf"))
    j = a.join(c, ["request_id", "item"], "full")

    def close(x, y):
        return F.coalesce(F.abs(F.col(x) - F.col(y)) <= F.lit(1e-9) * F.greatest(F.abs(F.col(x)), F.abs(F.col(y)), F.lit(1.0)),
                          F.lit(False))
    same = close("log_score", "r_log") & F.coalesce(F.col("viral_tier") == F.col("r_tier"), F.lit(False)) & close(
        "tier_confidence", "r_conf")
    return j.select("request_id", "item", "log_score", F.col("r_log").alias("reloaded_log_score"), same.alias("same"))


# ---------------------------------------------------------------------------
# Text models.

def text_bundle_root(spark: SparkSession, root: str) -> str:
    return os.path.join(bundle_root(spark, root), "text")


def _text_splits(spark: SparkSession, root: str):
    from clipmetrics.operators import text as TX
    use_utc(spark)
    rows, lo, hi = TX.split_and_label(tables.posts(spark, root))
    return rows.persist(), lo, hi


def train_text_models(spark: SparkSession, root: str, powers=(0.0, 0.5, 1.0), regs=(1.0, 10.0, 100.0)):
    """Fit the regression and classification text pipelines on train.

    Texts are turned into features once, for all fits and their validation.
    The regressor's ridge strength is chosen on validation by MAE, the
    classifier's class-weight strength by macro F1. Returns (regressor,
    classifier, rows, (low, mega, power), metrics rows)."""
    from pyspark.ml import PipelineModel

    from clipmetrics.operators import text as TX
    rows, lo, hi = _text_splits(spark, root)
    features = TX.text_features().fit(rows.where(F.col("split") == "train"))
    ready = features.transform(rows).select("split", "virality_score_log", "viral_tier", "tier_code", "text_features").persist()
    train = ready.where(F.col("split") == "train").withColumn("tier_code_d", F.col("tier_code").cast("double"))
    val = ready.where(F.col("split") == "val")
    centre = train.approxQuantile("virality_score_log", [0.5], 0.0)[0]
    resid = TX.with_residual(train, centre)

    def regressor(strength: float) -> tuple:
        model = TX.text_model("regression", centre=centre, reg=strength).fit(resid)
        return M.regression_metrics(model.transform(val), "virality_score_log", "log_pred", []).first()["mae"], model

    def classifier(power: float) -> tuple:
        model = TX.text_model("classification").fit(TX.class_weights(train, power))
        f1 = M.classification_metrics(TX.classify(model, val), "viral_tier", "predicted_tier", []).first()["macro_f1"]
        return f1, power, model

    # A fit is a long row of short jobs, so several at once keep the cluster busy.
    with ThreadPoolExecutor(TEXT_FITS_AT_ONCE) as pool:
        classifiers = [pool.submit(classifier, power) for power in powers]
        regressors = [pool.submit(regressor, strength) for strength in regs]
    reg = min((fit.result() for fit in regressors), key=lambda fit: fit[0])[1]
    best = max((fit.result() for fit in classifiers), key=lambda fit: fit[0])
    clf = best[2]
    part = ready.where(F.col("split").isin("val", "test"))
    metrics = []
    r = reg.transform(part)
    for m in M.regression_metrics(r, "virality_score_log", "log_pred", ["split"]).collect():
        metrics.append(("regression", m["split"], m["mae"], m["rmse"], m["r2"], None, None))
    c = TX.classify(clf, part)
    for m in M.classification_metrics(c, "viral_tier", "predicted_tier", ["split"]).collect():
        metrics.append(("classification", m["split"], None, None, None, m["accuracy"], m["macro_f1"]))
    ready.unpersist()
    reg, clf = (PipelineModel(features.stages + model.stages) for model in (reg, clf))
    return reg, clf, rows, (lo, hi, best[1]), metrics


TEXT_METRICS_SCHEMA = ("task string, split string, mae double, rmse double, r2 double, "
                       "accuracy double, macro_f1 double")


def train_text_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train the text models, save them with their class order, write the
    featurised corpus by split, and return metrics per task and split."""
    reg, clf, rows, (lo, hi, power), metrics = train_text_models(spark, root)
    run = os.path.join(text_bundle_root(spark, root), new_run_id())
    reg.write().overwrite().save(os.path.join(run, "regressor"))
    clf.write().overwrite().save(os.path.join(run, "classifier"))
    spark.createDataFrame([(json.dumps({"classes": FE.CLASSES, "low_threshold": lo, "mega_threshold": hi,
                                        "class_weight_power": power}),)], "meta string") \
        .write.mode("overwrite").json(os.path.join(run, "meta"))
    spark.createDataFrame([(1,)], "done int").write.mode("overwrite").json(os.path.join(run, "_complete"))
    corpus = reg.stages[2].transform(reg.stages[1].transform(reg.stages[0].transform(rows)))
    corpus.select("post_id", "split", "text_input", "text_features", "virality_score_log", "viral_tier") \
        .write.mode("overwrite").partitionBy("split").parquet(out or os.path.join(run, "corpus"))
    return spark.createDataFrame(metrics, TEXT_METRICS_SCHEMA)


def _latest_text_models(spark: SparkSession, root: str):
    from pyspark.ml import PipelineModel
    troot = text_bundle_root(spark, root)
    runs = list_runs(spark, troot)
    if not runs:
        train_text_model(spark, root)
        runs = list_runs(spark, troot)
    run = os.path.join(troot, runs[-1])
    return PipelineModel.load(os.path.join(run, "regressor")), PipelineModel.load(os.path.join(run, "classifier"))


def score_text(spark: SparkSession, root: str) -> DataFrame:
    """Score the hook and caption of every post with non-empty text."""
    from clipmetrics.operators import text as TX
    from clipmetrics.functions import engagement as EN
    use_utc(spark)
    reg, clf = _latest_text_models(spark, root)
    posts = tables.posts(spark, root).select("post_id", EN.model_text().alias("text_input")).where(
        F.col("text_input") != " [SEP] ").withColumn("tier_code", F.lit(0))
    scored = reg.transform(posts).drop("_words", "_tf", "text_features", "_adj")
    out = TX.classify(clf, scored)
    return out.select("post_id", F.col("log_pred").alias("log_score"), F.expm1("log_pred").alias("virality_score"),
                      F.col("predicted_tier").alias("viral_tier"), *[F.col(f"p_{c}") for c in FE.CLASSES],
                      "tier_confidence")


def prepare_text_dataset(spark: SparkSession, root: str, tokenizer_file: str | None = None,
                         max_length: int = 256, out: str | None = None) -> DataFrame:
    """Tokenised corpus for a transformer: ids and masks padded to
    ``max_length``, both labels and the split; written by split."""
    from clipmetrics.operators import text as TX
    rows, _, _ = _text_splits(spark, root)
    rows = rows.select("post_id", "split", "text_input", "virality_score_log", "viral_tier",
                       F.col("tier_code").alias("label_class"))
    tok = tokenizer_file or TX.default_tokenizer_file()
    if tok is None:
        raise RuntimeError("no tokenizer file given and none installed")
    corpus = TX.tokenised_corpus(rows, tok, max_length)
    out = out or os.path.join(new_work_dir(spark, "corpus"), "data")
    corpus.write.mode("overwrite").partitionBy("split").parquet(out)
    # Padded ids take many times the room of their text, so they are read back from the files instead of being held in memory.
    return spark.read.schema(corpus.schema).parquet(out).select(*corpus.columns)
