"""Model features: labelled splits, fitted encoders, and the feature vector.

Fitting is a handful of distributed aggregates (quantiles, means, counts by
category). Their results are small and held in ``FeatureState``: scalar
statistics as plain numbers, the per-subcategory encoding as a table that is
joined (AQE broadcasts it when it is small). Applying the state is a
projection plus that one join, so training rows and scoring requests take
the same path.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipmetrics.functions import engagement as E
from clipmetrics.operators import profile as P

ENGAGEMENT = ["views", "likes", "comments", "shares"]
NUMERIC_FEATURES = ["length", "hook_length_chars", "hook_length_words", "caption_length_chars",
                    "caption_length_words", "hashtag_count", "mention_count", "upload_dayofweek",
                    "upload_month", "is_weekend"]
CATEGORICAL = ["main_category", "subcategory", "text_hook_lang", "caption_lang"]
CLASSES = ["low_viral", "mega_viral", "viral"]


@dataclass
class FeatureState:
    low_threshold: float
    mega_threshold: float
    fills: dict
    categories: list
    means: dict
    scales: dict
    unseen_encoding: float
    global_mean: float
    split_sizes: dict = field(default_factory=dict)
    outlier_steps: list = field(default_factory=list)
    classes: list = field(default_factory=lambda: list(CLASSES))

    @property
    def feature_order(self) -> list[str]:
        return NUMERIC_FEATURES + ["subcategory_encoded"] + [f"cat_{c}" for c in self.categories]

    def to_json(self) -> str:
        d = asdict(self)
        d["feature_order"] = self.feature_order
        return json.dumps(d, default=str)

    @staticmethod
    def from_json(text: str) -> "FeatureState":
        d = json.loads(text)
        d.pop("feature_order", None)
        return FeatureState(**d)


def label_frame(posts: DataFrame) -> DataFrame:
    """Distinct posts with score, text and calendar features."""
    return P.enrich(posts)


def trainable(enriched: DataFrame) -> DataFrame:
    """Rows with a score, an upload time and some text (hook or caption)."""
    return enriched.where(F.col("virality_score").isNotNull() & F.col("uploaded_at").isNotNull()
                          & (F.col("text_hook").isNotNull() | F.col("caption").isNotNull()))


def fit_state(train: DataFrame, low_t: float, mega_t: float, fills: dict,
              smoothing: float = 100.0) -> tuple[FeatureState, DataFrame]:
    """Categories, target encoding and scaler fitted on ``train`` (already
    imputed and outlier-filtered). Returns the state and the encoding table."""
    cats = P.sorted_categories(train, "main_category")
    enc, g = P.target_encoding(train, "subcategory", "virality_score", smoothing)
    enc = enc.select("subcategory", "encoded").persist()
    unseen = enc.agg(F.avg("encoded")).first()[0]
    stats = P.standardize_stats(train, NUMERIC_FEATURES).collect()
    means = {r["feature"]: r["mean"] for r in stats}
    scales = {r["feature"]: r["scale"] for r in stats}
    state = FeatureState(low_t, mega_t, fills, cats, means, scales,
                         unseen if unseen is not None else (g or 0.0), g or 0.0)
    return state, enc


def impute_fit(train: DataFrame) -> dict:
    (median,) = P.percentile_values(train, "length", [0.5])
    fills = {"length": median}
    fills.update(P.modes(train, CATEGORICAL))
    return fills


def impute_apply(df: DataFrame, fills: dict) -> DataFrame:
    cols = []
    for c in df.columns:
        if c in fills and fills[c] is not None:
            cols.append(F.coalesce(F.col(c), F.lit(fills[c]).cast(dict(df.dtypes)[c])).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def build_training_rows(posts: DataFrame, fit_on: str = "train") -> tuple[DataFrame, FeatureState, DataFrame]:
    """Labelled, split rows plus fitted state.

    ``fit_on='train'`` splits first and fits thresholds, imputation, outlier
    bounds, encoders and scaler on the train split only; val and test are
    kept whole. ``fit_on='all'`` fits everything on all rows before the split.
    Returns (rows, state, encoding table); rows carry every feature column,
    ``split``, the labels and ``order_index``.
    """
    rows = trainable(label_frame(posts)).persist()
    split, sizes = P.time_split(rows)
    split = split.persist()
    fit_rows = split.where(F.col("split") == "train") if fit_on == "train" else split
    low_t, mega_t = P.tier_thresholds(fit_rows)
    fills = impute_fit(fit_rows)
    split = impute_apply(split.withColumn("raw_main_category", F.col("main_category")), fills)
    fit_rows = split.where(F.col("split") == "train") if fit_on == "train" else split
    kept, steps = P.remove_outliers(fit_rows, ENGAGEMENT)
    if fit_on == "train":
        labelled = kept.unionByName(split.where(F.col("split") != "train"))
    else:
        labelled = kept
    tier = P.tier_column(low_t, mega_t)
    labelled = labelled.select("*", tier.alias("viral_tier")).select(
        "*", P.tier_code().alias("tier_code"), F.log1p("virality_score").alias("virality_score_log"))
    state, enc = fit_state(kept.where(F.col("split") == "train") if fit_on == "train" else kept,
                           low_t, mega_t, fills)
    state.split_sizes = sizes
    state.outlier_steps = [list(s) for s in steps]
    return labelled.persist(), state, enc


def feature_columns(df: DataFrame, state: FeatureState, enc: DataFrame) -> DataFrame:
    """Scaled numerics (``<name>_scaled``), subcategory_encoded and one 0/1
    column per category (``_cat<i>``), beside the input columns."""
    j = df.join(enc.withColumnRenamed("encoded", "_enc"), "subcategory", "left")
    scaled = [((F.col(c).cast("double") - F.lit(state.means.get(c, 0.0))) / F.lit(state.scales.get(c, 1.0)))
              .alias(f"{c}_scaled") for c in NUMERIC_FEATURES]
    dummies = [F.when(F.col("main_category") == F.lit(c), 1.0).otherwise(0.0).alias(f"_cat{i}")
               for i, c in enumerate(state.categories)]
    return j.select("*", *scaled, F.coalesce("_enc", F.lit(state.unseen_encoding)).alias("subcategory_encoded"),
                    *dummies).drop("_enc")


LABELS = ["virality_score", "virality_score_log", "viral_tier", "tier_code"]


def dataset(rows: DataFrame, state: FeatureState, enc: DataFrame) -> DataFrame:
    """Everything a model needs of each training row: split, labels, category
    and all features in deviations from the mean of the train rows. The
    category is null where no train row has it."""
    found = feature_columns(rows, replace(state, categories=[]), enc)
    (coded,) = P.standardize_stats(found.where(F.col("split") == "train"), ["subcategory_encoded"]).collect() or [None]
    mean, scale = (coded["mean"], coded["scale"]) if coded else (0.0, 1.0)
    known = rows.where((F.col("split") == "train") & F.col("main_category").isNotNull()).select(
        F.col("main_category").alias("category")).distinct()
    found = found.join(known, F.col("main_category") == F.col("category"), "left")
    return found.select("post_id", "split", *LABELS, "category", *[f"{c}_scaled" for c in NUMERIC_FEATURES],
                        ((F.col("subcategory_encoded") - F.lit(mean)) / F.lit(scale)).alias("subcategory_encoded_scaled"))


def assembled_columns(state: FeatureState) -> list[str]:
    """Assembled column names; the category indicators are positional
    (``_cat<i>``) so that any category text is a safe name. Reports use
    ``FeatureState.feature_order`` for the readable names."""
    return [f"{c}_scaled" for c in NUMERIC_FEATURES] + ["subcategory_encoded"] + \
        [f"_cat{i}" for i in range(len(state.categories))]


def assemble(df: DataFrame, state: FeatureState, enc: DataFrame, out: str = "features") -> DataFrame:
    cols = feature_columns(df, state, enc)
    return VectorAssembler(inputCols=assembled_columns(state), outputCol=out,
                           handleInvalid="keep").transform(cols)
