"""The stored training dataset against pandas, and as the only input of a model."""

import os

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from clipmetrics.operators import features as FE
from clipmetrics.operators import profile as P
from clipmetrics.plans import modelling
from clipmetrics.sources import dataset_store, tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dataset_equals_pandas(spark, data_dir, tmp_path, folder):
    root = os.path.join(data_dir, folder)
    got = modelling.training_dataset(spark, root, str(tmp_path)).toPandas().set_index("post_id").sort_index()
    labels = modelling.post_feature_build(spark, root, str(tmp_path / "again")).toPandas().set_index("post_id").sort_index()
    assert (got.index == labels.index).all() and (got.split == labels.split).all() and (got.viral_tier == labels.viral_tier).all()
    posts = P.enrich(tables.posts(spark, root)).select("post_id", "uploaded_at", "main_category", "subcategory", "virality_score", "text_hook", "caption", *FE.NUMERIC_FEATURES).toPandas()
    usable = posts[posts.virality_score.notna() & posts.uploaded_at.notna() & (posts.text_hook.notna() | posts.caption.notna())]
    usable = usable.sort_values(["uploaded_at", "post_id"])
    train = usable.iloc[: int(0.7 * len(usable))]
    rows = usable.set_index("post_id").loc[got.index]
    rows["length"] = rows.length.astype(float).fillna(train.length.median())
    for c in ("main_category", "subcategory"):
        counts = train[c].value_counts()
        rows[c] = rows[c].fillna(min(counts[counts == counts.max()].index))
    kept = rows[got.split == "train"]
    overall, groups = kept.virality_score.mean(), kept.groupby("subcategory").virality_score
    encoded = (groups.sum() + 100 * overall) / (groups.size() + 100)
    rows["subcategory_encoded"] = rows.subcategory.map(encoded).fillna(encoded.mean())
    for c in [*FE.NUMERIC_FEATURES, "subcategory_encoded"]:
        x = rows[c].astype(float)
        own = x[got.split == "train"]
        want = (x - own.mean()) / (own.std(ddof=0) or 1)
        assert np.allclose(got[f"{c}_scaled"].astype(float), want, atol=1e-8, equal_nan=True), c
    want = rows.main_category.where(rows.main_category.isin(set(kept.main_category)))
    assert (got.category.fillna("") == want.fillna("")).all()


def test_runs_and_a_model_from_stored_rows_alone(spark, data_dir, tmp_path):
    store = os.path.join(tmp_path, "dataset")
    for _ in range(2):
        modelling.post_feature_build(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path))
    runs = sorted({r.run_id for r in dataset_store.dataset_runs(spark, store).collect()})
    assert len(runs) == 2
    dataset_store.read_dataset(spark, store).limit(1).drop("split").write.parquet(os.path.join(store, "rows", "9-unfinished", "split=train"))
    rows = dataset_store.read_dataset(spark, store)
    assert rows.count() == dataset_store.read_dataset(spark, store, runs[0]).count() > 1
    with pytest.raises(FileNotFoundError):
        dataset_store.read_dataset(spark, store, "9-unfinished")
    columns = [c for c in rows.columns if c.endswith("_scaled")]
    data = VectorAssembler(inputCols=columns, outputCol="features").transform(rows)
    model = LinearRegression(labelCol="virality_score_log", regParam=0.1).fit(data.where(F.col("split") == "train"))
    assert len(columns) == 11 and model.numFeatures == 11 and np.isfinite(model.coefficients.toArray()).all()
