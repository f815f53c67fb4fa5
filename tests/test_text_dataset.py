"""The tokenised corpus is read back from its files, whole, and not held in memory."""

import datetime as dt

from clipmetrics.plans import modelling
from clipmetrics.sources.tables import POST_SCHEMA


def test_text_dataset_is_read_from_its_files(spark, tmp_path):
    blank = dict.fromkeys(POST_SCHEMA.names)
    posts = [{**blank, "post_id": i, "text_hook": f"made-up hook {i}", "caption": "word " * i, "views": 100 + i, "likes": i, "comments": 1,
              "shares": 1, "uploaded_at": dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)} for i in range(20)]
    spark.createDataFrame(posts, POST_SCHEMA).write.parquet(str(tmp_path / "posts.parquet"))
    out = str(tmp_path / "corpus")
    got = modelling.prepare_text_dataset(spark, str(tmp_path), max_length=16, out=out)
    assert not got.storageLevel.useMemory and all(file.startswith(f"file://{out}/") for file in got.inputFiles())
    rows = sorted(got.collect(), key=lambda r: r["post_id"])
    assert [r["split"] for r in rows] == ["train"] * 14 + ["val"] * 3 + ["test"] * 3
    assert all(len(r["input_ids"]) == len(r["attention_mask"]) == 16 for r in rows)
