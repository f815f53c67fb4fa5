"""Creators are counted per category with one sketch for each category, not one for each post."""

from clipmetrics.plans import posts


def test_distinct_creators(spark, tmp_path):
    rows = [(k, "busy", f"u{k % 1000}") for k in range(3000)]
    rows += [(k, "busy", f"u{k % 1000}") for k in range(50)]
    rows += [(5000 + k, "quiet", f"U{k % 3}" if k % 2 else None) for k in range(12)]
    rows += [(6000, "silent", None), (6001, None, "u1")]
    spark.createDataFrame(rows, "post_id long, main_category string, username string").write.parquet(str(tmp_path / "posts.parquet"))
    result = posts.approx_distinct_creators(spark, str(tmp_path))
    got = {r["main_category"]: (r["creators"], r["posts"]) for r in result.collect()}
    assert got.keys() == {"busy", "quiet", "silent"}
    assert abs(got["busy"][0] - 1000) <= 50 and got["busy"][1] == 3000
    assert got["quiet"] == (3, 12) and got["silent"] == (0, 1)
    sketches = [line for line in result._jdf.queryExecution().optimizedPlan().toString().splitlines() if "approx_count_distinct" in line]
    assert sketches and not any("post_id" in line for line in sketches)
