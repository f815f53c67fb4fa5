"""Profiles of the post table: shape, distributions, correlations, groups.

Every report is one or two aggregation passes. Wide reports are computed as
one ``agg`` with many expressions (one scan) or by unpivoting to a long
(column_name, value) table and grouping, which Spark aggregates partially on
the map side before its single shuffle. Only small per-column statistics are
brought to the driver, and only where a later pass needs them as literals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipmetrics.functions import engagement as E
from clipmetrics.functions.quantiles import percentile_values, percentiles
from clipmetrics.operators.arrival import table_bytes
from clipmetrics.session import work_root

PERCENTILES = [5, 10, 20, 25, 50, 75, 80, 90, 95, 99]
#: The most bytes in a part of the chronological order, and the least worth a part of its own.
INDEX_PARTITION_BYTES, LEAST_PARTITION_BYTES = 8 << 20, 1 << 20
TIERS = ["low_viral", "mega_viral", "viral"]  # alphabetical: codes 0, 1, 2


def enrich(posts: DataFrame) -> DataFrame:
    """Distinct posts plus score, text and calendar columns used by reports."""
    return posts.select(
        "*",
        E.engagement_rate().alias("engagement_rate"),
        E.virality_score().alias("virality_score"),
        *E.text_feature_columns(),
        *[c for c in E.calendar_columns()],
        E.length_bucket().alias("length_category"),
    )


def _long(df: DataFrame, cols: list[str], name: str = "column_name", value: str = "x") -> DataFrame:
    """Unpivot numeric columns to (name, value) rows; nulls dropped."""
    return (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot([], cols, name, value).where(F.col(value).isNotNull()))


def profile_columns(posts: DataFrame) -> DataFrame:
    """Type, null count and null percent of every column; one scan."""
    fields = posts.schema.fields
    row = posts.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_{i}")
                      for i, f in enumerate(fields)])
    n = F.col("_n")
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_{i}").alias("nulls"),
                 F.bround(F.try_divide(F.col(f"_{i}") * 100.0, n), 2).alias("null_pct"),
                 n.alias("rows"))
        for i, f in enumerate(fields)])).alias("s")).select("s.*")


def corrected_moments(n, g1, g2, std):
    """Bias-corrected skewness G1 and excess kurtosis G2 from population g1, g2.
    A constant column gives 0; too few values give null."""
    skew = F.when(n < 3, None).when(std == 0, 0.0).otherwise(
        g1 * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(n < 4, None).when(std == 0, 0.0).otherwise(
        ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return skew, kurt


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles, max, corrected skewness and
    kurtosis of each column over its non-null values."""
    long = _long(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"),
        F.skewness("x").alias("_g1"), F.kurtosis("x").alias("_g2"), F.stddev_pop("x").alias("_sp"))
    q = (percentiles(long, "x", [0.25, 0.5, 0.75], ["column_name"])
         .groupBy("column_name").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value")))
    q = q.toDF("column_name", "p25", "p50", "p75")
    n = F.col("count").cast("double")
    skew, kurt = corrected_moments(n, F.col("_g1"), F.col("_g2"), F.col("_sp"))
    return moments.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
        skew.alias("skewness"), kurt.alias("kurtosis"))


def percentile_table(df: DataFrame, col: str, ps: list[int] = PERCENTILES) -> DataFrame:
    """Exact interpolated percentiles of a column."""
    return percentiles(df, col, [p / 100 for p in ps]).select(
        F.round(F.col("p") * 100).cast("int").alias("percentile"), "value")


def approx_percentile_table(df: DataFrame, col: str, ps: list[int] = PERCENTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """Percentiles from one sketch pass; rank error at most n / accuracy."""
    row = df.agg(F.percentile_approx(col, [p / 100 for p in ps], accuracy).alias("q"))
    return row.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("percentile"), "value")


def correlation_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson r and pair count for every ordered pair,
    diagonal included; null for constant columns or fewer than 2 pairs.
    One aggregation over the upper triangle."""
    d = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        aggs += [F.regr_sxy(b, a).alias(f"sxy{k}"), F.regr_sxx(b, a).alias(f"sxx{k}"),
                 F.regr_syy(b, a).alias(f"syy{k}"), F.regr_count(b, a).alias(f"n{k}")]
    row = d.agg(*aggs)
    structs = []
    for k, (a, b) in enumerate(pairs):
        r = F.try_divide(F.col(f"sxy{k}"), F.sqrt(F.col(f"sxx{k}") * F.col(f"syy{k}")))
        r = F.when(F.col(f"n{k}") >= 2, r)
        for x, y in {(a, b), (b, a)}:
            structs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.alias("r"),
                                    F.col(f"n{k}").alias("pairs")))
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def target_correlations(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Each feature's correlation with the target, ranked by |r| (null last),
    ties by name."""
    d = df.select(*[F.col(c).cast("double").alias(c) for c in features + [target]])
    aggs = []
    for k, f in enumerate(features):
        aggs.append(F.struct(
            F.lit(f).alias("feature"),
            F.when(F.regr_count(target, f) >= 2,
                   F.try_divide(F.regr_sxy(target, f),
                                F.sqrt(F.regr_sxx(target, f) * F.regr_syy(target, f)))).alias("r")
        ).alias(f"f{k}"))
    row = d.agg(*aggs)
    long = row.select(F.explode(F.array(*[F.col(f"f{k}") for k in range(len(features))])).alias("s")).select("s.*")
    # A ranking over one row per feature.
    w = Window.orderBy(F.abs("r").desc_nulls_last(), "feature")
    return long.select("feature", "r", F.row_number().over(w).cast("int").alias("rank"))


def value_counts(df: DataFrame, cols: list[str], n: int) -> DataFrame:
    """Per column, count and percent (of all n rows) of every non-null value,
    with the column's number of distinct values."""
    long = (df.select(*[F.col(c).cast("string").alias(c) for c in cols])
            .unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull()))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return counts.join(F.broadcast(distinct), "column_name").select(
        "column_name", "value", "count",
        F.bround(F.col("count") * 100.0 / F.lit(n), 2).alias("pct"), "distinct_values")


def group_means(df: DataFrame, by: str) -> DataFrame:
    """posts, mean views, mean score and mean engagement rate per value."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("views").alias("mean_views"),
        F.avg("virality_score").alias("mean_score"),
        F.avg("engagement_rate").alias("mean_engagement_rate"))


def group_performance(enriched: DataFrame, smallest: int = 15) -> DataFrame:
    cat = group_means(enriched.where(F.col("main_category").isNotNull()), "main_category")
    tags = group_means(enriched, "hashtag_count")
    # Keep the smallest distinct counts: a top-k over the grouped rows.
    tags = tags.orderBy("hashtag_count").limit(smallest)
    cols = ["value", "posts", "mean_views", "mean_score", "mean_engagement_rate"]
    return (cat.select(F.lit("main_category").alias("dimension"),
                       F.col("main_category").alias("value"), *cols[1:])
            .unionByName(tags.select(F.lit("hashtag_count").alias("dimension"),
                                     F.col("hashtag_count").cast("string").alias("value"), *cols[1:])))


def text_profile(enriched: DataFrame) -> DataFrame:
    means = enriched.agg(
        F.avg("hook_length_chars").alias("mean_hook_chars"),
        F.avg("caption_length_chars").alias("mean_caption_chars"),
        F.avg("hashtag_count").alias("mean_hashtags"),
        F.avg("hook_length_words").alias("mean_hook_words"),
        F.avg("caption_length_words").alias("mean_caption_words"),
        F.avg("mention_count").alias("mean_mentions"),
        (F.avg("hook_has_question") * 100).alias("pct_question"),
        (F.avg("hook_has_digit") * 100).alias("pct_digit"))
    cols = ["hook_length_chars", "caption_length_chars", "hashtag_count"]
    med = percentiles(_long(enriched, cols), "x", [0.5], ["column_name"]).collect()
    m = {r["column_name"]: r["value"] for r in med}
    return means.select(
        "mean_hook_chars", F.lit(m.get("hook_length_chars")).cast("double").alias("median_hook_chars"),
        "mean_caption_chars", F.lit(m.get("caption_length_chars")).cast("double").alias("median_caption_chars"),
        "mean_hashtags", F.lit(m.get("hashtag_count")).cast("double").alias("median_hashtags"),
        "mean_hook_words", "mean_caption_words", "mean_mentions", "pct_question", "pct_digit")


def temporal_profile(enriched: DataFrame) -> DataFrame:
    """posts, mean views and mean score by hour, weekday and month in one
    aggregation: each row is expanded to its three (grain, value) keys."""
    dated = enriched.where(F.col("uploaded_at").isNotNull())
    keys = F.array(
        F.struct(F.lit("hour").alias("grain"), F.col("upload_hour").alias("value")),
        F.struct(F.lit("weekday").alias("grain"), F.col("upload_dayofweek").alias("value")),
        F.struct(F.lit("month").alias("grain"), F.col("upload_month").alias("value")))
    return (dated.select(F.explode(keys).alias("k"), "views", "virality_score")
            .groupBy(F.col("k.grain").alias("grain"), F.col("k.value").cast("int").alias("value"))
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("views").alias("mean_views"),
                 F.avg("virality_score").alias("mean_score")))


def weekend_lift(enriched: DataFrame) -> DataFrame:
    dated = enriched.where(F.col("uploaded_at").isNotNull())
    we = F.col("is_weekend") == 1
    row = dated.agg(
        F.avg(F.when(we, F.col("views"))).alias("weekend_views"),
        F.avg(F.when(~we, F.col("views"))).alias("weekday_views"),
        F.avg(F.when(we, F.col("virality_score"))).alias("weekend_score"),
        F.avg(F.when(~we, F.col("virality_score"))).alias("weekday_score"))
    return row.select("*", (F.try_divide(F.col("weekend_views") - F.col("weekday_views"),
                                         F.col("weekday_views")) * 100).alias("lift_pct"))


def date_coverage(raw_posts: DataFrame) -> DataFrame:
    dated = raw_posts.where(F.col("uploaded_at").isNotNull())
    row = dated.agg(F.min("uploaded_at").alias("first_upload"), F.max("uploaded_at").alias("last_upload"),
                    F.count_distinct("post_id").alias("posts_dated"))
    days = F.floor((F.unix_micros("last_upload") - F.unix_micros("first_upload")) / F.lit(86_400_000_000))
    return row.select("first_upload", "last_upload", days.cast("bigint").alias("days"), "posts_dated")


def duration_profile(enriched: DataFrame) -> DataFrame:
    return (enriched.where(F.col("length_category").isNotNull()).groupBy("length_category")
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("views").alias("mean_views"),
                 F.avg("virality_score").alias("mean_score")))


def iqr_bounds(df: DataFrame, col: str, k: float = 1.5):
    q1, q3 = percentile_values(df, col, [0.25, 0.75])
    if q1 is None:
        return None, None, None, None
    iqr = q3 - q1
    return q1, q3, q1 - k * iqr, q3 + k * iqr


def outlier_report(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Interquartile bounds and outlier counts, each column on its own."""
    long = _long(df, cols)
    q = {(r["column_name"], r["p"]): r["value"]
         for r in percentiles(long, "x", [0.25, 0.75], ["column_name"]).collect()}
    rows = []
    for c in cols:
        q1, q3 = q.get((c, 0.25)), q.get((c, 0.75))
        if q1 is None:
            continue
        rows.append((c, q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1)))
    if not rows:
        return df.sparkSession.createDataFrame([], "column_name string, q1 double, q3 double, "
                                                   "lower double, upper double, outliers bigint, pct double")
    counts = df.agg(*[F.struct(F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias("o"),
                               F.count(c).alias("n")).alias(c) for c, _, _, lo, hi in rows])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(q1).alias("q1"), F.lit(q3).alias("q3"),
                 F.lit(lo).alias("lower"), F.lit(hi).alias("upper"), F.col(f"{c}.o").alias("outliers"),
                 (F.col(f"{c}.o") * 100.0 / F.col(f"{c}.n")).alias("pct"))
        for c, q1, q3, lo, hi in rows])).alias("s")).select("s.*")


def tier_thresholds(scored: DataFrame, col: str = "virality_score",
                    low: float = 0.20, mega: float = 0.95) -> tuple[float, float]:
    lo, hi = percentile_values(scored, col, [low, mega])
    return lo, hi


def tier_column(low_threshold, mega_threshold, col: str = "virality_score"):
    """low_viral at or below p20, mega_viral above p95, else viral."""
    s = F.col(col)
    return (F.when(s <= F.lit(low_threshold), "low_viral")
            .when(s > F.lit(mega_threshold), "mega_viral")
            .when(s.isNotNull(), "viral"))


def tier_code(tier_col: str = "viral_tier"):
    t = F.col(tier_col)
    return F.when(t == "low_viral", 0).when(t == "mega_viral", 1).when(t == "viral", 2)


def tier_profile(scored: DataFrame, low_t: float, mega_t: float) -> DataFrame:
    tiered = scored.withColumn("viral_tier", tier_column(low_t, mega_t))
    total = F.sum("posts").over(Window.partitionBy())
    g = tiered.groupBy("viral_tier").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("views").alias("mean_views"),
        F.avg("likes").alias("mean_likes"), F.avg("comments").alias("mean_comments"),
        F.avg("shares").alias("mean_shares"), F.avg("engagement_rate").alias("mean_engagement_rate"))
    # The share is taken over at most three tier rows.
    return g.select("viral_tier", "posts", (F.col("posts") * 100.0 / total).alias("share_pct"),
                    "mean_views", "mean_likes", "mean_comments", "mean_shares", "mean_engagement_rate")


def histogram(df: DataFrame, series: str, col: str, bins: int) -> DataFrame:
    """Equal-width bins over [min, max], last bin closed; empty bins kept."""
    x = F.col(col)
    stats = df.where(x.isNotNull()).agg(F.min(col).alias("lo"), F.max(col).alias("hi"),
                                        F.avg(col).alias("mean")).first()
    if stats["lo"] is None:
        return df.sparkSession.createDataFrame(
            [], "series string, bin int, lower double, upper double, count bigint, mean double, median double")
    lo, hi, mean = stats["lo"], stats["hi"], stats["mean"]
    (median,) = percentile_values(df, col, [0.5])
    width = (hi - lo) / bins
    if hi > lo:
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(hi - lo) * bins).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = df.where(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        F.lit(series).alias("series"), "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
        F.lit(mean).cast("double").alias("mean"), F.lit(median).cast("double").alias("median"))


_EXACT = "decimal(27,9)"


def _binned(df: DataFrame, series: str, col: str, grid: list[tuple], bin_of: Column) -> DataFrame:
    """Counts of the bins ``grid`` (bin, lower, upper), empty ones included, with the mean of the whole column."""
    known = df.where(F.col(col).isNotNull())
    counts = known.groupBy(bin_of.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    mean = known.agg(F.avg(col)).first()[0]
    bins = df.sparkSession.createDataFrame(grid, "bin int, lower double, upper double")
    return bins.join(counts, "bin", "left").select(F.lit(series).alias("series"), "bin", "lower", "upper",
                                                   F.coalesce("count", F.lit(0).cast("bigint")).alias("count"), F.lit(mean).cast("double").alias("mean"))


def even_histogram(df: DataFrame, series: str, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max]. Values and edges are compared as decimal numbers, so one that equals an inner
    edge is in the bin above; the last bin holds its upper edge too. No values give no bins."""
    x = F.col(col).cast(_EXACT)
    lo, hi = df.agg(F.min(x), F.max(x)).first()
    if lo is None:
        return _binned(df, series, col, [], F.lit(None))
    width = hi - lo
    grid = [(k + 1, float(lo + width * k / bins), float(lo + width * (k + 1) / bins)) for k in range(bins)]
    if not width:
        return _binned(df, series, col, grid, F.lit(1))
    # Whole numbers of billionths make the division exact.
    billionths = ((x - F.lit(lo)) * 10**9).cast("decimal(38,0)")
    own = F.floor(F.call_function("div", (billionths * bins).cast("decimal(38,0)"), F.lit(int(width * 10**9)).cast("decimal(38,0)")))
    return _binned(df, series, col, grid, F.least(own + 1, F.lit(bins)))


def edge_histogram(df: DataFrame, series: str, col: str, edges: list[float]) -> DataFrame:
    """Bins between given rising ``edges`` of any numeric column; values outside them are not counted, but in the mean."""
    x, pairs = F.col(col).cast("double"), list(zip(edges, edges[1:]))
    grid = [(k, float(a), float(b)) for k, (a, b) in enumerate(pairs, 1)]
    own = F.lit(None).cast("int")
    for k, a, b in reversed(grid):
        own = F.when((x >= a) & ((x <= b) if k == len(grid) else (x < b)), k).otherwise(own)
    return _binned(df, series, col, grid, own)


def box_stats(tiered: DataFrame, col: str = "virality_score", by: str = "viral_tier",
              k: float = 1.5) -> DataFrame:
    q = (percentiles(tiered, col, [0.25, 0.5, 0.75], [by])
         .groupBy(by).pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value")).toDF(by, "q1", "median", "q3"))
    q = q.select("*", (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("_lo"),
                 (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("_hi"))
    x = F.col(col)
    # One row per tier: a broadcast of at most three rows.
    j = tiered.select(by, col).where(x.isNotNull()).join(F.broadcast(q), by)
    agg = j.groupBy(by, "q1", "median", "q3").agg(
        F.min(F.when(x >= F.col("_lo"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("whisker_high"),
        F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("outliers"))
    return agg.select(by, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def density_grid(df: DataFrame, xs: list[str], y: str, bins: int = 50) -> DataFrame:
    """2-D equal-width bin counts of each x against y; non-empty cells only."""
    stats = df.agg(*[F.min(c).alias(f"lo_{c}") for c in xs + [y]],
                   *[F.max(c).alias(f"hi_{c}") for c in xs + [y]]).first()

    def bucket(c):
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        if lo is None or hi <= lo:
            return F.lit(1)
        return F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(hi - lo) * bins).cast("int") + 1, F.lit(bins))
    cells = F.array(*[F.struct(F.lit(c).alias("x_name"), bucket(c).alias("x_bin")) for c in xs])
    return (df.select(F.explode(cells).alias("c"), bucket(y).alias("y_bin"))
            .groupBy(F.col("c.x_name").alias("x_name"), F.col("c.x_bin").alias("x_bin"), "y_bin")
            .agg(F.count(F.lit(1)).alias("count")))


def scaling_audit(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    long = _long(df, cols + [target])
    g = long.groupBy("column_name").agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"))
    limit = F.when(F.col("column_name") == target, 0.2).otherwise(0.1)
    flag = F.coalesce((F.col("std") > 0.8) & (F.col("std") < 1.2) & (F.abs("mean") < limit), F.lit(False))
    return g.select("column_name", "mean", "std", flag.alias("looks_scaled"))


def top_posts(df: DataFrame, metrics: list[str], k: int = 10) -> DataFrame:
    """Top-k posts per metric, ties by smaller post_id."""
    parts = []
    for m in metrics:
        top = (df.where(F.col(m).isNotNull())
               .select("post_id", "username", F.col(m).cast("double").alias("value"))
               .orderBy(F.col("value").desc(), "post_id").limit(k))
        w = Window.orderBy(F.col("value").desc(), "post_id")
        parts.append(top.select(F.lit(m).alias("metric"), F.row_number().over(w).cast("int").alias("rank"),
                                "post_id", "username", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_creators(df: DataFrame, k: int = 10) -> DataFrame:
    g = (df.where(F.col("username").isNotNull()).groupBy("username")
         .agg(F.count(F.lit(1)).alias("posts"), F.avg("views").alias("mean_views")))
    top = g.orderBy(F.col("posts").desc(), "username").limit(k)
    w = Window.orderBy(F.col("posts").desc(), "username")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "username", "posts", "mean_views")


def category_leaderboards(enriched: DataFrame, k: int = 15) -> DataFrame:
    g = group_means(enriched.where(F.col("main_category").isNotNull()), "main_category")
    metrics = ["posts", "mean_views", "mean_score", "mean_engagement_rate"]
    long = (g.select("main_category", *[F.col(m).cast("double").alias(m) for m in metrics])
            .unpivot(["main_category"], metrics, "metric", "value").where(F.col("value").isNotNull()))
    w = Window.partitionBy("metric").orderBy(F.col("value").desc(), "main_category")
    ranked = long.select("metric", F.row_number().over(w).cast("int").alias("rank"), "main_category", "value")
    return ranked.where(F.col("rank") <= k)


def modes(df: DataFrame, cols: list[str]) -> dict:
    """Most frequent non-null value of each column; the smallest on ties.
    Counted as a distributed group-by, never buffered in one task."""
    long = (df.select(*[F.col(c).cast("string").alias(c) for c in cols])
            .unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull()))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("a"), F.col("value").alias("b"))).alias("mode"))
    return {r["column_name"]: r["mode"] for r in best.collect()}


def impute(df: DataFrame, numeric: list[str], categorical: list[str]) -> tuple[DataFrame, dict]:
    """Fill numbers with their median and categories with their mode."""
    fills = {}
    for c in numeric:
        (fills[c],) = percentile_values(df, c, [0.5])
    fills.update(modes(df, categorical))
    out = df.select(*[F.coalesce(F.col(c), F.lit(fills.get(c)).cast(dict(df.dtypes)[c])).alias(c)
                      if c in fills else F.col(c) for c in df.columns])
    return out, fills


def sorted_categories(df: DataFrame, col: str = "main_category") -> list[str]:
    """Distinct non-null values sorted as text; a bounded list of categories."""
    return [r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col).collect()]


def one_hot_long(df: DataFrame, categories: list[str], col: str = "main_category",
                 prefix: str = "cat_") -> DataFrame:
    cats = F.array(*[F.lit(c) for c in categories])
    return df.select("post_id", F.col(col).alias("_v"), F.explode(cats).alias("_c")).select(
        "post_id", F.concat(F.lit(prefix), F.col("_c")).alias("feature_name"),
        F.when(F.col("_v") == F.col("_c"), 1).otherwise(0).alias("indicator"))


def target_encoding(scored: DataFrame, col: str = "subcategory", target: str = "virality_score",
                    smoothing: float = 100.0) -> tuple[DataFrame, float]:
    """Smoothed mean target per value and the value for unseen categories
    (the plain mean of the encoded values)."""
    g = scored.agg(F.avg(target)).first()[0]
    enc = (scored.where(F.col(col).isNotNull()).groupBy(col)
           .agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias("m"))
           .select(col, "n", ((F.col("n") * F.col("m") + F.lit(smoothing) * F.lit(g))
                              / (F.col("n") + F.lit(smoothing))).alias("encoded")))
    return enc, g


def standardize_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    long = _long(df, cols, "feature")
    return long.groupBy("feature").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("_sd")).select(
        "feature", "mean", F.when(F.col("_sd") == 0, 1.0).otherwise(F.col("_sd")).alias("scale"))


def split_counts(n: int, train: float = 0.70, val: float = 0.15) -> tuple[int, int]:
    """Split sizes with the products taken in double arithmetic."""
    return int(math.floor(train * n)), int(math.floor(val * n))


def _index_partitions(df: DataFrame) -> int:
    """Parts of at most ``INDEX_PARTITION_BYTES``, and one for each core as long as they are not tiny."""
    size = table_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-size // INDEX_PARTITION_BYTES), min(cores, -(-size // LEAST_PARTITION_BYTES)))


def chronological_index(df: DataFrame, ts: str, key: str) -> DataFrame:
    """Add a 0-based ``order_index`` by (ts, key) without a single-partition window.

    Rows are range-partitioned on (ts, key) and sorted within partitions, so
    partition i holds a contiguous run of the order. Each row's position in its
    partition comes from ``monotonically_increasing_id``; the per-partition
    counts (one small number per partition) give each partition's offset. A
    heavily tied day is split across partitions by the key.

    The numbered rows are checkpointed to the shared work folder before the
    counts are taken: a partition recomputed after a lost executor could
    otherwise number tied rows differently from the counts already used.
    """
    work_root(df.sparkSession)
    ordered = (df.repartitionByRange(_index_partitions(df), ts, key).sortWithinPartitions(ts, key)
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.select("*", F.shiftright("_mid", 33).alias("_part"),
                             F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos")).checkpoint()
    counts = sorted((r["_part"], r["n"]) for r in
                    ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, run = {}, 0
    for part, cnt in counts:
        offsets[part] = run
        run += cnt
    if not offsets:
        return ordered.select(*df.columns, F.lit(None).cast("bigint").alias("order_index"))
    table = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    return ordered.select(*df.columns, (F.element_at(table, F.col("_part")) + F.col("_pos")).alias("order_index"))


def time_split(df: DataFrame, ts: str = "uploaded_at", key: str = "post_id",
               train: float = 0.70, val: float = 0.15) -> tuple[DataFrame, dict]:
    """Oldest floor(0.70 n) rows train, next floor(0.15 n) val, rest test."""
    dated = df.where(F.col(ts).isNotNull())
    indexed = chronological_index(dated, ts, key)
    n = indexed.count()
    n_train, n_val = split_counts(n, train, val)
    i = F.col("order_index")
    split = F.when(i < n_train, "train").when(i < n_train + n_val, "val").otherwise("test")
    sizes = {"train": n_train, "val": n_val, "test": n - n_train - n_val}
    return indexed.withColumn("split", split), sizes


def remove_outliers(df: DataFrame, cols: list[str], k: float = 1.5) -> tuple[DataFrame, list[tuple]]:
    """Sequential interquartile filtering: each column's quartiles come from
    the rows that survived the previous column. Each step's bounds become
    literals, so the plan stays one filter per column."""
    kept = df.persist()
    remaining = kept.count()
    steps = []
    for step, c in enumerate(cols, start=1):
        q1, q3, lo, hi = iqr_bounds(kept, c, k)
        if q1 is None:
            steps.append((step, c, None, None, None, None, 0, remaining))
            continue
        nxt = kept.where(F.col(c).between(F.lit(lo), F.lit(hi))).persist()
        left = nxt.count()
        steps.append((step, c, q1, q3, lo, hi, remaining - left, left))
        kept, remaining = nxt, left
    return kept, steps


REMOVE_OUTLIERS_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()), T.StructField("column_name", T.StringType()),
    T.StructField("q1", T.DoubleType()), T.StructField("q3", T.DoubleType()),
    T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
    T.StructField("removed", T.LongType()), T.StructField("remaining", T.LongType())])
