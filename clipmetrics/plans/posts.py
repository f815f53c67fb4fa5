"""Jobs over the published post table: derived columns, profiles, labels.

Each job takes the session and the folder holding ``posts.parquet``. Repeated
post_id rows are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipmetrics.functions import engagement as E
from clipmetrics.operators import phrases
from clipmetrics.operators import profile as P
from clipmetrics.session import use_utc
from clipmetrics.sources import tables

ENGAGEMENT = ["views", "likes", "comments", "shares"]
NUMERIC = ["views", "likes", "comments", "shares", "length", "outlier_multiplier"]
# The ten numeric model features, in model order.
NUMERIC_FEATURES = ["length", "hook_length_chars", "hook_length_words", "caption_length_chars",
                    "caption_length_words", "hashtag_count", "mention_count", "upload_dayofweek",
                    "upload_month", "is_weekend"]
TARGET_FEATURES = ["length", "outlier_multiplier", "hook_length_chars", "hook_length_words",
                   "caption_length_chars", "caption_length_words", "hashtag_count", "mention_count",
                   "upload_hour", "upload_dayofweek", "upload_month", "is_weekend"]
CORRELATED = ["views", "likes", "comments", "shares", "length", "engagement_rate",
              "virality_score", "upload_hour", "hashtag_count"]
COUNTED = ["username", "main_category", "subcategory", "text_hook_lang", "caption_lang"]


def _posts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.posts(spark, root)


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return P.enrich(_posts(spark, root))


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root).where(F.col("virality_score").isNotNull())


def post_virality(spark: SparkSession, root: str) -> DataFrame:
    """Engagement rate, weighted engagement and virality score of every post,
    with and without the one-view offset."""
    p = _posts(spark, root)
    return p.select(
        "post_id", E.engagement_rate().alias("engagement_rate"),
        E.weighted_engagement().alias("weighted_engagement"),
        E.virality_score().alias("virality_score"),
        F.log1p(E.virality_score()).alias("virality_score_log"),
        E.engagement_rate(1).alias("engagement_rate_1"), E.virality_score(1).alias("score_1"))


def post_text_features(spark: SparkSession, root: str) -> DataFrame:
    """Length, word, hashtag, mention, question and digit features and the model text."""
    return _posts(spark, root).select("post_id", *E.text_feature_columns(),
                                      E.model_text().alias("text_input"))


def post_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Upload date, hour, weekday (Monday 0), month, weekend flag and length bucket."""
    return _posts(spark, root).select("post_id", *E.calendar_columns(),
                                      E.length_bucket().alias("length_category"))


def key_posts_by_url(spark: SparkSession, root: str) -> DataFrame:
    """The video id in each post's link; links that are not video URLs are rejected.
    No redirect is followed."""
    link = F.col("ad_link")
    is_video = link.contains("@") & link.contains("/video/")
    after = F.substr(link, F.instr(link, "/video/") + F.lit(7))
    vid = F.split_part(after, F.lit("?"), F.lit(1))
    vid = F.when(is_video & (vid != ""), vid)
    return _posts(spark, root).select("post_id", vid.alias("video_id"),
                                      vid.isNull().alias("rejected"))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Type, null count and null percent of every post column."""
    return P.profile_columns(_posts(spark, root))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of numeric columns and the score, corrected moments."""
    return P.describe_numeric(_enriched(spark, root), NUMERIC + ["virality_score"])


def percentile_table(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated percentiles of the virality score over the whole table."""
    return P.percentile_table(_enriched(spark, root), "virality_score")


def approx_score_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Score percentiles from one sketch pass, rank error below n/10,000."""
    return P.approx_percentile_table(_scored(spark, root), "virality_score")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of engagement, length and timing."""
    return P.correlation_pairs(_enriched(spark, root), CORRELATED)


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Non-engagement features ranked by |correlation| with the score."""
    return P.target_correlations(_enriched(spark, root), "virality_score", TARGET_FEATURES)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency tables of creator, category, subcategory and language columns."""
    p = _posts(spark, root).select(*COUNTED).persist()
    return P.value_counts(p, COUNTED, p.count())


def group_performance(spark: SparkSession, root: str) -> DataFrame:
    """Counts and mean performance per main category and per small hashtag count."""
    return P.group_performance(_enriched(spark, root))


def text_profile(spark: SparkSession, root: str) -> DataFrame:
    """Length, word, hashtag and mention statistics of hooks and captions."""
    return P.text_profile(_enriched(spark, root).persist())


def temporal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean views and mean score by upload hour, weekday and month."""
    return P.temporal_profile(_enriched(spark, root))


def weekend_lift(spark: SparkSession, root: str) -> DataFrame:
    """Weekend against weekday means and the percent lift in views."""
    return P.weekend_lift(_enriched(spark, root))


def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last upload and the whole days between them."""
    use_utc(spark)
    return P.date_coverage(tables.read_table(spark, root, "posts"))


def duration_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean views and mean score per video-length bucket."""
    return P.duration_profile(_enriched(spark, root))


def outlier_report(spark: SparkSession, root: str) -> DataFrame:
    """Interquartile bounds and outlier counts per engagement column."""
    return P.outlier_report(_posts(spark, root).select(*ENGAGEMENT).persist(), ENGAGEMENT)


def _tiered(spark: SparkSession, root: str) -> tuple[DataFrame, float, float]:
    scored = _scored(spark, root).persist()
    lo, hi = P.tier_thresholds(scored)
    return scored, lo, hi


def tier_labels(spark: SparkSession, root: str) -> DataFrame:
    """Tier of every scored post from p20 and p95 of all scores."""
    scored, lo, hi = _tiered(spark, root)
    t = scored.select("post_id", "virality_score", P.tier_column(lo, hi).alias("viral_tier"))
    return t.select("post_id", "virality_score", "viral_tier", P.tier_code().alias("tier_code"),
                    F.lit(lo).cast("double").alias("low_threshold"),
                    F.lit(hi).cast("double").alias("mega_threshold"))


def hook_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Words and word pairs in hooks, and how much more often than all posts those with them are mega-viral."""
    scored, lo, hi = _tiered(spark, root)
    return phrases.phrase_lift(scored.select("text_hook", "virality_score", P.tier_column(lo, hi).alias("viral_tier")))


def tier_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size, share and mean engagement of each tier."""
    scored, lo, hi = _tiered(spark, root)
    return P.tier_profile(scored, lo, hi)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of the score per tier."""
    scored, lo, hi = _tiered(spark, root)
    tiered = scored.select("virality_score", P.tier_column(lo, hi).alias("viral_tier")).persist()
    return P.box_stats(tiered)


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histograms of log10(views+1) (50 bins) and of the score (100 bins)."""
    e = _enriched(spark, root).select(
        F.log10(F.col("views").cast("double") + 1).alias("log_views"), "virality_score").persist()
    return P.histogram(e, "log_views", "log_views", 50).unionByName(
        P.histogram(e, "virality_score", "virality_score", 100))


def text_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Histograms of hook, caption and video length (50 bins each) and of the hashtag count (whole numbers up to 19)."""
    e = _enriched(spark, root).select("hook_length_chars", "caption_length_chars", "length", "hashtag_count").persist()
    most = e.agg(F.max("hashtag_count")).first()[0] or 0
    found = P.edge_histogram(e, "hashtag_count", "hashtag_count", list(range(min(19, most) + 1)))
    for series in ("hook_length_chars", "caption_length_chars", "length"):
        found = found.union(P.even_histogram(e, series, series))
    return found


def density_grid(spark: SparkSession, root: str) -> DataFrame:
    """2-D bin counts of hook and caption length against the score."""
    s = _scored(spark, root).select("hook_length_chars", "caption_length_chars", "virality_score").persist()
    return P.density_grid(s, ["hook_length_chars", "caption_length_chars"], "virality_score")


def scaling_audit(spark: SparkSession, root: str) -> DataFrame:
    """Flag numeric columns that already look standardised."""
    return P.scaling_audit(_enriched(spark, root), NUMERIC, "virality_score")


def top_posts(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest posts by score and by views."""
    e = _enriched(spark, root).select("post_id", "username", "virality_score", "views").persist()
    return P.top_posts(e, ["virality_score", "views"], 10)


def top_creators(spark: SparkSession, root: str) -> DataFrame:
    """The ten creators with most posts, with mean views."""
    return P.top_creators(_posts(spark, root))


def category_leaderboards(spark: SparkSession, root: str) -> DataFrame:
    """Top fifteen categories by count, mean views, mean score and mean engagement."""
    return P.category_leaderboards(_enriched(spark, root))


def impute_posts(spark: SparkSession, root: str) -> DataFrame:
    """Missing length gets the median; categories and languages the mode."""
    cats = ["main_category", "subcategory", "text_hook_lang", "caption_lang"]
    p = _posts(spark, root).select("post_id", "length", *cats).persist()
    out, _ = P.impute(p, ["length"], cats)
    return out


def one_hot_categories(spark: SparkSession, root: str) -> DataFrame:
    """One 0/1 indicator per sorted main category for every post (long form)."""
    p = _posts(spark, root).select("post_id", "main_category").persist()
    return P.one_hot_long(p, P.sorted_categories(p))


def target_encode_subcategory(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed mean score per subcategory plus the unseen-value row."""
    enc, _ = P.target_encoding(_scored(spark, root))
    enc = enc.persist()
    unseen = enc.agg(F.lit(None).cast("string").alias("subcategory"),
                     F.lit(0).cast("bigint").alias("n"), F.avg("encoded").alias("encoded"))
    return enc.unionByName(unseen)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population std (1 when 0) of the ten numeric features."""
    return P.standardize_stats(_scored(spark, root), NUMERIC_FEATURES)


def drop_unlabelled(spark: SparkSession, root: str) -> DataFrame:
    """Posts with a score and some text."""
    def has_text(c):
        return F.col(c).isNotNull() & (F.col(c) != "")
    return (_enriched(spark, root)
            .where(F.col("virality_score").isNotNull() & (has_text("text_hook") | has_text("caption")))
            .select("post_id", "virality_score"))


def remove_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Sequential interquartile removal over views, likes, comments, shares."""
    base = _posts(spark, root).select("post_id", *ENGAGEMENT).dropna(subset=ENGAGEMENT)
    _, steps = P.remove_outliers(base, ENGAGEMENT)
    return spark.createDataFrame(steps, P.REMOVE_OUTLIERS_SCHEMA)


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Chronological 70/15/15 split with each post's 0-based order."""
    split, _ = P.time_split(_posts(spark, root).select("post_id", "uploaded_at"))
    return split.select("post_id", "split", "order_index")


def split_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, share, date range and tier mix per time split."""
    e = _enriched(spark, root).select("post_id", "uploaded_at", "virality_score").persist()
    lo, hi = P.tier_thresholds(e.where(F.col("virality_score").isNotNull()))
    split, sizes = P.time_split(e)
    n = sum(sizes.values())
    tier = P.tier_column(lo, hi)
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), (F.count(F.lit(1)) * 100.0 / F.lit(n)).alias("share_pct"),
        F.min("uploaded_at").alias("first_upload"), F.max("uploaded_at").alias("last_upload"),
        F.count_if(tier == "low_viral").alias("low_viral"), F.count_if(tier == "viral").alias("viral"),
        F.count_if(tier == "mega_viral").alias("mega_viral"))


def approx_distinct_creators(spark: SparkSession, root: str) -> DataFrame:
    """Distinct creators per category from a sketch (1% standard error);
    categories the sketch puts below 200 are counted exactly."""
    use_utc(spark)
    raw = tables.read_table(spark, root, "posts").where(F.col("main_category").isNotNull()).select(
        "main_category", "username", "post_id").persist()
    # Beside a distinct count, Spark would keep a sketch for every single post.
    posts = raw.groupBy("main_category").agg(F.count_distinct("post_id").alias("posts"))
    approx = raw.groupBy("main_category").agg(F.approx_count_distinct("username", 0.01).alias("approx"))
    small = approx.where(F.col("approx") < 200).select("main_category")
    exact = (raw.join(small, "main_category")
             .groupBy("main_category").agg(F.count_distinct("username").alias("exact")))
    return posts.join(approx, "main_category").join(exact, "main_category", "left").select(
        "main_category", F.coalesce("exact", "approx").cast("bigint").alias("creators"), "posts")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, session zone UTC) stating what each job returns.

_DISTINCT_POSTS = """
p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id) = 1),
s AS (SELECT *, (likes + comments + shares)::DOUBLE / NULLIF(views, 0) AS er,
             (likes + comments + shares)::DOUBLE / NULLIF(views, 0) * ln(1 + views) AS score,
             coalesce(text_hook, '') AS hook, coalesce(caption, '') AS cap
      FROM p),
f AS (SELECT *, length(hook) AS hook_length_chars,
             len(regexp_extract_all(hook, '[^\\t\\n\\x{0b}\\f\\r \\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+')) AS hook_length_words,
             length(cap) AS caption_length_chars,
             len(regexp_extract_all(cap, '[^\\t\\n\\x{0b}\\f\\r \\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+')) AS caption_length_words,
             length(cap) - length(replace(cap, '#', '')) AS hashtag_count,
             length(cap) - length(replace(cap, '@', '')) AS mention_count,
             hour(uploaded_at) AS upload_hour, isodow(uploaded_at) - 1 AS upload_dayofweek,
             month(uploaded_at) AS upload_month,
             CASE WHEN isodow(uploaded_at) >= 6 THEN 1 WHEN uploaded_at IS NOT NULL THEN 0 END AS is_weekend
      FROM s)
"""

POST_VIRALITY_SQL = f"""
WITH {_DISTINCT_POSTS}
SELECT post_id, er AS engagement_rate, 3 * shares + 2 * comments + likes AS weighted_engagement,
       score AS virality_score, ln(1 + score) AS virality_score_log,
       (likes + comments + shares)::DOUBLE / (views + 1) AS engagement_rate_1,
       (likes + comments + shares)::DOUBLE / (views + 1) * ln(1 + views) AS score_1
FROM s
"""

POST_TEXT_FEATURES_SQL = f"""
WITH {_DISTINCT_POSTS}
SELECT post_id, hook_length_chars::INT AS hook_length_chars, hook_length_words::INT AS hook_length_words,
       caption_length_chars::INT AS caption_length_chars, caption_length_words::INT AS caption_length_words,
       hashtag_count::INT AS hashtag_count, mention_count::INT AS mention_count,
       CASE WHEN contains(hook, '?') THEN 1 ELSE 0 END AS hook_has_question,
       CASE WHEN regexp_matches(hook, '\\p{{Nd}}') THEN 1 ELSE 0 END AS hook_has_digit,
       hook || ' [SEP] ' || cap AS text_input
FROM f
"""

POST_CALENDAR_FEATURES_SQL = f"""
WITH {_DISTINCT_POSTS}
SELECT post_id, uploaded_at::DATE AS upload_date, upload_hour::INT AS upload_hour,
       upload_dayofweek::INT AS upload_dayofweek, upload_month::INT AS upload_month, is_weekend::INT AS is_weekend,
       CASE WHEN length <= 0 THEN NULL WHEN length <= 10 THEN '0-10s' WHEN length <= 20 THEN '10-20s'
            WHEN length <= 30 THEN '20-30s' WHEN length <= 60 THEN '30-60s' WHEN length > 60 THEN '60s+' END
         AS length_category
FROM f
"""

KEY_POSTS_BY_URL_SQL = f"""
WITH {_DISTINCT_POSTS},
k AS (SELECT post_id,
             CASE WHEN contains(ad_link, '@') AND contains(ad_link, '/video/')
                  THEN split_part(substr(ad_link, strpos(ad_link, '/video/') + 7), '?', 1) END AS v
      FROM p)
SELECT post_id, CASE WHEN v <> '' THEN v END AS video_id, coalesce(v, '') = '' AS rejected FROM k
"""

PERCENTILE_TABLE_SQL = f"""
WITH {_DISTINCT_POSTS},
q AS (SELECT quantile_cont(score, [0.05, 0.10, 0.20, 0.25, 0.50, 0.75, 0.80, 0.90, 0.95, 0.99]) AS v FROM s)
SELECT [5, 10, 20, 25, 50, 75, 80, 90, 95, 99][i]::INT AS percentile, v[i] AS value
FROM q, range(1, 11) t(i)
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH {_DISTINCT_POSTS},
l AS (UNPIVOT (SELECT views::DOUBLE AS views, likes::DOUBLE AS likes, comments::DOUBLE AS comments,
                      shares::DOUBLE AS shares, length, outlier_multiplier, score AS virality_score FROM s)
      ON views, likes, comments, shares, length, outlier_multiplier, virality_score
      INTO NAME column_name VALUE x)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max,
       CASE WHEN count(x) < 3 THEN NULL WHEN stddev_pop(x) = 0 THEN 0.0 ELSE skewness(x) END AS skewness,
       CASE WHEN count(x) < 4 THEN NULL WHEN stddev_pop(x) = 0 THEN 0.0 ELSE kurtosis(x) END AS kurtosis
FROM l GROUP BY column_name
"""

CORRELATION_MATRIX_SQL = f"""
WITH {_DISTINCT_POSTS},
c AS (SELECT views::DOUBLE AS views, likes::DOUBLE AS likes, comments::DOUBLE AS comments,
             shares::DOUBLE AS shares, length, er AS engagement_rate, score AS virality_score,
             upload_hour::DOUBLE AS upload_hour, hashtag_count::DOUBLE AS hashtag_count FROM f),
l AS (SELECT row_number() OVER () AS rid, * FROM c),
u AS (UNPIVOT l ON views, likes, comments, shares, length, engagement_rate, virality_score,
      upload_hour, hashtag_count INTO NAME name VALUE v)
SELECT a.name AS x, b.name AS y,
       CASE WHEN count(*) >= 2 AND regr_sxx(b.v, a.v) > 0 AND regr_syy(b.v, a.v) > 0
            THEN regr_sxy(b.v, a.v) / sqrt(regr_sxx(b.v, a.v) * regr_syy(b.v, a.v)) END AS r,
       count(*) AS pairs
FROM u a JOIN u b USING (rid)
GROUP BY a.name, b.name
"""

VALUE_COUNTS_SQL = f"""
WITH {_DISTINCT_POSTS},
n AS (SELECT count(*) AS n FROM p),
l AS (UNPIVOT (SELECT username, main_category, subcategory, text_hook_lang, caption_lang FROM p)
      ON username, main_category, subcategory, text_hook_lang, caption_lang INTO NAME column_name VALUE value),
g AS (SELECT column_name, value, count(*) AS count FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, count, round_even(count * 100.0 / n, 2)::DOUBLE AS pct,
       count(*) OVER (PARTITION BY column_name) AS distinct_values
FROM g, n
"""

GROUP_PERFORMANCE_SQL = f"""
WITH {_DISTINCT_POSTS},
c AS (SELECT 'main_category' AS dimension, main_category AS value, count(*) AS posts, avg(views) AS mean_views,
             avg(score) AS mean_score, avg(er) AS mean_engagement_rate
      FROM f WHERE main_category IS NOT NULL GROUP BY main_category),
h AS (SELECT 'hashtag_count' AS dimension, hashtag_count::VARCHAR AS value, count(*) AS posts,
             avg(views) AS mean_views, avg(score) AS mean_score, avg(er) AS mean_engagement_rate
      FROM f GROUP BY hashtag_count ORDER BY hashtag_count LIMIT 15)
SELECT * FROM c UNION ALL SELECT * FROM h
"""

TEMPORAL_PROFILE_SQL = f"""
WITH {_DISTINCT_POSTS}
SELECT 'hour' AS grain, upload_hour::INT AS value, count(*) AS posts, avg(views) AS mean_views, avg(score) AS mean_score
FROM f WHERE uploaded_at IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'weekday', upload_dayofweek::INT, count(*), avg(views), avg(score) FROM f WHERE uploaded_at IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'month', upload_month::INT, count(*), avg(views), avg(score) FROM f WHERE uploaded_at IS NOT NULL GROUP BY 2
"""

WEEKEND_LIFT_SQL = f"""
WITH {_DISTINCT_POSTS},
a AS (SELECT avg(views) FILTER (WHERE is_weekend = 1) AS weekend_views,
             avg(views) FILTER (WHERE is_weekend = 0) AS weekday_views,
             avg(score) FILTER (WHERE is_weekend = 1) AS weekend_score,
             avg(score) FILTER (WHERE is_weekend = 0) AS weekday_score
      FROM f WHERE uploaded_at IS NOT NULL)
SELECT *, (weekend_views - weekday_views) / NULLIF(weekday_views, 0) * 100 AS lift_pct FROM a
"""

DATE_COVERAGE_SQL = """
SELECT min(uploaded_at) AS first_upload, max(uploaded_at) AS last_upload,
       floor(date_diff('microsecond', min(uploaded_at), max(uploaded_at)) / 86400000000)::BIGINT AS days,
       count(DISTINCT post_id) AS posts_dated
FROM posts WHERE uploaded_at IS NOT NULL
"""

DURATION_PROFILE_SQL = f"""
WITH {_DISTINCT_POSTS},
b AS (SELECT *, CASE WHEN length <= 0 THEN NULL WHEN length <= 10 THEN '0-10s' WHEN length <= 20 THEN '10-20s'
            WHEN length <= 30 THEN '20-30s' WHEN length <= 60 THEN '30-60s' WHEN length > 60 THEN '60s+' END AS lc
      FROM s)
SELECT lc AS length_category, count(*) AS posts, avg(views) AS mean_views, avg(score) AS mean_score
FROM b WHERE lc IS NOT NULL GROUP BY lc
"""

OUTLIER_REPORT_SQL = f"""
WITH {_DISTINCT_POSTS},
l AS (UNPIVOT (SELECT views, likes, comments, shares FROM p) ON views, likes, comments, shares
      INTO NAME column_name VALUE x),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM l
      WHERE x IS NOT NULL GROUP BY column_name)
SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) * 100.0 / count(*) AS pct
FROM l JOIN q USING (column_name) WHERE x IS NOT NULL GROUP BY column_name, q1, q3
"""

_TIERS = f"""
{_DISTINCT_POSTS},
th AS (SELECT quantile_cont(score, 0.2) AS lo, quantile_cont(score, 0.95) AS hi FROM s WHERE score IS NOT NULL),
t AS (SELECT s.*, lo, hi, CASE WHEN score <= lo THEN 'low_viral' WHEN score > hi THEN 'mega_viral' ELSE 'viral' END AS tier
      FROM s, th WHERE score IS NOT NULL)
"""

TIER_LABELS_SQL = f"""
WITH {_TIERS}
SELECT post_id, score AS virality_score, tier AS viral_tier,
       CASE tier WHEN 'low_viral' THEN 0 WHEN 'mega_viral' THEN 1 ELSE 2 END AS tier_code,
       lo AS low_threshold, hi AS mega_threshold
FROM t
"""

TIER_PROFILE_SQL = f"""
WITH {_TIERS}
SELECT tier AS viral_tier, count(*) AS posts, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct,
       avg(views) AS mean_views, avg(likes) AS mean_likes, avg(comments) AS mean_comments,
       avg(shares) AS mean_shares, avg(er) AS mean_engagement_rate
FROM t GROUP BY tier
"""

BOX_STATS_SQL = f"""
WITH {_TIERS},
q AS (SELECT tier, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
             quantile_cont(score, 0.75) AS q3 FROM t GROUP BY tier)
SELECT tier AS viral_tier, q1, median, q3,
       min(score) FILTER (WHERE score >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(score) FILTER (WHERE score <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE score < q1 - 1.5 * (q3 - q1) OR score > q3 + 1.5 * (q3 - q1)) AS outliers
FROM t JOIN q USING (tier) GROUP BY tier, q1, median, q3
"""

TOP_POSTS_SQL = f"""
WITH {_DISTINCT_POSTS}
(SELECT 'virality_score' AS metric, row_number() OVER (ORDER BY score DESC, post_id)::INT AS rank,
        post_id, username, score AS value
 FROM s WHERE score IS NOT NULL ORDER BY score DESC, post_id LIMIT 10)
UNION ALL
(SELECT 'views', row_number() OVER (ORDER BY views DESC, post_id)::INT, post_id, username, views::DOUBLE
 FROM s WHERE views IS NOT NULL ORDER BY views DESC, post_id LIMIT 10)
"""

TOP_CREATORS_SQL = f"""
WITH {_DISTINCT_POSTS}
SELECT row_number() OVER (ORDER BY count(*) DESC, username)::INT AS rank, username, count(*) AS posts,
       avg(views) AS mean_views
FROM p WHERE username IS NOT NULL GROUP BY username ORDER BY posts DESC, username LIMIT 10
"""

CATEGORY_LEADERBOARDS_SQL = f"""
WITH {_DISTINCT_POSTS},
g AS (SELECT main_category, count(*)::DOUBLE AS posts, avg(views) AS mean_views, avg(score) AS mean_score,
             avg(er) AS mean_engagement_rate FROM s WHERE main_category IS NOT NULL GROUP BY main_category),
l AS (UNPIVOT g ON posts, mean_views, mean_score, mean_engagement_rate INTO NAME metric VALUE value),
r AS (SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY value DESC, main_category)::INT AS rank,
             main_category, value FROM l WHERE value IS NOT NULL)
SELECT * FROM r WHERE rank <= 15
"""

DROP_UNLABELLED_SQL = f"""
WITH {_DISTINCT_POSTS}
SELECT post_id, score AS virality_score FROM s
WHERE score IS NOT NULL AND (coalesce(text_hook, '') <> '' OR coalesce(caption, '') <> '')
"""

TARGET_ENCODE_SUBCATEGORY_SQL = f"""
WITH {_DISTINCT_POSTS},
sc AS (SELECT * FROM s WHERE score IS NOT NULL),
g AS (SELECT avg(score) AS g FROM sc),
e AS (SELECT subcategory, count(*) AS n, (count(*) * avg(score) + 100 * any_value(g)) / (count(*) + 100) AS encoded
      FROM sc, g WHERE subcategory IS NOT NULL GROUP BY subcategory)
SELECT * FROM e UNION ALL SELECT NULL, 0, avg(encoded) FROM e
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH {_DISTINCT_POSTS},
l AS (UNPIVOT (SELECT length, hook_length_chars::DOUBLE AS hook_length_chars, hook_length_words::DOUBLE AS hook_length_words,
                      caption_length_chars::DOUBLE AS caption_length_chars, caption_length_words::DOUBLE AS caption_length_words,
                      hashtag_count::DOUBLE AS hashtag_count, mention_count::DOUBLE AS mention_count,
                      upload_dayofweek::DOUBLE AS upload_dayofweek, upload_month::DOUBLE AS upload_month,
                      is_weekend::DOUBLE AS is_weekend FROM f WHERE score IS NOT NULL)
      ON COLUMNS(*) INTO NAME feature VALUE x)
SELECT feature, avg(x) AS mean, CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM l WHERE x IS NOT NULL GROUP BY feature
"""

TIME_SPLIT_SQL = f"""
WITH {_DISTINCT_POSTS},
d AS (SELECT post_id, row_number() OVER (ORDER BY uploaded_at, post_id) - 1 AS order_index,
             count(*) OVER () AS n FROM p WHERE uploaded_at IS NOT NULL)
SELECT post_id,
       CASE WHEN order_index < floor(0.7 * n) THEN 'train'
            WHEN order_index < floor(0.7 * n) + floor(0.15 * n) THEN 'val' ELSE 'test' END AS split,
       order_index
FROM d
"""

IMPUTE_POSTS_SQL = f"""
WITH {_DISTINCT_POSTS},
m AS (SELECT quantile_cont(length, 0.5) AS ml FROM p),
l AS (UNPIVOT (SELECT main_category, subcategory, text_hook_lang, caption_lang FROM p)
      ON main_category, subcategory, text_hook_lang, caption_lang INTO NAME c VALUE v),
cnt AS (SELECT c, v, count(*) AS k FROM l WHERE v IS NOT NULL GROUP BY c, v),
mo AS (SELECT c, arg_min(v, (-k, v)) AS v FROM cnt GROUP BY c)
SELECT post_id, coalesce(length, ml) AS length,
       coalesce(main_category, (SELECT v FROM mo WHERE c = 'main_category')) AS main_category,
       coalesce(subcategory, (SELECT v FROM mo WHERE c = 'subcategory')) AS subcategory,
       coalesce(text_hook_lang, (SELECT v FROM mo WHERE c = 'text_hook_lang')) AS text_hook_lang,
       coalesce(caption_lang, (SELECT v FROM mo WHERE c = 'caption_lang')) AS caption_lang
FROM p, m
"""

ONE_HOT_CATEGORIES_SQL = f"""
WITH {_DISTINCT_POSTS},
c AS (SELECT DISTINCT main_category AS cat FROM p WHERE main_category IS NOT NULL)
SELECT post_id, 'cat_' || cat AS feature_name,
       CASE WHEN main_category = cat THEN 1 ELSE 0 END AS indicator
FROM p, c
"""

SCALING_AUDIT_SQL = f"""
WITH {_DISTINCT_POSTS},
l AS (UNPIVOT (SELECT views::DOUBLE AS views, likes::DOUBLE AS likes, comments::DOUBLE AS comments,
                      shares::DOUBLE AS shares, length, outlier_multiplier, score AS virality_score FROM s)
      ON COLUMNS(*) INTO NAME column_name VALUE x)
SELECT column_name, avg(x) AS mean, stddev_samp(x) AS std,
       coalesce(stddev_samp(x) > 0.8 AND stddev_samp(x) < 1.2
                AND abs(avg(x)) < CASE WHEN column_name = 'virality_score' THEN 0.2 ELSE 0.1 END, false) AS looks_scaled
FROM l WHERE x IS NOT NULL GROUP BY column_name
"""

TEXT_PROFILE_SQL = f"""
WITH {_DISTINCT_POSTS}
SELECT avg(hook_length_chars) AS mean_hook_chars, quantile_cont(hook_length_chars, 0.5)::DOUBLE AS median_hook_chars,
       avg(caption_length_chars) AS mean_caption_chars, quantile_cont(caption_length_chars, 0.5)::DOUBLE AS median_caption_chars,
       avg(hashtag_count) AS mean_hashtags, quantile_cont(hashtag_count, 0.5)::DOUBLE AS median_hashtags,
       avg(hook_length_words) AS mean_hook_words, avg(caption_length_words) AS mean_caption_words,
       avg(mention_count) AS mean_mentions,
       avg(CASE WHEN contains(hook, '?') THEN 1 ELSE 0 END) * 100 AS pct_question,
       avg(CASE WHEN regexp_matches(hook, '\\p{{Nd}}') THEN 1 ELSE 0 END) * 100 AS pct_digit
FROM f
"""
