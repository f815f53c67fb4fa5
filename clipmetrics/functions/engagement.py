"""Engagement, virality and per-post feature expressions.

Three engagement rates exist and each has its place:

* snapshot rates: likes as a percent of views, comments and shares per
  thousand views, 0 unless views > 0 (tracked videos);
* post rate: all interactions over views, null when views is null or 0,
  which makes the virality score null (tabular models);
* post rate with a one-view offset, defined at zero views (text models).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word runs: characters that are neither Unicode white space (no-break space
# included) nor the separators U+001C to U+001F.
WORD_PATTERN = r"(?U)[^\s\x{1C}-\x{1F}]+"
DIGIT_PATTERN = r"\p{Nd}"

# Right-closed video-length buckets in seconds, as (upper bound, label).
LENGTH_BUCKETS = [(10, "0-10s"), (20, "10-20s"), (30, "20-30s"), (60, "30-60s")]
LENGTH_BUCKET_OVER = "60s+"


def interactions() -> Column:
    """likes + comments + shares; null if any of them is null."""
    return F.col("likes") + F.col("comments") + F.col("shares")


def engagement_rate(view_offset: int = 0) -> Column:
    views = F.col("views") + F.lit(view_offset) if view_offset else F.col("views")
    return F.try_divide(interactions().cast("double"), views.cast("double"))


def virality_score(view_offset: int = 0) -> Column:
    """engagement rate times ln(1 + views)."""
    return engagement_rate(view_offset) * F.log1p(F.col("views").cast("double"))


def weighted_engagement() -> Column:
    return 3 * F.col("shares") + 2 * F.col("comments") + F.col("likes")


def with_virality(df, view_offset: int = 0, prefix: str = ""):
    """Add engagement_rate, weighted_engagement, virality_score and
    virality_score_log (ln(1 + score))."""
    score = virality_score(view_offset)
    return df.select(
        "*",
        engagement_rate(view_offset).alias(f"{prefix}engagement_rate"),
        weighted_engagement().alias(f"{prefix}weighted_engagement"),
        score.alias(f"{prefix}virality_score"),
        F.log1p(score).alias(f"{prefix}virality_score_log"),
    )


def text_or_empty(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def char_length(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.length(text)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN))


def char_count(text: Column, ch: str) -> Column:
    """Occurrences of a single character."""
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def text_feature_columns() -> list[Column]:
    """The seven text features of hook and caption, missing text as empty."""
    hook = text_or_empty("text_hook")
    caption = text_or_empty("caption")
    return [
        char_length(hook).alias("hook_length_chars"),
        word_count(hook).alias("hook_length_words"),
        char_length(caption).alias("caption_length_chars"),
        word_count(caption).alias("caption_length_words"),
        char_count(caption, "#").alias("hashtag_count"),
        char_count(caption, "@").alias("mention_count"),
        F.when(hook.contains("?"), 1).otherwise(0).alias("hook_has_question"),
        F.when(hook.rlike(DIGIT_PATTERN), 1).otherwise(0).alias("hook_has_digit"),
    ]


def model_text() -> Column:
    """hook + ' [SEP] ' + caption, missing parts empty."""
    return F.concat(text_or_empty("text_hook"), F.lit(" [SEP] "), text_or_empty("caption"))


def calendar_columns(ts: str = "uploaded_at") -> list[Column]:
    """Date, hour, weekday (Monday 0), month and weekend flag in the session zone (UTC)."""
    t = F.col(ts)
    wd = F.weekday(t)
    return [
        F.to_date(t).alias("upload_date"),
        F.hour(t).alias("upload_hour"),
        wd.alias("upload_dayofweek"),
        F.month(t).alias("upload_month"),
        F.when(wd >= 5, 1).when(wd.isNotNull(), 0).alias("is_weekend"),
    ]


def length_bucket(col: str = "length") -> Column:
    """Right-closed length buckets; null for null or non-positive length."""
    x = F.col(col)
    expr = F.when(x > LENGTH_BUCKETS[-1][0], F.lit(LENGTH_BUCKET_OVER))
    for upper, label in reversed(LENGTH_BUCKETS):
        expr = F.when(x <= upper, F.lit(label)).otherwise(expr)
    return F.when(x > 0, expr)


def snapshot_rates() -> list[Column]:
    """Tracker rates: likes per 100 views, comments and shares per 1000 views,
    half-even to 4 dp, 0 unless views > 0."""
    def rate(num: str, mult: int) -> Column:
        return F.when(F.col("views") > 0,
                      F.bround(F.col(num) / F.col("views") * mult, 4)).otherwise(F.lit(0.0))
    return [rate("likes", 100).alias("engagement_rate"),
            rate("comments_count", 1000).alias("comment_rate"),
            rate("shares", 1000).alias("share_rate")]
