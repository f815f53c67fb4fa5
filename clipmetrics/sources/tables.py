"""Readers of the raw input tables.

Every table sits at ``<root>/<name>.parquet``. Tables whose contract says that
rows equal in their key are copies are deduplicated on the key; Spark turns
that into a partial (map-side) aggregate followed by one shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 19 columns of the published post table, plus our key post_id.
POST_COLUMNS = [
    "post_id", "username", "main_category", "subcategory", "text_hook", "length",
    "views", "likes", "comments", "shares", "outlier_multiplier", "uploaded_at",
    "ad_link", "caption", "platform", "text_hook_lang", "caption_lang",
    "conversations", "conversations_caption", "conversations_text_hook",
]

# Columns every modelling job needs.
REQUIRED_POST_COLUMNS = [
    "post_id", "main_category", "subcategory", "text_hook", "caption", "length",
    "views", "likes", "comments", "shares", "uploaded_at",
]

_TURNS = T.ArrayType(T.StructType([T.StructField("from", T.StringType()),
                                   T.StructField("value", T.StringType())]))

POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("main_category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("text_hook", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("comments", T.LongType()),
    T.StructField("shares", T.LongType()),
    T.StructField("outlier_multiplier", T.DoubleType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("ad_link", T.StringType()),
    T.StructField("caption", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("text_hook_lang", T.StringType()),
    T.StructField("caption_lang", T.StringType()),
    T.StructField("conversations", _TURNS),
    T.StructField("conversations_caption", _TURNS),
    T.StructField("conversations_text_hook", _TURNS),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def require_columns(df: DataFrame, required: list[str], what: str = "input") -> None:
    """Fail naming every required column that is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def read_posts(spark: SparkSession, path: str, fmt: str = "parquet",
               required: list[str] | None = None) -> DataFrame:
    """Load a post table with one row per post_id: ``parquet``, ``json`` (an
    object on each line), ``json_array`` (one array in each file) or ``csv``.

    CSV and JSON are read with the fixed post schema; CSV allows quoted
    multi-line text with doubled quotes. Repeated post_id rows are copies and
    count once.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt in ("json", "json_array"):
        df = spark.read.schema(POST_SCHEMA).option("multiLine", fmt == "json_array").json(path)
    elif fmt == "csv":
        csv_schema = T.StructType([f if not isinstance(f.dataType, T.ArrayType)
                                   else T.StructField(f.name, T.StringType())
                                   for f in POST_SCHEMA.fields])
        df = (spark.read.schema(csv_schema).option("header", True)
              .option("multiLine", True).option("escape", '"').csv(path))
    else:
        raise ValueError(f"unknown format {fmt}")
    require_columns(df, required or REQUIRED_POST_COLUMNS, "post table")
    return df.dropDuplicates(["post_id"])


def posts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct post rows of ``<root>/posts.parquet``."""
    return read_posts(spark, table_path(root, "posts"))


def responses(spark: SparkSession, root: str) -> DataFrame:
    """Stored response pages, one row per response_id."""
    return read_table(spark, root, "responses").dropDuplicates(["response_id"])


def observations(spark: SparkSession, root: str) -> DataFrame:
    """Raw video fetches, one row per obs_id (replays are copies)."""
    return read_table(spark, root, "observations").dropDuplicates(["obs_id"])


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Scoring requests, one row per request_id."""
    return read_table(spark, root, "score_requests").dropDuplicates(["request_id"])


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshots")


def cohorts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cohorts")


def video_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "video_pages")


def with_null_nan(df: DataFrame, cols: list[str]) -> DataFrame:
    """Turn NaN into null so that every aggregate treats it as missing."""
    return df.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])
