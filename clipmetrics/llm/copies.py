"""Groups of equal texts by radix partitioning from the first byte on.

All texts begin in one group. Each step splits every group by the next bytes of its texts. A text that is alone with
its bytes is done, and so are texts that end together: they are equal, byte for byte, and no digest is involved.
Steps grow 16-fold, so texts of any length take few of them, and only bytes that are still undecided move on.

A step counts its pieces before any text is sent, so what many texts begin with is one row from each task. The join
that hands out the new groups is an ordinary one, which Spark splits where one piece holds many texts.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipmetrics.session import new_work_dir

#: Bytes that the first step compares; each later one compares 16 times as many.
FIRST_STEP = 64
GROWTH = 16
#: A binary value holds less than 2 GB.
LONGEST = 2**31 - 1


def normalised(text: Column) -> Column:
    """The text that is compared: only A-Z become lower case; null is empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _split(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """One step over ``texts`` (row, group, rest): the texts that are done (row, mark, group), and those that go on.

    ``group`` is null where a text is alone; ``mark`` tells rows apart.
    """
    spark, keys = texts.sparkSession, ["group", "piece", "ended"]
    pieces = texts.select("*", F.substring("rest", 1, width).alias("piece"), (F.length("rest") <= width).alias("ended"))
    shared_path, split_path = new_work_dir(spark, "shared-pieces"), new_work_dir(spark, "split-texts")
    shared = pieces.groupBy(*keys).count().filter("count > 1")
    shared.select(*keys, F.monotonically_increasing_id().alias("next")).write.parquet(shared_path)
    rest = F.when(F.col("next").isNotNull() & ~F.col("ended"), F.substring("rest", width + 1, LONGEST))
    found = pieces.join(spark.read.parquet(shared_path).hint("merge"), keys, "left")  # as many as texts: never broadcast
    found.select("row", F.monotonically_increasing_id().alias("mark"), F.col("next").alias("group"), rest.alias("rest")).write.parquet(split_path)
    split = spark.read.parquet(split_path)
    return split.filter("rest is null").select("row", "mark", "group"), split.filter("rest is not null").select("row", "group", "rest")


def equal_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """Every row's id and ``keep`` columns, with ``copies``: keep_id, group_size and kept.

    Texts are equal if they are identical after lower-casing A-Z; null counts as empty. Of equal texts the row with the
    largest id stays, ``keep_id``. Null ids come last; of rows that repeat the id too, any one stays. Other columns
    may have any names but ``copies``. No rows give no rows.
    """
    names = list(dict.fromkeys([doc_id, *(keep or [])]))
    if "copies" in names:
        raise ValueError("a column is already named copies")
    texts = docs.select(F.struct(F.col(doc_id).alias("id"), F.struct(*names).alias("own")).alias("row"), F.lit(0).cast("long").alias("group"), normalised(F.col(text)).cast("binary").alias("rest"))
    alone, together, width = [], [], FIRST_STEP
    while not alone or not texts.isEmpty():
        done, texts = _split(texts, width)
        alone.append(done.filter("group is null").select("row.own.*", F.struct(F.col("row.id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")).alias("copies")))
        together.append(done.filter("group is not null").withColumn("step", F.lit(len(alone))))
        width = min(width * GROWTH, LONGEST)
    tied = reduce(DataFrame.union, together)
    groups = tied.groupBy("step", "group").agg(F.count("*").alias("group_size"), F.max(F.struct("row.id", "mark")).alias("best"))
    stays = F.struct("row.id", "mark").eqNullSafe(F.col("best"))
    known = tied.join(groups, ["step", "group"]).select("row.own.*", F.struct(F.col("best.id").alias("keep_id"), "group_size", stays.alias("kept")).alias("copies"))
    return reduce(DataFrame.union, alone).union(known)
