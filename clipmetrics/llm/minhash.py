"""Group near-duplicate texts with ProbMinHash signatures, banding and exact verification.

Each distinct shingle of five words sends arrivals to random registers as a Poisson process, all at the same rate however
often a text repeats them, and the first arrival at a register names the shingle there. So two texts agree in a register
with the chance of the Jaccard similarity of their shingle sets. A text stops once no later arrival can be first.

Texts that agree in all registers of a band meet in a bucket. There each is compared with two others only, first by
signature, then exactly by the Jaccard similarity of the shingle sets. One is the bucket's leader. All buckets choose
leaders by the same order, so those of a large group mostly share theirs. The other is the next text in an order that each
bucket shuffles anew, so a text unlike the leader still meets many others of its group. Both may miss a pair among many
texts that are only somewhat alike, so texts of buckets that are still divided then meet once more wherever they share one
of their rarest shingles, which similar texts always do. Texts of the same words are one node from the start, so thousands
of copies cost no more than one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipmetrics.llm import shards as sh
from clipmetrics.llm import textarrays as ta
from clipmetrics.session import new_work_dir

SHINGLE = 5
SIMILARITY = 0.8
REGISTERS = 192
BANDS = 32
#: Pairs whose signatures agree in a smaller share of registers are not read in full (five standard deviations).
LIKELY = 0.65
#: Texts of one root that share a shingle are joined in cells of about this many.
CELL = 1000
#: 64-bit words of a text's parities: each shingle flips one bit.
PARITIES = 16
#: Links that a task works on at once.
LINKS = 1 << 20

_STEP = np.uint64(0xD1342543DE82EF95)


def shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, each one's text, and a hash of each text's whole row of words.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. A text of fewer words is one
    shingle; one without words has none, and the hash 0.
    """
    data, offsets = ta.text_bytes(texts)
    data = ta.LOWER[data]
    begins, ends = ta.words(data, offsets, ta.ALNUM)
    words = ta.word_hashes(data, begins, ends)
    first = np.searchsorted(begins, offsets)
    n = np.diff(first)
    text, place = ta.ragged(n)
    marks = np.zeros(len(n), np.uint64)
    np.add.at(marks, text, ta.combine(words, place.astype(np.uint64)))
    marks[n > 0] |= np.uint64(1)
    runs = words[: max(0, len(words) - size + 1)].copy()
    for k in range(1, size):
        runs = ta.combine(runs, words[k : k + len(runs)])
    whole = place[: len(runs)] + size <= n[text[: len(runs)]]
    short = np.flatnonzero((n > 0) & (n < size))
    return np.concatenate([runs[whole], marks[short]]), np.concatenate([text[: len(runs)][whole], short]), marks


def distinct(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hash, text."""
    key = (text.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20))
    order = np.argsort(key, kind="stable")
    _, first = ta.grouped(key[order])
    return hashes[order][first], text[order][first]


def signatures(hashes: np.ndarray, text: np.ndarray, n: int, registers: int = REGISTERS) -> np.ndarray:
    """For each of ``n`` texts the shingle whose arrival was first at each register; 0 for texts without shingles."""
    first, named = np.full(n * registers, np.inf), np.zeros(n * registers, np.uint64)
    time, live, done = np.zeros(len(hashes)), np.arange(len(hashes)), 0
    while len(live):
        more = int(np.clip(50_000 // len(live), 1, 128))  # few shingles are left: several arrivals of each at once
        number = (np.arange(done, done + more, dtype=np.uint64) * np.uint64(2) + np.uint64(1)) * _STEP
        drawn = ta.mix(hashes[live][:, None] + number)
        wait = -np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53)
        at = time[live][:, None] + np.cumsum(wait, 1)
        cell = text[live][:, None] * registers + (ta.mix(drawn) % np.uint64(registers)).astype(np.int64)
        soon = at < first[cell]
        cells, times = cell[soon], at[soon]
        np.minimum.at(first, cells, times)
        won = first[cells] == times
        named[cells[won]] = np.broadcast_to(hashes[live][:, None], at.shape)[soon][won]
        time[live], done = at[:, -1], done + more
        live = live[at[:, -1] < first.reshape(n, registers).max(1)[text[live]]]
    return named.reshape(n, registers)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, offsets = ta.text_bytes(batch.column(1))
        for a, b in ta.slices(offsets, 1 << 20):
            hashes, text, marks = shingles(batch.column(1).slice(a, b - a))
            named = signatures(*distinct(hashes, text), b - a)
            bands = named.reshape(b - a, BANDS, -1)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (b - a, BANDS))
            for k in range(bands.shape[2]):
                keys = ta.combine(keys, bands[:, :, k])
            keys = keys.view(np.int64) // BANDS * BANDS + np.arange(BANDS)
            yield pa.record_batch([
                batch.column(0).slice(a, b - a), batch.column(2).slice(a, b - a), pa.array(marks.view(np.int64)),
                pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), BANDS).cast(pa.list_(pa.int64())),
                pa.array([x.tobytes() for x in (named & np.uint64(255)).astype(np.uint8)], pa.binary()),
            ], names=["doc_id", "tag", "mark", "bands", "signature"])


def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Jaccard similarity of the shingle sets of each pair of texts."""
    out = []
    for k in range(0, len(a), 200):
        sides = []
        for texts in (a.slice(k, 200), b.slice(k, 200)):
            hashes, text, _ = shingles(texts)
            own, owner = distinct(hashes, text)
            sides.append((own, np.searchsorted(owner, np.arange(len(texts) + 1))))
        (x, at_x), (y, at_y) = sides
        for i in range(len(at_x) - 1):
            p, q = x[at_x[i] : at_x[i + 1]], y[at_y[i] : at_y[i + 1]]
            both = len(np.intersect1d(p, q, assume_unique=True))
            out.append(both / max(len(p) + len(q) - both, 1))
    return pa.array(out, pa.float64())


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task as one link from each node to the smallest that these links connect it to."""
    held = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
    if not held:
        return
    nodes, ends = np.unique(np.concatenate([x for ab in zip(*held) for x in ab]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    far = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.record_batch({"a": pa.array(nodes[root[far]]), "b": pa.array(nodes[far])})


def components(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component: node, root. ``links``: a written table of columns a and b.

    Tasks first shorten the paths within their own links. Then every round gives each node the smallest root around it,
    and follows that root's own root, so a chain shortens by half a round. Rounds are written to the shared folder.
    """
    spark = links.sparkSession

    def written(df: DataFrame) -> DataFrame:
        path = new_work_dir(spark, "components")
        df.write.parquet(path)
        return spark.read.parquet(path)

    short = written(links.select("a", "b").repartition(links.count() // LINKS + 1).mapInArrow(_shortened, "a long, b long"))
    both = short.union(short.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")))
    while True:
        around = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        step = roots.join(around, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("up"))
        above = roots.select(F.col("node").alias("up"), F.col("root").alias("top"))
        new = written(step.join(above, "up").select("node", "old", F.least("up", "top").alias("root")))
        roots = new.select("node", "root")
        if new.filter("root < old").isEmpty():
            return roots


def sharing_rare_shingles(nodes: DataFrame, similarity: float) -> DataFrame:
    """Every pair of texts of different roots that can be similar: a, b. ``nodes``: columns text, mark and root.

    All shingles have one order, the rarest first. From the first shingle that two similar texts share, each still has
    all that they share, so it stands early in both, and the shares left of both bound their similarity. Each
    text also has parity bits that each of its shingles flips one of. Two texts' bits differ in no more places than they
    have shingles that the other lacks, so this drops most other pairs as they are joined, and no similar one.
    """
    shards = sh.write_shards(nodes, "text", ["mark", "root"], "near-duplicates")
    parts = sh.parts_for(shards)

    def read(shard: sh.Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        buffers = [None, pa.py_buffer(shard.offsets.astype(np.int64)), pa.py_buffer(shard.data)]
        hashes, text = distinct(*shingles(pa.Array.from_buffers(pa.large_binary(), len(shard.rows), buffers))[:2])
        return *np.unique(hashes, return_inverse=True), text

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                own = sh.Shard.read(batch, k)
                keys, code, _ = read(own)
                yield sh.key_rows(own.number, keys, np.bincount(code, minlength=len(keys)), parts)

    def early(shard: sh.Shard, totals: np.ndarray, _: np.ndarray) -> pa.Table:
        keys, code, text = read(shard)
        order = np.lexsort((code, totals[code], text))
        # Codes follow the hashes, so shingles that are equally rare have the same order in every shard.
        code, text = code[order], text[order]
        sizes = np.bincount(text, minlength=len(shard.rows))
        size, left, n = sizes[text], np.cumsum(sizes)[text] - np.arange(len(text)), totals[code].astype(np.int64)
        stay = np.flatnonzero((n > 1) & (left >= similarity * size - 1e-6))
        bits = keys[code] >> np.uint64(32)
        parity = np.zeros((len(shard.rows), PARITIES), np.uint64)
        np.bitwise_xor.at(parity, (text, (bits >> np.uint64(6)).astype(np.int64) % PARITIES), np.uint64(1) << (bits & np.uint64(63)))
        parity = parity.view(np.int64)[text[stay]].ravel()
        mark, root = (shard.rows.field(c).to_numpy()[text[stay]] for c in ("mark", "root"))
        return pa.table({
            "shingle": keys[code[stay]].view(np.int64), "root": root, "cell": mark % (n[stay] // CELL + 1), "mark": mark, "size": size[stay],
            "rest": left[stay], "leads": left[stay] >= 2 * similarity / (1 + similarity) * size[stay] - 1e-6,
            "parity": pa.FixedSizeListArray.from_arrays(pa.array(parity), PARITIES).cast(pa.list_(pa.int64())),
        })

    def written(df: DataFrame) -> DataFrame:
        path = new_work_dir(nodes.sparkSession, "near-duplicates")
        df.write.parquet(path)
        return nodes.sparkSession.read.parquet(path)

    counted = written(sh.totals(shards.mapInArrow(send, sh.KEYS)))
    found = written(sh.with_totals(shards, counted, early, "shingle long, root long, cell long, mark long, size long, rest long, leads boolean, parity array<bigint>"))
    shared = f"{similarity / (1 + similarity)} * (size_a + size_b)"  # what similar texts of these sizes have in common, at least
    bound = f"least(rest_a, rest_b) >= {shared} - 1e-6"
    differ = " + ".join(f"bit_count(parity_a[{k}] ^ parity_b[{k}])" for k in range(PARITIES))
    alike = f"{differ} <= size_a + size_b - 2 * {shared} + 1e-6"
    # The shorter text of a pair has the shingle even earlier. Cells meet first, so texts of one root are never paired.
    # A cell of one text is compared as that text from the start; larger ones have no parities (null).
    sides, columns = {"a": found.filter("leads"), "b": found}, ("shingle", "root", "cell", "size", "rest", "parity")
    only = F.when(F.count("*") == 1, F.first("parity")).alias("parity")

    def side(k: str, table: DataFrame, *more: str) -> DataFrame:
        return table.select(*[F.col(c).alias(f"{c}_{k}") for c in (*columns, *more)])

    def members(pairs: DataFrame, k: str) -> DataFrame:
        """Pairs with the texts of their cells ``k`` instead of these cells."""
        cell = [F.col(f"{c}_{k}").alias(f"of_{c}") for c in columns[:3]]
        rest = [c for c in pairs.columns if not c.endswith(f"_{k}")]
        own = F.expr(f"of_shingle = shingle_{k} and of_root = root_{k} and of_cell = cell_{k} and {bound} and coalesce({alike}, true)")
        return pairs.select(*rest, *cell).join(side(k, sides[k], "mark"), own).drop("of_shingle", "of_root", "of_cell")

    left, right = (side(k, x.groupBy(*columns[:3]).agg(F.min("size").alias("size"), F.max("rest").alias("rest"), only)) for k, x in sides.items())
    pairs = left.join(right, F.expr(f"shingle_a = shingle_b and root_a != root_b and {bound} and coalesce({alike}, true)"))
    pairs = members(members(pairs, "a"), "b").filter("size_a <= size_b")
    return pairs.select(F.least("mark_a", "mark_b").alias("a"), F.greatest("mark_a", "mark_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicates of every text: doc_id, tag, mark, root, class_id, class_size.

    Texts are linked if the Jaccard similarity of their shingle sets is at least ``similarity``, and linked texts are of
    one class. ``class_id`` is the smallest id in the class, ``class_size`` its number of rows, ``tag`` and
    ``mark`` hashes of the text and of its words. One row for each row of ``docs``; repeated rows are copies of each other. A null or empty text, or one
    without any word, is a class of its own; so is a row with a null id if it has no copy with an id. As ids may be null
    or repeated, only ``root`` tells the classes of texts with words apart.
    """
    spark = docs.sparkSession

    def written(df: DataFrame) -> DataFrame:
        path = new_work_dir(spark, "near-duplicates")
        df.write.parquet(path)
        return spark.read.parquet(path)

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).withColumn("tag", F.xxhash64("text"))
    signed = written(rows.mapInArrow(_sign, f"doc_id {kind}, tag long, mark long, bands array<bigint>, signature binary"))
    worded = F.col("mark") != 0

    nodes = written(signed.filter(worded).groupBy("mark").agg(F.first("bands").alias("bands"), F.first("signature").alias("signature"), F.min("tag").alias("tag")))
    every = nodes.select("mark", F.explode("bands").alias("bucket"))
    buckets = written(every.join(every.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket"), "bucket"))
    met = nodes.join(buckets.select("mark").distinct(), "mark")
    texts = written(rows.select("tag", "text").join(met.select("mark", "tag"), "tag").groupBy("mark").agg(F.first("text").alias("text")))

    agree, similar, signs = _agreement(), _similarity(), nodes.select("mark", "signature")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar, first by signature, then by their shingles."""
        compared = pairs.join(signs.toDF("a", "sign_a"), "a").join(signs.toDF("b", "sign_b"), "b").filter(agree("sign_a", "sign_b") >= LIKELY)
        read = compared.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        return written(read.select("a", "b", similar("text_a", "text_b").alias("same")).filter(F.col("same") >= similarity).select("a", "b"))

    leaders = buckets.groupBy("bucket").agg(F.min_by("mark", F.xxhash64("mark")).alias("other"))
    led = buckets.join(leaders, "bucket").select("mark", "other")
    shuffled = Window.partitionBy("bucket").orderBy(F.xxhash64("mark", "bucket"), "mark")
    beside = buckets.select("mark", F.lead("mark").over(shuffled).alias("other"))
    links = verified(led.union(beside).filter("mark != other").select(F.least("mark", "other").alias("a"), F.greatest("mark", "other").alias("b")).distinct())
    roots = components(links)

    held = buckets.join(roots.withColumnRenamed("node", "mark"), "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    mixed = held.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    divided = written(held.join(mixed.select("bucket"), "bucket").select("mark", "root").distinct())
    if not divided.isEmpty():
        more = verified(sharing_rare_shingles(texts.join(divided, "mark"), similarity))
        if not more.isEmpty():
            roots = components(links.union(more))

    classed = signed.select("doc_id", "tag", "mark").join(roots.withColumnRenamed("node", "mark"), "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    classes = classed.filter(worded).groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return classed.join(classes, "root", "left").select(
        "doc_id", "tag", "mark", "root", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"))


def one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class of near-duplicates: that of the smallest id, and of repeated rows any one.

    Texts without words stay, each.
    """
    classes = near_duplicates(docs, text, doc_id, similarity).filter("mark != 0")
    stay = classes.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "tag")).alias("x")).select(
        F.col("x.doc_id").alias("_stay_id"), F.col("x.tag").alias("_stay_tag"))
    tagged = docs.withColumn("_tag", F.xxhash64(F.col(text).cast("string")))
    worded = F.coalesce(F.regexp_like(F.col(text).cast("string"), F.lit(r"[0-9A-Za-z\x80-\x{10FFFF}]")), F.lit(False))
    kept = tagged.filter(worded).join(stay, F.col(doc_id).eqNullSafe(F.col("_stay_id")) & (F.col("_tag") == F.col("_stay_tag")))
    return kept.dropDuplicates([doc_id, "_tag"]).drop("_tag", "_stay_id", "_stay_tag").unionByName(docs.filter(~worded))


def _agreement():
    @F.arrow_udf("double")
    def agree(a: pa.Array, b: pa.Array) -> pa.Array:
        if not len(a):
            return pa.array([], pa.float64())
        x, y = (np.frombuffer(b"".join(v.to_pylist()), np.uint8).reshape(len(v), -1) for v in (a, b))
        return pa.array((x == y).mean(1))

    return agree


def _similarity():
    @F.arrow_udf("double")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        return _similar(a, b)

    return similar
