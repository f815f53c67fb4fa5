"""The text operators against brute-force versions, exact round trips and held-out texts, on small made-up rows.

Every table has a null, an empty, a very short, a repeated and a long text, and columns named like the results.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipmetrics.llm import chat, decontaminate, language, licenses, minhash, packing, pages, repeats, scoring, syncmers
from clipmetrics.llm.page_samples import labelled_pages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, n_words long, spans string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return WORD.findall(lower(text))


def prose(seed, n, syllables="ba de fi go lu ma ne ri so tu"):
    draw = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(draw.choice(parts) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def rows():
    base, shared = prose(1, 300), prose(2, 60)
    edited = base.split()
    edited[150] = "changed"
    texts = [
        base, " ".join(edited), base, base, None, "", "x", "...", f"{prose(3, 80)} {shared} {prose(4, 50)}", f"Été {shared}",
        prose(5, 3000), "ab" * 400, f"{prose(6, 9)} under the MIT License. {prose(7, 9)} Apache-License", shared[:199], "naïve\x00 text\ttabs",
    ]
    return [(None if i == 3 else i, t, None, 7, "own") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_repeated_strings_equal_brute_force(docs, rows):
    raw = [(t or "").encode() for _, t, *_ in rows]
    seen = Counter(b[k : k + 200] for b in raw for k in range(len(b) - 199))
    want = Counter()
    for b in raw:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        want[len(b), int(gone.sum()), int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")] += 1
    got = repeats.remove_repeats(docs).collect()
    assert Counter((r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256, r.kept) for r in got) == want


def test_suffix_array_and_common_prefixes():
    for seed in range(60):
        draw = np.random.default_rng(seed)
        data = draw.integers(97, 97 + draw.integers(1, 4), draw.integers(1, 200)).astype(np.uint8)
        text = data.tobytes()
        order = sorted(range(len(text)), key=lambda i: text[i:])
        assert repeats.suffix_array(data).tolist() == order
        common = [0] + [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])]
        assert repeats.common_prefixes(data, np.array(order)).tolist() == common


def test_near_duplicates(docs, rows):
    got = {r.doc_id: (r.class_id, r.class_size) for r in minhash.near_duplicates(docs).collect()}
    assert got[0] == got[1] == got[2] == got[None] == (0, 4)
    assert all(got[i] == (i, 1) for i in range(4, len(rows)))
    kept = minhash.one_of_each(docs).collect()
    assert sorted(r.doc_id for r in kept) == [0, *range(4, len(rows))] and kept[0].asDict().keys() == set(docs.columns)


def test_unlike_texts_with_null_or_repeated_ids_stay(spark):
    texts = [(None, prose(21, 40)), (None, prose(22, 40)), (5, prose(23, 40)), (5, prose(24, 40)), (6, prose(24, 40))]
    kept = minhash.one_of_each(spark.createDataFrame(texts, "doc_id int, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(t for _, t in texts[:4])


def test_signature_estimates_similarity():
    shared, own = np.arange(1, 801, dtype=np.uint64), [np.arange(k, k + 100, dtype=np.uint64) for k in (10_000, 20_000)]
    a, b = (minhash.signatures(*minhash.distinct(repeats.ta.mix(np.concatenate([shared, x])), np.zeros(900, np.int64)), 1)[0] for x in own)
    assert abs((a == b).mean() - 0.8) < 0.12


def test_near_duplicates_among_texts_of_one_template(spark):
    # The two alike have only the template in common, so they meet only in buckets that hold many others.
    template = prose(14, 200)
    df = spark.createDataFrame([(k, f"{template} {prose(100 + k, 15 if k < 2 else 42)}") for k in range(800)], "doc_id int, text string")
    got = {r.doc_id: (r.class_id, r.class_size) for r in minhash.near_duplicates(df).collect()}
    assert got == {k: (0, 2) if k < 2 else (k, 1) for k in range(800)}


def test_near_duplicates_of_which_one_repeats_a_line(spark):
    shared, line = prose(11, 44), prose(12, 8)
    df = spark.createDataFrame([(1, f"{shared} {line}"), (2, shared + f" {line}" * 400), (3, prose(13, 100))], "doc_id int, text string")
    assert {r.doc_id: r.class_id for r in minhash.near_duplicates(df).collect()} == {1: 1, 2: 1, 3: 3}


def test_languages_on_held_out_texts(spark):
    kinds = {"xx": "ba de fi go lu ma", "yy": "sch ung heit ein der keit", "zz": "eau oux ique tion ment les"}
    made = [(lang, prose(k, 40, s), k) for lang, s in kinds.items() for k in range(30)]
    df = spark.createDataFrame(made + [(None, "ba de", 1), ("xx", None, 2), (None, "123 ...", 1), ("yy", "", 1)], "lang string, text string, k int")
    book = language.train(df.filter("k % 3 != 1"))
    got = df.select("*", language.language(F.col("text"), book).alias("r")).filter("k % 3 = 1").collect()
    assert all(r.r.lang == r.lang and 0 <= r.r.score <= 1 for r in got if r.lang and r.text)
    assert all(r.r.lang == "und" and r.r.score == 0 for r in got if not re.search("[a-z]", r.text or ""))
    nothing = language.train(df.limit(0))
    assert {r.r.lang for r in df.select(language.language(F.col("text"), nothing).alias("r")).collect()} == {"und"}


def test_licences(docs, rows):
    got = {r.doc_id: r.r for r in docs.select("doc_id", licenses.detections(F.col("text")).alias("r")).collect()}
    for i, text, *_ in rows:
        assert got[i].n_words == len(words(text))
    own = got[12]
    assert (own.n_base, own.first_word, own.last_word, own.base_labels) == (2, 11, 22, ["apache", "mit"])
    assert got[4].n_base == 0 and got[4].first_word is None and got[4].labels == []


@pytest.mark.parametrize("text, labels", [
    ("GNU Lesser General Public License", ["gpl", "lgpl"]),  # the plain phrase stays beside the signature's label
    ("SPDX-License-Identifier: MPL-2.0", ["mpl-2.0"]), ("released under the BSD license", ["bsd"]), ("a summit licensed by permit", []),
])
def test_licence_signatures(spark, text, labels):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(licenses.detections(F.col("t"))["labels"]).first()[0] == labels


def test_every_licence_signature_finds_its_own_words(spark):
    made = []
    for label, _, sign, _ in licenses.rules():
        text = sign.replace("(?<= )", "").replace("(?= )", "").replace("[a-z]+", "shield")
        while "(?:" in text:
            text = re.sub(r"\(\?:([^()|]*)(?:\|[^()]*)?\)\??", r"\1", text)
        text = re.sub(r"\[(.)[^]]*\]", r"\1", text).replace("?", "")
        assert re.search(sign, f" {text} ")
        made.append((label, text))
    made += [("eupl", "Released under the EUPL"), ("gpl-2.0", "GPLv2"), ("cc0", "To the extent possible under law, the author has waived all copyright")]
    got = spark.createDataFrame(made, "label string, t string").select("label", "t", licenses.detections(F.col("t"))["labels"].alias("found")).collect()
    assert [(r.label, r.t, r.found) for r in got if r.label not in r.found] == []


@pytest.mark.parametrize("block", [1_000_000, 20])
def test_benchmark_passages_equal_brute_force(spark, docs, rows, block):
    passage = rows[8][1].split()
    items = [(1, " ".join(passage[85:110])), (2, "x"), (3, None), (4, "..."), (5, prose(99, 30)), (10, " ".join(passage[90:101]).upper())]
    found = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id int, text string"), block_words=block)
    got = {r.doc_id: r.contamination for r in found.collect()}
    for i, text, *_ in rows:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            w = words(item)
            n = min(10, len(w))
            for k in range(len(w) - n + 1 if w else 0):
                at = [j for j in range(len(own) - n + 1) if own[j : j + n] == w[k : k + n]]
                hit.update(x for j in at for x in range(j, j + n))
                names |= {str(name)} if at else set()
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(own), len(hit), sorted(names))


def test_proximity_matches(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    df = spark.createDataFrame([(1, "beta alpha gamma delta epsilon and zeta eta theta iota kappa"), (2, "alpha " * 30)], "doc_id int, text string")
    got = decontaminate.contamination(df, spark.createDataFrame([(7, item)], "item_id int, text string")).orderBy("doc_id").collect()
    assert [(r.contamination["items"], r.contamination.near_items) for r in got] == [([], ["7"]), ([], [])]


def test_proximity_match_in_first_words_after_a_text_with_the_same_word(spark):
    df = spark.createDataFrame([(1, "so alpha"), (2, "beta alpha gamma delta epsilon and zeta eta theta iota kappa")], "doc_id int, text string").coalesce(1)
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    got = decontaminate.contamination(df, spark.createDataFrame([(7, item)], "item_id int, text string")).orderBy("doc_id").collect()
    assert [r.contamination.near_items for r in got] == [[], ["7"]]


def test_scores(spark, docs, rows):
    held = docs.withColumn("held", F.col("doc_id") % 4 == 1)
    got = {r.doc_id: r for r in scoring.score_texts(held, "held").collect()}
    tokens = {i: [w for w in re.split(r"[\x20\x09-\x0D]+", lower(t)) if w] + [None] for i, t, *_ in rows}
    seen = Counter(w for i, t in tokens.items() if i is None or i % 4 != 1 for w in t)
    n, v = sum(seen.values()), len(seen)
    for i, own in tokens.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in own))
        assert r.score < 0 and math.isfinite(r.score)


def test_automaton_is_a_distribution():
    codes = np.unique(scoring.gram_codes(*scoring.spelled(np.frombuffer(prose(1, 200).encode(), np.uint8), np.array([0, len(prose(1, 200))]))[:2]), return_counts=True)
    levels = {}
    for kind, shift in (("gram", 0), ("context", 8)):
        levels[kind] = []
        for d in range(1 - (shift > 0), scoring.ORDER + (shift == 0)):
            own, at = np.unique((codes[0].astype(np.int64) >> shift) & (1 << 8 * d) - 1, return_inverse=True)
            levels[kind].append((own, np.bincount(at, codes[1]).astype(float)))
    model = scoring.Automaton.build(levels["gram"], levels["context"])
    chance = 10.0 ** model.weight
    unseen = 256 - (chance.shape[1] - 1)
    assert np.allclose(chance[:, :-1].sum(1) + unseen * chance[:, -1], 1, atol=1e-4)


def test_packing_holds_every_token(docs, rows, tokenizer):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(tokenizer)
    want = Counter()
    for i, text, *_ in rows:
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), 256)):
            part = ids[at : at + 256]
            want[i, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    got = packing.pack(docs, tokenizer, capacity=256).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and len(filled) <= -(-sum(filled.values()) // 256) + 1
    assert packing.pack(docs.limit(0), tokenizer).collect() == []


def test_main_text():
    model = pages.ContentModel(labelled_pages())
    page = """<html><body><nav><a href=/>Home</a></nav><div class="cookie-notice">Accept?</div><article><h1>Title</h1><p>One &amp;
        <b>two<br>three</b><p>x<aside>Elsewhere</aside><script>no()</script><section class=comments><p>Great article!</p></section></article>
        <footer>&copy; us</footer>"""
    assert model.extract(page) == "Title\nOne & two three\nx"
    assert model.extract(None) == model.extract("") == model.extract("<p") == ""


@pytest.mark.parametrize("part, text", [
    ('<svg class="icon" aria-label="a > b"/>', ""), ("<svg><title/><path d=''/></svg>", ""), ("<svg><g><text>no</text></g></svg>", ""),
    ("<datalist id=d><option value=a>A<option value=b>B</datalist>", ""), ("<select><option>A<option>B</select>", ""),
    ("<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p>", "\nIf x=2 holds."),
])
def test_main_text_goes_on_after_silent_elements(part, text):
    page = f"<body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>First words.</p>{part}<p>Last words.</p></article></body>"
    assert pages.ContentModel(labelled_pages()).extract(page) == f"Title\nFirst words.{text}\nLast words."


def test_chat_windows_read_back(spark, tokenizer):
    # Made-up turns, some with the template's own control strings.
    said = ["You help.", "<|end|> \\ hi", "a\\<|user|>", None, prose(1, 40), "", prose(2, 40), "bye", prose(3, 90)]
    turns = [(1, k, "system" if k == 0 else ("assistant" if k % 2 == 0 else "user"), t) for k, t in enumerate(said)] + [(None, 0, None, "x|>"), (2, 0, "assistant", "ok"), (2, 0, "assistant", "ok")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    windows = chat.format_windows(df, tokenizer, budget=150, history=60)
    assert windows.filter("conv_id = 1").count() > 1
    assert all(r.text.startswith("<|system|>You help.") for r in windows.filter("conv_id = 1").collect())
    got = {r.conv_id: r for r in chat.digests(windows).collect()}
    for key in (1, None, 2):
        own = [(r or "", t or "") for c, _, r, t in turns if c == key]
        targets = "".join(t for r, t in own if r == "assistant")
        assert got[key].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[key].n_turns, got[key].loss_chars, got[key].loss_sha256) == (len(own), len(targets), hashlib.sha256(targets.encode()).hexdigest())


def test_fingerprints(docs, rows):
    got = {r.doc_id: r for r in docs.select("doc_id", syncmers.sketch(F.col("text")).alias("s")).withColumn("f", syncmers.fingerprint(F.col("s"))).collect()}
    assert got[0].f == got[2].f == got[None].f and got[4].f == got[5].f and got[0].f != got[10].f
    pairs = docs.sparkSession.createDataFrame([(got[a].s, got[b].s) for a, b in ((0, 2), (0, 1), (0, 10), (4, 5))], "a array<long>, b array<long>")
    same, near, far, empty = (r[0] for r in pairs.select(syncmers.likeness(F.col("a"), F.col("b"))).collect())
    assert same == empty == 1 and 0.8 < near < 1 and far < 0.1
    places = docs.filter("doc_id = 0").select(syncmers.anchors(F.col("text"))).first()[0]
    assert len(places) > 0.3 * 300 and max(b.place - a.place for a, b in zip(places, places[1:])) <= syncmers.SIZE


def test_empty_tables(spark, docs, tokenizer):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id int, text string")
    assert repeats.remove_repeats(none).count() == minhash.near_duplicates(none).count() == decontaminate.contamination(none, items).count() == 0
    assert scoring.score_texts(none.withColumn("h", F.lit(True)), "h").count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.digests(chat.format_windows(turns, tokenizer)).count() == 0
