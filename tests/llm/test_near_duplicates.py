"""Classes of near-duplicates against all pairs, on made-up texts of which many are somewhat alike."""

import random
from collections import defaultdict

from clipmetrics.llm import minhash


def shingles(text):
    words = text.lower().split()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def test_classes_equal_all_pairs(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    template, texts = [word() for _ in range(120)], []
    for changed in (1, 2, 3, 4, 6, 10) * 25:  # runs of new words: similarities from 0.3 to 0.95 within one template
        own = list(template)
        for at in draw.sample(range(0, 120, 8), changed):
            own[at] = word()
        texts.append(" ".join(own))
    texts += [" ".join(word() for _ in range(60)) for _ in range(40)]
    texts += [texts[3].upper(), texts[160] + " more words"]
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    links = 0
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links, root[top(a)] = links + 1, top(b)
    want = defaultdict(set)
    for k in range(len(texts)):
        want[top(k)].add(k)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = defaultdict(set)
    for r in minhash.near_duplicates(docs).collect():
        got[r.class_id].add(r.doc_id)
    assert links > 100 and len(want) > 60
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_large_group_is_mostly_linked_before_the_exact_search(spark, monkeypatch):
    """Made-up copies of one text, most of which are similar only to the few with fewer changed words."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    template, texts = [word() for _ in range(200)], []
    for changed in (1, 2, 3, 3, 3, 3, 3, 3) * 50:
        own = list(template)
        for at in draw.sample(range(4, 196, 5), changed):
            own[at] = word()
        texts.append(" ".join(own))
    left, search = [], minhash.sharing_rare_shingles

    def counted(nodes, similarity):
        left.append(nodes.select("root").distinct().count())
        return search(nodes, similarity)

    monkeypatch.setattr(minhash, "sharing_rare_shingles", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert minhash.near_duplicates(docs).select("class_id").distinct().count() == 1
    assert sum(left) < 5
