"""The score of a text against a plain version that looks up every n-gram in dictionaries. All texts are made up for the tests."""

import math
from collections import Counter

import pytest

from clipmetrics.llm import scoring

TRAINED = ["the cat sat on the mat", "The cat sat on the hat", "a dog sat on the cat", "", "the mat", "the cat sat on the mat", "né né"]
HELD_OUT = ["the cat sat on the dog", "mat the on sat cat the", "the zebra sat", "", None, "ñandú the cat"]


def tokens(text):
    return [*(text or "").lower().split(), "\n"]


class Plain:
    """Probabilities of a word after two others, and of a byte after two others."""

    def __init__(self, texts):
        self.words, self.met, self.bytes, self.after = Counter(), Counter(), Counter(), Counter()
        for text in texts:
            own = ["\n", "\n", *tokens(text)]
            spelled = self.spelled(tokens(text))
            for grams, contexts, row in (self.words, self.met, own), (self.bytes, self.after, spelled):
                for i in range(2, len(row)):
                    for n in range(3):
                        grams[tuple(row[i - n : i + 1])] += 1
                        contexts[tuple(row[i - n : i])] += 1
        self.distinct = sum(len(gram) == 1 for gram in self.words)

    @staticmethod
    def spelled(own):
        return list(b"\n\n" + "".join(w if w == "\n" else w + " " for w in own).encode())

    def byte(self, context, b):
        shorter = self.byte(context[1:], b) if context else 1 / 256
        if not self.after[context]:
            return shorter
        kinds = sum(gram[:-1] == context for gram in self.bytes)
        return (max(self.bytes[*context, b] - scoring.DISCOUNT, 0) + scoring.DISCOUNT * kinds * shorter) / self.after[context]

    def word(self, before, w):
        """After all words ``before`` it in the text."""
        row, start = self.spelled([*before, w]), len(self.spelled(before))
        chance = math.prod(self.byte(tuple(row[i - 2 : i]), row[i]) for i in range(start, len(row)))
        back = (self.distinct + 1) / (self.met[()] + self.distinct + 1)
        context = ["\n", "\n", *before]
        for n in range(3):
            own = tuple(context[len(context) - n :])
            if n:
                back = scoring.CAUTION / (scoring.CAUTION + math.sqrt(self.met[own]))
            chance = back * chance + (1 - back) * self.words[*own, w] / max(self.met[own], 1)
        return chance


def test_walk_equals_brute_force(spark):
    rows = [(i, text, held) for i, (text, held) in enumerate([(t, False) for t in TRAINED] + [(t, True) for t in HELD_OUT])]
    got = {r.doc_id: r.score for r in scoring.score_texts(spark.createDataFrame(rows, "doc_id int, text string, held boolean"), "held").collect()}
    plain = Plain(TRAINED)
    for i, text, _ in rows:
        own = tokens(text)
        assert got[i] == pytest.approx(sum(math.log10(plain.word(own[:k], w)) for k, w in enumerate(own)), abs=1e-4)
    first = len(TRAINED)
    assert got[first] > got[first + 1] + 1  # nearly the same words, but in an order that was never seen


def test_known_words_leave_room_for_others():
    plain = Plain(TRAINED)
    known = {gram[0] for gram in plain.words if len(gram) == 1}
    for before in ([], ["the"], ["sat", "on"], ["zebra"]):
        assert 0.5 < sum(plain.word(before, w) for w in known) < 1
