"""Find licence notices in texts with ordered signature rules, in SQL expressions only.

A signature is a regular expression over a text's words in lower case, one space apart. Three kinds are made from each
licence's names (an SPDX tag, a statement that something is under it, its bare name), and others are sentences of
licence texts. A text that has neither the word licence nor the keyword of a rule that does without it is not looked at
further; in the others, only the rules whose own keyword occurs are tried.

Rules run by priority. A match claims its words, so a lesser rule finds nothing inside them: "GNU Lesser General
Public License" is not also the General Public License.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Label, keyword, and names of each licence, as words; "?" follows a word that may be missing.
LICENSES = """
agpl | affero | gnu? affero general public licen[cs]e
agpl | agpl | gnu? agpl(?: ?v?3)?
lgpl | lesser | gnu? lesser general public licen[cs]e
lgpl | library | gnu? library general public licen[cs]e
lgpl | lgpl | gnu? lgpl(?: ?v?[23])?
gfdl | documentation | gnu? free documentation licen[cs]e
gfdl | gfdl | gfdl
gpl-2.0 | general | gnu? general public licen[cs]e v?(?:ersion )?2
gpl-3.0 | general | gnu? general public licen[cs]e v?(?:ersion )?3
gpl | general | gnu? general public licen[cs]e
gpl-2.0 | gpl | gnu? gpl ?v?(?:ersion )?2
gpl-3.0 | gpl | gnu? gpl ?v?(?:ersion )?3
gpl | gpl | gnu? gpl
apache-2.0 | apache | apache software? licen[cs]e v?(?:ersion )?2
apache-1.1 | apache | apache software? licen[cs]e v?(?:ersion )?1 1
apache | apache | apache software? licen[cs]e
mit | mit | mit (?:x11 )?licen[cs]e
mit | expat | expat licen[cs]e
x11 | x11 | x11 licen[cs]e
mit-0 | attribution | mit no attribution licen[cs]e
bsd-2-clause | bsd | (?:2|two) clause bsd licen[cs]e
bsd-2-clause | simplified | simplified bsd licen[cs]e
bsd-3-clause | bsd | (?:3|three) clause bsd licen[cs]e
bsd-3-clause | revised | (?:new or )?revised bsd licen[cs]e
bsd-4-clause | bsd | (?:4|four) clause bsd licen[cs]e
0bsd | zero | zero clause bsd licen[cs]e
bsd | bsd | bsd (?:style )?licen[cs]e
isc | isc | isc licen[cs]e
mpl-2.0 | mozilla | mozilla public licen[cs]e v?(?:ersion )?2
mpl-1.1 | mozilla | mozilla public licen[cs]e v?(?:ersion )?1 1
mpl | mozilla | mozilla public licen[cs]e
epl-2.0 | eclipse | eclipse public licen[cs]e v?(?:ersion )?2
epl | eclipse | eclipse public licen[cs]e
edl | eclipse | eclipse distribution licen[cs]e
cpl | common | common public licen[cs]e
ipl | ibm | ibm public licen[cs]e
cddl | cddl | cddl
cddl | common | common development and distribution licen[cs]e
eupl | european | european union public licen[cs]e
eupl | eupl | eupl
osl | open | open software licen[cs]e
afl | academic | academic free licen[cs]e
artistic-2.0 | artistic | artistic licen[cs]e v?(?:ersion )?2
artistic | artistic | (?:perl )?artistic licen[cs]e
psf | python | python software foundation licen[cs]e
python | python | python licen[cs]e
php | php | php licen[cs]e
ruby | ruby | ruby licen[cs]e
zlib | zlib | zlib (?:libpng )?licen[cs]e
libpng | libpng | libpng licen[cs]e
openssl | openssl | openssl licen[cs]e
curl | curl | curl licen[cs]e
boost | boost | boost software licen[cs]e
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
wtfpl | wtfpl | wtfpl
unlicense | unlicense | (?:the )?unlicense
postgresql | postgresql | postgresql licen[cs]e
ofl | font | (?:sil )?open font licen[cs]e
odbl | database | open (?:data commons )?(?:open )?database licen[cs]e
pddl | domain | public domain dedication and licen[cs]e
ogl | government | open government licen[cs]e
cecill | cecill | cecill(?: [abc])?(?: licen[cs]e)?
qpl | qt | qt? public licen[cs]e
sspl | server | server side public licen[cs]e
bsl | business | business source licen[cs]e
elastic | elastic | elastic licen[cs]e
commons-clause | clause | commons clause
polyform | polyform | polyform [a-z]+ licen[cs]e
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s?
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike
cc-by-nc | creative | creative commons attribution non ?commercial
cc-by-nd | creative | creative commons attribution no ?deriv(?:ative)?s?
cc-by-sa | creative | creative commons attribution share ?alike
cc-by | creative | creative commons attribution
cc0 | creative | creative commons zero
cc0 | cc0 | cc0
cc | creative | creative commons licen[cs]e
cc-by-nc-nd | cc | cc by nc nd
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc | cc | cc by nc
cc-by-nd | cc | cc by nd
cc-by-sa | cc | cc by sa
cc-by | cc | cc by
public-domain | domain | (?:in|into|to) the public domain
all-rights-reserved | reserved | all rights reserved
"""

#: Label, keyword, and a sentence that only this licence's text or notice has.
SENTENCES = """
mit | permission | permission is hereby granted free of charge to any person obtaining a copy
isc | permission | permission to use copy modify and or distribute this software for any purpose
bsd-3-clause | endorse | used to endorse or promote products derived from this software
bsd | redistribution | redistribution and use in source and binary forms
apache-2.0 | compliance | you may not use this file except in compliance with the license
agpl | affero | modify it under the terms of the gnu affero general public license
lgpl | lesser | modify it under the terms of the gnu lesser general public license
gpl | gnu | modify it under the terms of the gnu general public license
mpl | mozilla | this source code form is subject to the terms of the mozilla public license
epl | eclipse | made available under the terms of the eclipse public license
zlib | altered | altered source versions must be plainly marked as such
boost | boost | distributed under the boost software license
unlicense | unencumbered | this is free and unencumbered software released into the public domain
cc0 | waived | to the extent possible under law the author(?:s|s have| has)? waived all copyright
proprietary | confidential | proprietary and confidential
proprietary | unauthorized | unauthorized copying of this file
"""

#: How a licence's name becomes a signature: priority, then what stands before it.
FORMS = [
    (3, "spdx license identifier "),
    (2, "(?:licen[cs]ed|released|distributed|published|available|provided|covered|governed|redistributed) (?:under|by) (?:the )?(?:terms of )?(?:the )?"),
    (1, ""),
]
#: Labels and phrases that are looked for by their plain words.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

_WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_SCORES = [0.0, 0.6, 0.9, 1.0]


def rules() -> list[tuple[str, str, str, int]]:
    """Label, keyword, regular expression and priority of every signature, the first to run first."""
    def rows(table: str) -> list[list[str]]:
        return [[x.strip() for x in line.split(" | ")] for line in table.strip().splitlines()]

    made = [(label, key, f"(?<= ){sentence}(?= )", 3) for label, key, sentence in rows(SENTENCES)]
    for priority, before in FORMS:
        for label, key, name in rows(LICENSES):
            words = " ".join(name.split(" ")).replace("gnu? ", "(?:gnu )?").replace("software? ", "(?:software )?").replace("qt? ", "(?:qt )?")
            made.append((label, key, f"(?<= ){before}{words}(?= )", priority))
        if priority == 3:
            made += [(label, "spdx", f"(?<= ){before}{label.replace('-', ' ').replace('.', ' ')}(?= )", 3) for label in sorted({r[0] for r in rows(LICENSES)}, key=lambda x: (-len(x), x))]
    return made


def gate() -> str:
    """Regular expression for what every text that a signature or phrase matches has in it."""
    tables = [line.split(" | ") for line in (LICENSES + SENTENCES).splitlines() if line]
    without = {key.strip() for _, key, words in tables if "licen" not in re.sub(r"\(\?:[^()]*\)\?", "", words)}
    return f"(?i)licen[cs]e|(?<!{_WORD})(?:{'|'.join(sorted(without))})"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once."""
    return F.transform(F.array(value), then)[0]


def _phrase(words: str) -> str:
    return words.replace(" ", _GAP + "+")


def detections(text: Column) -> Column:
    """Column of the licence notices in each whole text.

    ``n_words``: its words, runs of letters, digits and non-ASCII characters. ``n_base``, ``first_word``, ``last_word``:
    how often a phrase of ``PHRASES`` stands in it, and the words (from 0) where the first and the last begin, else
    null. ``base_labels``: the phrases' labels. ``labels``: these and those of all signatures that matched, sorted.
    ``score``: 1 for a licence's own text or tag, less for a mention, 0 for none.

    A null or empty text has 0 words and no label. Equal texts have equal results, however often they repeat.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    base = {label: f"(?i)(?<!{_WORD}){_phrase(phrase)}(?!{_WORD})" for label, phrase in PHRASES.items()}
    every = "|".join(_phrase(p) for p in PHRASES.values())
    made = rules()
    keywords = "|".join(sorted({key for _, key, _, _ in made}, key=lambda k: (-len(k), k)))
    table = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("key"), F.lit(c).alias("sign"), F.lit(d).alias("priority")) for a, b, c, d in made])
    empty = F.array().cast("array<string>")

    def count(part: Column) -> Column:
        return F.regexp_count(part, F.lit(_WORD + "+")).cast("long")

    def signatures(words: Column) -> Column:
        found = F.array_distinct(F.regexp_extract_all(words, F.lit(f"(?<= )(?:{keywords})(?=v?[0-9]* )"), 0))  # also "gplv2"
        start = F.struct(words.alias("rest"), empty.alias("labels"), F.lit(0).alias("priority"))
        return _let(found, lambda keys: F.aggregate(
            F.filter(table, lambda r: F.array_contains(keys, r["key"])), start,
            lambda done, r: F.when(F.regexp_like(done["rest"], r["sign"]), F.struct(
                F.regexp_replace(done["rest"], r["sign"], F.lit("\u0001")).alias("rest"),
                F.array_union(done["labels"], F.array(r["label"])).alias("labels"), F.greatest(done["priority"], r["priority"]).alias("priority"),
            )).otherwise(done),
        ))

    gated = F.regexp_like(text, F.lit(gate()))
    marks = F.when(gated, F.split(F.concat(F.lit(" "), text), f"(?i)(?<!{_WORD})(?=(?:{every})(?!{_WORD}))")).otherwise(F.array(F.lit("")))
    named = F.when(gated, F.filter(F.array(*[F.when(F.regexp_like(text, F.lit(p)), F.lit(label)) for label, p in base.items()]), lambda x: x.isNotNull())).otherwise(empty)
    plain = F.lower(F.concat(F.lit(" "), F.regexp_replace(text, _GAP + "+", " "), F.lit(" ")))
    none = F.struct(F.lit("").alias("rest"), empty.alias("labels"), F.lit(0).alias("priority"))
    signed = F.when(gated, _let(plain, signatures)).otherwise(none)
    seen = F.struct(count(text).alias("n"), marks.alias("marks"), F.array_sort(named).alias("base"), signed.alias("signed"))
    return _let(seen, lambda x: F.struct(
        x["n"].alias("n_words"), (F.size(x["marks"]) - 1).cast("long").alias("n_base"),
        F.when(F.size(x["marks"]) > 1, count(x["marks"][0])).alias("first_word"),
        F.when(F.size(x["marks"]) > 1, x["n"] - count(F.element_at(x["marks"], -1))).alias("last_word"),
        x["base"].alias("base_labels"), F.array_sort(F.array_union(x["base"], x["signed"]["labels"])).alias("labels"),
        F.greatest(F.element_at(F.array(*map(F.lit, _SCORES)), x["signed"]["priority"] + 1), F.when(F.size(x["base"]) > 0, 0.5).otherwise(0.0)).alias("score"),
    ))
