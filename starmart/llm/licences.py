"""Licence notices and licence expressions in whole texts.

One Aho-Corasick pass over a text's words finds notice phrases and identifier
tags such as `SPDX-License-Identifier:`.  What follows a tag is a licence
expression, for instance `(MIT OR GPL-2.0-only WITH Classpath-exception-2.0)`;
a shunting-yard parser evaluates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.documents import read_table
from starmart.llm.words import LOWER, NOT_ALPHANUMERIC, Texts, find_words, texts_of

#: Notices that name one licence, as words in lower case, and their labels.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices, reported beside the ones above.  Of those that start at one word, the longest counts.
MORE_NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "boost software license": "bsl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "common development and distribution license": "cddl",
    "european union public licence": "eupl",
    "server side public license": "sspl",
    "business source license": "busl",
    "sil open font license": "ofl",
    "open database license": "odbl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "released into the public domain": "public-domain",
    "creative commons zero": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
}
#: Words of the tags that a licence expression follows.
TAGS = ("spdx license identifier",)

#: Identifiers that a licence expression may name, in lower case and without `+`, `-only` and `-or-later`.
LICENCES = frozenset(
    """
    0bsd afl-3.0 agpl-1.0 agpl-3.0 apache-1.0 apache-1.1 apache-2.0 apsl-2.0 artistic-1.0 artistic-2.0 blueoak-1.0.0
    bsd-1-clause bsd-2-clause bsd-2-clause-patent bsd-3-clause bsd-3-clause-clear bsd-4-clause bsl-1.0 busl-1.1
    cc0-1.0 cddl-1.0 cddl-1.1 cecill-2.1 cpl-1.0 ecl-2.0 epl-1.0 epl-2.0 eupl-1.1 eupl-1.2 gfdl-1.1 gfdl-1.2 gfdl-1.3
    gpl-1.0 gpl-2.0 gpl-3.0 hpnd isc lgpl-2.0 lgpl-2.1 lgpl-3.0 lppl-1.3c mit mit-0 mpl-1.0 mpl-1.1 mpl-2.0 ms-pl ms-rl
    mulanpsl-2.0 ncsa odbl-1.0 ofl-1.1 openssl osl-3.0 php-3.01 postgresql psf-2.0 python-2.0 sspl-1.0 unlicense upl-1.0
    vim w3c wtfpl x11 zlib zpl-2.1
    """.split()
) | {
    f"cc-by{terms}-{version}"
    for terms in ("", "-sa", "-nd", "-nc", "-nc-sa", "-nc-nd")
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
}

#: How freely a text under a licence may be used, by the start of its label; 1 is without conditions.
OPENNESS = {
    "public-domain": 1.0,
    "cc0": 1.0,
    "unlicense": 1.0,
    "0bsd": 1.0,
    "wtfpl": 1.0,
    "mit": 0.9,
    "bsd": 0.9,
    "isc": 0.9,
    "apache": 0.9,
    "bsl": 0.9,
    "zlib": 0.9,
    "cc-by-nc": 0.2,
    "cc-by-nd": 0.2,
    "cc-by-sa": 0.5,
    "cc-by": 0.8,
    "mpl": 0.6,
    "epl": 0.6,
    "cddl": 0.6,
    "lgpl": 0.6,
    "gpl": 0.4,
    "agpl": 0.3,
    "sspl": 0.2,
    "busl": 0.2,
    "all-rights-reserved": 0.0,
}
UNKNOWN_OPENNESS = 0.5

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_VERSIONS = re.compile(r"(\+|-only|-or-later)$")
_TOKEN = re.compile(r"[ \t\f\v:\"'*/#-]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")

FINDINGS = "array<struct<label:string,first_word:bigint,openness:double,listed:boolean>>"


def openness(label: str) -> float:
    """How freely text under this licence may be used, from 0 to 1."""
    return next((value for start, value in OPENNESS.items() if label.startswith(start)), UNKNOWN_OPENNESS)


def is_licence(token: str) -> bool:
    """Whether a word in lower case is one of `LICENCES`, perhaps with later versions."""
    return _VERSIONS.sub("", token) in LICENCES


def evaluate(text: str, begin: int = 0, end: int | None = None) -> tuple[list[str], float]:
    """The licences that the licence expression at `begin` names, and how freely the text may be used.

    `OR` leaves the choice, so the freest side counts; under `AND` the strictest
    does; `WITH` adds an exception, which halves what is missing to free use.
    The expression ends where its grammar does, at the latest with its line or
    at `end`.  Words that are no known licence give no label; `([],
    UNKNOWN_OPENNESS)` if it names none.
    """
    labels: list[str] = []
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append(max(left, right) if operator == "or" else min(left, right) if operator == "and" else (1 + left) / 2)

    at, end, operand_next = begin, len(text) if end is None else end, True
    while found := _TOKEN.match(text, at, end):
        token = found[1].lower().rstrip(".:")
        if operand_next and token == "(":
            waiting.append(token)
        elif operand_next and token != ")" and token not in _PRECEDENCE:
            if is_licence(token) and (not waiting or waiting[-1] != "with"):
                labels.append(token)
            values.append(openness(token))
            operand_next = False
        elif not operand_next and token in _PRECEDENCE:
            while waiting and _PRECEDENCE.get(waiting[-1], 0) >= _PRECEDENCE[token]:
                apply()
            waiting.append(token)
            operand_next = True
        elif not operand_next and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
        at = found.end()
    while waiting:
        if waiting[-1] == "(" or len(values) < 2:
            waiting.pop()
        else:
            apply()
    return labels, values[-1] if labels else UNKNOWN_OPENNESS


def _automaton() -> ahocorasick.Automaton:
    """Matches phrases as whole words in text whose words are set apart by one blank."""
    phrases = (
        {phrase: (label, True) for phrase, label in NOTICES.items()}
        | {phrase: (label, False) for phrase, label in MORE_NOTICES.items()}
        | {phrase: (None, False) for phrase in TAGS}
    )
    automaton = ahocorasick.Automaton()
    for phrase, (label, listed) in phrases.items():
        automaton.add_word(f" {phrase} ", (len(phrase) + 1, len(phrase.split()), label, listed))
    automaton.make_automaton()
    return automaton


def _findings(raw: np.ndarray, spaced: str, automaton: ahocorasick.Automaton) -> list[dict]:
    """Licences named in one text; `spaced` has its words between single blanks."""
    found, more, tags, word, counted = [], {}, [], 0, 0
    for end, (length, size, label, listed) in automaton.iter(spaced):
        begin = end - length
        word += spaced.count(" ", counted, begin) if begin >= counted else -spaced.count(" ", begin, counted)
        counted = begin
        if listed:
            found.append((label, word, openness(label), True))
        elif label:
            more[word] = label  # a longer notice ends later and takes the place of a shorter one
        else:
            tags.append((word, word + size - 1))
    found += [(label, word, openness(label), False) for word, label in more.items()]
    if tags:
        words = find_words(Texts(raw, np.array([0, len(raw)])), NOT_ALPHANUMERIC)
        text = raw.tobytes().decode("latin-1")  # one character a byte
        # An expression reaches up to the next tag at most, so no part of a text is read twice.
        ends = [int(words.starts[first]) for first, _ in tags[1:]] + [len(text)]
        for (first, last), end in zip(tags, ends):
            labels, value = evaluate(text, int(words.ends[last]), end)
            found += [(label, first, value, False) for label in labels]
    return [dict(zip(("label", "first_word", "openness", "listed"), x)) for x in sorted(found, key=lambda x: x[1])]


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, n_words, findings) for each row of (doc_id, text)."""
    automaton = _automaton()
    plain = np.where(NOT_ALPHANUMERIC, np.uint8(0x20), LOWER)
    for batch in batches:
        data, offsets = texts_of(batch.column(1))
        counts, findings = [], []
        for begin, end in zip(offsets[:-1], offsets[1:]):
            words = plain[data[begin:end]].tobytes().split()
            counts.append(len(words))
            findings.append(_findings(data[begin:end], f" {b' '.join(words).decode()} ", automaton))
        kind = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("openness", pa.float64()), ("listed", pa.bool_())])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(findings, pa.list_(kind))], ["doc_id", "n_words", "findings"]
        )


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row, its id, its number of words and each licence named in it.

    A finding has a label, the word (from 0) at which its notice or tag starts,
    how freely the licence lets the text be used, and whether it comes from
    `NOTICES`.  Null and empty texts have no words and no findings; every row,
    repeated or without an id, gives one row.
    """
    columns = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    id_type = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(scan, f"doc_id {id_type}, n_words bigint, findings {FINDINGS}")


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of each row of `documents`, with the places of the listed notices.

    `score` is how freely the text may be used under all licences found in it;
    it is 0 where none is found.
    """
    listed = F.filter("findings", lambda x: x["listed"])
    places = F.transform(listed, lambda x: x["first_word"])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    return find_licences(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(listed).cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        joined(listed).alias("base_labels"),
        joined(F.col("findings")).alias("labels"),
        F.coalesce(F.array_min(F.transform("findings", lambda x: x["openness"])), F.lit(0.0)).alias("score"),
    )
