"""Find the licences that a text states, in phrases and in identifier tags.

One pass of an Aho-Corasick automaton over the words of all texts finds notice phrases and
``SPDX-License-Identifier`` tags, wherever they stand and however they are spelt or broken
into lines. The expression after a tag (``(MIT OR Apache-2.0) AND GPL-2.0 WITH ...``) is
evaluated by a shunting-yard parser.

Every notice says which licences it names and how freely it lets a text be used, from 0 to 1:
the freest choice of ``or``, the strictest part of ``and``. NULL and empty texts have no notice.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.buffers import pieces, texts_of
from marketlens.llm.terms import read_terms

# Phrases that every scan counts, as words in lower case, with the label of their licence.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# More wordings of notices.
PHRASES = {
    "mit license": "mit",
    "apache 2 0 license": "apache-2",
    "bsd 2 clause": "bsd-2",
    "bsd 3 clause": "bsd-3",
    "isc license": "isc",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu gpl v2": "gpl-2",
    "gnu gpl v3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

TAG = "spdx license identifier"

# How identifiers of tags begin, with their label; an identifier that none fits is its own label.
IDENTIFIERS = {
    "mit": "mit", "apache-2": "apache-2", "bsd-2": "bsd-2", "bsd-3": "bsd-3", "isc": "isc",
    "gpl-2": "gpl-2", "gpl-3": "gpl-3", "lgpl": "lgpl", "agpl": "agpl", "mpl": "mpl", "epl": "epl",
    "cc-by-nc": "cc-by-nc", "cc-by-nd": "cc-by-nd", "cc-by-sa": "cc-by-sa", "cc-by": "cc-by", "cc0": "cc0",
    "unlicense": "public-domain",
}

# How freely a text under a licence may be used.
FREEDOM = {
    "cc0": 1.0, "public-domain": 1.0, "mit": 0.9, "isc": 0.9, "bsd-2": 0.9, "bsd-3": 0.9, "apache-2": 0.9,
    "cc-by": 0.9, "mpl": 0.6, "epl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl-2": 0.4, "gpl-3": 0.4, "agpl": 0.3,
    "cc-by-nc": 0.2, "cc-by-nd": 0.2, "all-rights-reserved": 0.0,
}
UNKNOWN = 0.5

NOTICES = "array<struct<word: long, phrase: string, labels: array<string>, freedom: double>>"
_NOTICE = pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("labels", pa.list_(pa.string())),
                              ("freedom", pa.float64())]))

_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9.:+-]+)")
_RANK = {"or": 1, "and": 2, "with": 3}


def _licence(identifier: str) -> tuple[frozenset[str], float]:
    name = identifier.lower()
    label = next((known for start, known in IDENTIFIERS.items() if name.startswith(start)), name.rstrip("+"))
    return frozenset([label]), FREEDOM.get(label, UNKNOWN)


def _combine(operator: str, left: tuple, right: tuple) -> tuple[frozenset[str], float]:
    if operator == "with":  # an exception is no licence, and grants more than the licence does
        return left[0], (left[1] + 1) / 2
    return left[0] | right[0], (max if operator == "or" else min)(left[1], right[1])


def evaluate(expression: str) -> tuple[frozenset[str], float] | None:
    """The labels and freedom of a licence expression; ``with`` binds closest, then ``and``.

    What follows the expression is ignored, and so are an operator without its right side and
    missing brackets. None if there is no licence at the start.
    """
    values: list[tuple[frozenset[str], float]] = []
    waiting: list[str] = []

    def settle(rank: int) -> None:
        while waiting and waiting[-1] != "(" and _RANK[waiting[-1]] >= rank:
            right = values.pop()
            values.append(_combine(waiting.pop(), values.pop(), right))

    at, operand = 0, True  # whether a licence must come next
    while found := _TOKEN.match(expression, at):
        token = found[1]
        word = token.lower()
        if operand and token == "(":
            waiting.append(token)
        elif operand and token != ")" and word not in _RANK:
            values.append(_licence(token))
            operand = False
        elif not operand and word in _RANK:
            settle(_RANK[word])
            waiting.append(word)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            settle(0)
            waiting.pop()
        else:
            break
        at = found.end()
    while operand and waiting:  # nothing came after an operator, or after its opening brackets
        operand = waiting.pop() == "("
    while waiting:
        settle(0)
        if waiting:
            waiting.pop()
    return values[0] if values else None


@functools.lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *PHRASES, TAG]:
        found.add_word(f"{phrase} ", phrase)
    found.make_automaton()
    return found


def _notices(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[list[dict]]]:
    """The number of words of each text, and its notices."""
    terms = read_terms(data, offsets)
    notices: list[list[dict]] = [[] for _ in offsets[1:]]
    breaks = None  # where lines end
    for end, phrase in _automaton().iter(terms.data.tobytes().decode("latin-1")):
        start = end - len(phrase)
        word = int(np.searchsorted(terms.starts, start))
        last = word + phrase.count(" ")
        if word == len(terms.starts) or terms.starts[word] != start:
            continue  # within a word
        text = int(np.searchsorted(terms.bounds, word, "right")) - 1
        if last >= terms.bounds[text + 1]:
            continue  # goes on in the next text
        if phrase == TAG:
            if breaks is None:
                breaks = np.append(np.flatnonzero(data == 10), len(data))
            first = terms.places[last]
            line = data[first:min(offsets[text + 1], breaks[np.searchsorted(breaks, first)])]
            result = evaluate(line.tobytes().decode("latin-1").lstrip(": \t"))
            if result is None:
                continue
        else:
            label = BASE_PHRASES.get(phrase) or PHRASES[phrase]
            result = {label}, FREEDOM[label]
        notices[text].append({"word": word - int(terms.bounds[text]), "phrase": phrase,
                              "labels": sorted(result[0]), "freedom": result[1]})
    return np.diff(terms.bounds), notices


def scan(documents: DataFrame) -> DataFrame:
    """Per document: ``n_words`` and its ``notices``, each with the word it begins at (from 0),
    the phrase, the labels of its licences and its freedom."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches, "text"):
            n_words, notices = _notices(data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(notices, _NOTICE)],
                                             names=["doc_id", "n_words", "notices"])

    return texts_of(documents).mapInArrow(run, f"doc_id long, n_words long, notices {NOTICES}")


def _joined(notices: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.flatten(notices["labels"]))), ",")


def summarised(notices: DataFrame) -> DataFrame:
    """One row of counts and labels per document, from the result of ``scan``.

    ``score`` is the freedom of the strictest notice, and 0 without any: nothing then grants use.
    """
    base = F.filter("notices", lambda n: n["phrase"].isin(list(BASE_PHRASES)))
    return notices.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(base["word"]).alias("first_word"),
        F.array_max(base["word"]).alias("last_word"), _joined(base).alias("base_labels"),
        _joined(F.col("notices")).alias("labels"),
        F.coalesce(F.array_min("notices.freedom"), F.lit(0.0)).alias("score"))
