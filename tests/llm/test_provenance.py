"""Resampling, manifests and licence scans against brute-force versions, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from marketlens.llm import licences, manifest, resampling

# The last columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, score int, bucket long, row int"


def _lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text or ""))


def _texts(n: int) -> list[str | None]:
    rng = random.Random(5)
    words = [a + b for a in "b c d É g l M n p 日本 7".split() for b in "a e i o u an er".split()]
    texts: list[str | None] = [None, "", " .\n", "x" * 5000 + " y", "One, one; ONE!", "É" * 70]
    while len(texts) < n:
        texts.append(rng.choice([" ", ", ", "\n"]).join(rng.choice(words) for _ in range(rng.choice([5, 19, 20, 90]))))
    return texts


def _documents(spark, texts, source=lambda i: None if i % 7 == 0 else "hot" if i % 3 else f"s{i % 5}"):
    rows = [(i, t, "en" if i % 2 else None, source(i), len(t or ""), "t", 1, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", *[None] * 7)], SCHEMA).repartition(4)


def _rows(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def _runs(text, longest):
    words = _words(text)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest,few", [(1, 10_000), (2, 10)])
def test_resampling(spark, longest, few):
    texts = _texts(400)
    target = ["ba be bi bo bu ban ber", None, "ba, 日本a"]
    s, t = [0] * 10_000, [0] * 10_000
    for counts, own in ((s, texts), (t, target)):
        for text in own:
            for run in _runs(text, longest):
                counts[zlib.crc32(run.encode()) % 10_000] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    wanted = {}
    for i, text in enumerate(texts):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(run.encode()) % 10_000] for run in _runs(text, longest))
        wanted[i] = (len(_runs(text, longest)), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i, text in enumerate(texts) if len(_words(text)) >= 20), key=lambda i: (-wanted[i][2], i))
    ranks = {i: n + 1 for n, i in enumerate(able[:10 * len(able) // 100])}
    found = _rows(resampling.resample(_documents(spark, texts), spark.createDataFrame([(x,) for x in target], "text string"),
                                      longest=longest, few=few))
    assert {i: (r.n_features, r.weight, r.score, r.rank) for i, r in found.items()} == \
        {i: (*row, ranks.get(i)) for i, row in wanted.items()}


def test_cutoff_among_equal_scores(spark):
    keys = [(i % 3, i) for i in range(500)]
    rows = spark.createDataFrame(keys, "score long, doc_id long").repartition(5)
    ordered = sorted(keys, key=lambda k: (-k[0], k[1]))
    for rank in (1, 2, 166, 167, 333, 500):
        assert resampling.cutoff(rows, rank, few=1) == ordered[rank - 1]


def test_resampling_of_nothing(spark):
    none = _documents(spark, ["a"]).where("false")
    assert resampling.resample(none, none).count() == 0
    assert _rows(resampling.resample(_documents(spark, ["a b"]), none))[0].rank is None


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of nodes, and each one's siblings, by the definition."""
    witness, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for leaf, place in enumerate(places):
            run, at = runs[place // 16], place % 16
            witness[leaf].append(("".join(run[:at]), "".join(run[at + 1:])))
        nodes, places = [_digest(*run) for run in runs], [p // 16 for p in places]
    return nodes[0], witness


@pytest.mark.parametrize("n", [1, 2, 16, 17, 256, 257, 4096, 4097, 9000])
def test_appending_gives_the_tree_of_the_definition(n):
    nodes = [_digest(str(i)) for i in range(n)]
    root, witness = _tree(nodes)
    if n <= manifest.BLOCK:
        assert manifest._append(nodes, None) == (root, witness)
        return
    parts = [manifest._append(nodes[i:i + manifest.BLOCK], manifest.LEVELS) for i in range(0, n, manifest.BLOCK)]
    top, above = manifest._append([t for t, _ in parts], None)
    assert top == root
    assert [w + above[i] for i, (_, own) in enumerate(parts) for w in own] == witness


def test_manifest(spark):
    texts = [f"Text {i}" if i % 4 else "lower" for i in range(13_000)]
    texts[5:8] = [None, "", "Ä b C " * 3000]
    documents = _documents(spark, texts)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    rows = {r.doc_id: r for r in documents.where("doc_id is not null").collect()}
    leaf = lambda r, text: _digest(*map(field, (r.doc_id, r.source, r.lang, r.n_chars, text)))
    sources = {}
    for i in sorted(rows):
        sources.setdefault(rows[i].source, []).append(i)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf(rows[i], rows[i].text) for i in ids]) for s, ids in sources.items()}
    root, upper = _tree([trees[s][0] for s in order])
    found = _rows(manifest.tamper_check(documents))
    assert set(found) == set(rows)
    for s, ids in sources.items():
        for i, own in zip(ids, trees[s][1]):
            steps, row = own + upper[order.index(s)], found[i]
            assert (row.leaf, row.subroot, row.root) == (leaf(rows[i], rows[i].text), trees[s][0], root)
            assert row.proof_sha256 == _digest(*[x for step in steps for x in step])
            text = rows[i].text
            node = leaf(rows[i], _lower(text) if text and zlib.crc32(str(i).encode()) % 5 == 0 else text)
            for before, after in steps:
                node = _digest(before, node, after)
            assert (row.folded_root, row.verified) == (node, node == root)
    assert not all(r.verified for r in found.values())


def test_manifest_of_odd_tables(spark):
    documents = _documents(spark, ["a", "b"])
    assert manifest.tamper_check(documents.where("false")).count() == 0
    repeated = documents.unionByName(documents).unionByName(documents.withColumn("text", F.lit("c")))
    rows = manifest.prove(repeated).collect()
    assert len(rows) == 6 and len({r.root for r in rows}) == 1
    alone = manifest.tamper_check(documents.where("doc_id = 1")).collect()
    assert len(alone) == 1 and alone[0].leaf == alone[0].subroot == alone[0].root
    assert alone[0].proof_sha256 == _digest()


# Licence notices made up for the test.
NOTICES = [
    None, "", "Released under the MIT License.", "under the MIT\nlicense; UNDER-THE-MIT-LICENSE!", "thunder the mit license",
    "under the mit licenses", "Apache License, Version 2.0 and CC BY-NC 4.0", "Apache License, Version 2", "apache license",
    "version 2 under the", "mit license", "É cc by nc", "x " * 9000 + "cc-by-nc", "under the mit license under the mit license",
    "// SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND CC-BY-4.0 */\ncode", "SPDX-License-Identifier:", "all rights reserved",
]


def test_licences(spark):
    found = _rows(licences.summarised(licences.scan(_documents(spark, NOTICES))))
    for i, text in enumerate(NOTICES):
        words = _words(text)
        places = [(at, label) for phrase, label in licences.BASE_PHRASES.items() for at in range(len(words))
                  if words[at:at + phrase.count(" ") + 1] == phrase.split()]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((p for p, _ in places), default=None)
        assert row.last_word == max((p for p, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    assert found[14].labels == "cc-by,gpl-3,mit" and found[14].score == 0.9
    assert found[6].score == 0.2 and found[16].labels == "all-rights-reserved"
    assert licences.scan(_documents(spark, ["a"]).where("false")).count() == 0


@pytest.mark.parametrize("expression,labels,freedom", [
    ("MIT", {"mit"}, 0.9),
    ("MIT OR GPL-3.0-only AND CC-BY-NC-4.0", {"mit", "gpl-3", "cc-by-nc"}, 0.9),
    ("(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0", {"mit", "gpl-3", "cc-by-nc"}, 0.2),
    ("gpl-2.0+ with Classpath-exception-2.0 and MIT", {"gpl-2", "mit"}, 0.7),
    ("((MIT) or (Own-1.0+", {"mit", "own-1.0"}, 0.9),
    ("MIT AND", {"mit"}, 0.9),
    ("MIT AND (", {"mit"}, 0.9),
    ("MIT */ GPL-3.0", {"mit"}, 0.9),
    ("MIT)", {"mit"}, 0.9),
])
def test_expressions(expression, labels, freedom):
    assert licences.evaluate(expression) == (labels, freedom)


@pytest.mark.parametrize("expression", ["", ")", "AND MIT", "((", "*/"])
def test_expressions_without_a_licence(expression):
    assert licences.evaluate(expression) is None
