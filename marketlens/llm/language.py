"""The language of web pages, from all the evidence a page gives.

Bayes' rule combines the likelihood of the text under each language, the language that the
markup declares, and a prior from the page's address. The prior comes from the other pages:
the languages found on a host are smoothed by those of its domain, these by those of the
address suffix, and these by those of all pages.

The text likelihoods are learned from documents of known language, from about equally many of
each common language and from all of a rare one. A NULL or empty page is judged by its address
alone; a NULL address counts as one host.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.buffers import pieces, stored

SAMPLE = 10_000  # documents to learn a language from, about; all if it has no more
BITS = 15  # of the table of byte trigrams
WEIGHT = 0.3  # of a trigram's evidence, as neighbours overlap
MOST_TRIGRAMS = 300.0  # a text counts as at most so many
DECLARED = 0.9  # how often a declared language is right
STRENGTH = 5.0  # pages that the next wider level counts for
_MARKUP = re.compile(r"<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^>]*>|&\w+;|[#$%&*|]+", re.S | re.I)
_DECLARED = re.compile(r"<html[^>]*?\slang\s*=\s*[\"']?([A-Za-z]+)", re.I)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The table slot of the trigram at every byte but the last two; A-Z count as a-z."""
    x = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    return ((x[:-2] * 65599 + x[1:-1] * 2654435 + x[2:] * 97) * np.uint32(2654435761) >> np.uint32(32 - BITS)).astype(np.int64)


def learn(documents: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """The languages and, per trigram and language, the log likelihood."""
    known = documents.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("documents"))  # one row per language
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / F.lit(2.0 ** 53)  # from 0 to below 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches, "text"):
            slots = _trigrams(data) if len(data) > 2 else np.zeros(0, np.int64)
            names = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(names):
                total = np.zeros(1 << BITS, np.int64)
                for i in np.flatnonzero(names == lang):
                    total += np.bincount(slots[offsets[i]:max(offsets[i], offsets[i + 1] - 2)], minlength=1 << BITS)
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen),
                                                  pa.array(total[seen])], names=["lang", "slot", "n"])

    counts = (known.join(F.broadcast(sizes), "lang").where(place * F.col("documents") < sample)
              .mapInArrow(count, "lang string, slot long, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        raise ValueError("documents of known language are needed")
    languages = sorted(counts["lang"].unique())
    table = np.full((1 << BITS, len(languages)), 0.5)
    np.add.at(table, (counts["slot"].to_numpy(), np.searchsorted(languages, counts["lang"])), counts["n"])
    return languages, np.log(table / table.sum(0)).astype(np.float32)


def _evidence(languages: list[str], table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in pieces(batches, "html"):
            rows, declared = [], []
            for html in batch.column("html").to_pylist():
                html = html or ""
                found = _DECLARED.search(html)
                declared.append(found.group(1).lower() if found else None)
                text = np.frombuffer(_MARKUP.sub(" ", html).encode(), np.uint8)
                score = np.zeros(len(languages))
                if len(text) > 2:
                    slots = _trigrams(text)
                    score = table[slots].mean(0, dtype=float) * min(len(slots), MOST_TRIGRAMS) * WEIGHT
                if declared[-1] in languages and len(languages) > 1:
                    right = np.array([name == declared[-1] for name in languages])
                    score += np.log(np.where(right, DECLARED, (1 - DECLARED) / (len(languages) - 1)))
                rows.append(np.exp(score - score.max()) / np.exp(score - score.max()).sum())
            each = np.array(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), pc.fill_null(batch.column("host"), ""), pa.array(declared, pa.string()),
                 *(pa.array(np.maximum(column, 1e-9)) for column in each.T)],
                names=["page_id", "host", "declared", *(f"p{i}" for i in range(len(languages)))])
    return run


def identify(pages: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """Per page: page_id, lang, its probability and the declared language."""
    own = [f"p{i}" for i in range(len(languages))]
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    found = stored(pages.where("page_id is not null").select("page_id", "html", host.alias("host")).mapInArrow(
        _evidence(languages, table), "page_id long, host string, declared string, "
        + ", ".join(f"{p} double" for p in own)), "evidence")

    hosts = (found.groupBy("host").agg(F.count("*").alias("n"), *(F.sum(p).alias(p) for p in own))
             .withColumn("domain", F.substring_index("host", ".", -2))
             .withColumn("suffix", F.substring_index("host", ".", -1)))

    def level(key: str, prior: list) -> list:
        """Shares of a level, smoothed by those of the wider one."""
        total = F.col(f"{key}_n")
        return [(F.col(f"{key}_{p}") + STRENGTH * wider) / (total + STRENGTH) for p, wider in zip(own, prior)]

    def sums(key: str) -> list:
        return [F.sum(c).alias(f"{key}_{c}") for c in ("n", *own)]

    joined = (hosts.join(hosts.groupBy("domain").agg(*sums("domain")), "domain")
              .join(hosts.groupBy("suffix").agg(*sums("suffix")), "suffix")
              .crossJoin(hosts.agg(*sums("all"))))  # one row
    prior = level("domain", level("suffix", level("all", [F.lit(1 / len(own))] * len(own))))
    priors = joined.select("host", F.col("n").alias("host_n"), *(F.col(p).alias(f"host_{p}") for p in own),
                           *(x.alias(f"wide_{p}") for p, x in zip(own, prior)))
    # A page's own evidence is taken out of its host's, so that it doesn't count twice.
    weights = [F.col(p) * (F.greatest(F.col(f"host_{p}") - F.col(p), F.lit(0.0)) + STRENGTH * F.col(f"wide_{p}"))
               for p in own]
    ranked = F.array_max(F.array(*(F.struct(w.alias("weight"), F.lit(name).alias("lang"))
                                   for w, name in zip(weights, languages))))
    total = sum(weights[1:], weights[0])
    return (found.join(priors, "host").select("page_id", ranked.alias("best"), total.alias("total"), "declared")
            .select("page_id", F.col("best.lang").alias("lang"),
                    (F.col("best.weight") / F.col("total")).alias("probability"), "declared"))
