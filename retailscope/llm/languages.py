"""Language of texts by fusing several kinds of evidence with Bayes' rule.

A page's text, the language its markup declares, its address suffix and its
host each say something about its language.  The text's likelihood comes from
byte-trigram models of labelled documents.  How far declarations can be
trusted, and which languages hosts and suffixes tend to, is learned from the
pages themselves: a host's shares are smoothed towards its suffix's, and those
towards the whole table's.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.common import free_worker_memory, read_documents, salted_join, stored, text_rows
from retailscope.operators.joins import join_small

UNKNOWN = "und"
SLOTS = 1 << 15
# Neighbouring trigrams share characters, so each counts for a third.
TRIGRAM_WEIGHT = 1 / 3
# Strength of a suffix's shares on its hosts, and of the whole table's on suffixes, in pages.
PRIOR_PAGES = 10.0
LEAST_PROBABILITY = 0.5

# What opens a hidden part of a page, and what closes each kind.
HIDDEN = re.compile(r"<(?:(!--)|(script|style)\b)", re.I)
CLOSING = {kind: re.compile(end, re.I) for kind, end in (("!--", "-->"), ("script", r"</script\s*>"), ("style", r"</style\s*>"))}

# Numbers, keys and addresses belong to no language.
NO_WORD = re.compile(r"(?<!\S)[^\s\d@]*[\d@]\S*")


def visible_text(markup: str) -> str:
    """The page without tags, comments, scripts and styles, in one pass however broken it is.

    A part that is never closed hides nothing beyond its own tag.
    """
    parts, at, unclosed = [], 0, set()
    while (start := markup.find("<", at)) >= 0:
        parts += [markup[at:start], " "]
        end = -1
        if hidden := HIDDEN.match(markup, start):
            kind = (hidden[1] or hidden[2]).lower()
            if kind not in unclosed:
                closed = CLOSING[kind].search(markup, hidden.end())
                end = closed.end() if closed else -1
                if not closed:
                    unclosed.add(kind)
        if end < 0:
            end = markup.find(">", start) + 1
        if not end:
            at = start
            break
        at = end
    return "".join([*parts, markup[at:]])


def _trigrams(text: str | None) -> np.ndarray:
    """Slots of the lower-case byte trigrams of the text's words."""
    b = np.frombuffer(NO_WORD.sub(" ", text or "").lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(0, np.uint32)
    return (b[:-2] * np.uint32(2654435761) ^ b[1:-1] * np.uint32(2246822519) ^ b[2:] * np.uint32(3266489917)) >> np.uint32(17)


def labelled_languages(labelled: DataFrame) -> tuple[str, ...]:
    """Every language that documents are labelled with."""
    found = labelled.select(F.lower("lang").alias("lang")).distinct().collect()
    return tuple(sorted(r.lang for r in found if r.lang and r.lang != UNKNOWN))


def trigram_model(labelled: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Log-probabilities [slot, language] from all of ``labelled`` (lang, text), the last column for unknown text.

    Tasks add up counts of their own, so the driver receives at most one
    number per slot and language.  Unknown text has every trigram equally often.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_memory()
        totals = np.zeros((len(languages), SLOTS), np.int64)
        for langs, texts in text_rows(batches):
            for lang, text in zip(langs, texts):
                totals[languages.index(lang)] += np.bincount(_trigrams(text), minlength=SLOTS)
        which, slots = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(which, pa.int64()), pa.array(slots, pa.int64()), pa.array(totals[which, slots])], names=["lang", "slot", "n"]
        )

    known = labelled.select(F.lower("lang").alias("lang"), F.col("text").cast("string")).where(F.col("lang").isin(*languages))
    sums = known.mapInArrow(count, "lang long, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((SLOTS, len(languages)), 0.1)
    counts[sums["slot"].to_numpy(), sums["lang"].to_numpy()] += sums["n"].to_numpy()
    model = np.log(counts / counts.sum(axis=0))
    return np.column_stack([model, np.full(SLOTS, -np.log(SLOTS))])


def text_evidence(rows: DataFrame, model: np.ndarray, is_markup: bool) -> DataFrame:
    """Replace ``text`` in (id, text, declared, host, suffix) by p0, p1, ...

    These are each language's probabilities from the text alone, all equally
    likely before.  Text without trigrams leaves them equal.  Of markup only
    visible text counts.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    names = [f"p{i}" for i in range(model.shape[1])]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker_memory()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                logs = np.zeros((part.num_rows, len(names)))
                for i, text in enumerate(part.column("text").to_pylist()):
                    if is_markup and text:
                        text = html.unescape(visible_text(text))
                    logs[i] = shared.value[_trigrams(text)].sum(axis=0) * TRIGRAM_WEIGHT
                likely = np.exp(logs - logs.max(axis=1, keepdims=True))
                likely = np.maximum(likely / likely.sum(axis=1, keepdims=True), 1e-12)
                kept = [part.column(c) for c in ("id", "declared", "host", "suffix")]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, likely.T)], names=["id", "declared", "host", "suffix", *names])

    schema = "id long, declared string, host string, suffix string, " + ", ".join(f"{n} double" for n in names)
    return rows.mapInArrow(weigh, schema)


def fuse_evidence(evidence: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """(id, language, probability) from text, declaration, suffix and host together.

    A host's shares leave out the row they are used for, so no text counts
    twice.  A missing declaration says nothing; rows without a host share one.
    A language less likely than ``LEAST_PROBABILITY`` is given as unknown.
    """
    codes = [*languages, UNKNOWN]
    ps = [f"p{i}" for i in range(len(codes))]

    def sums(df: DataFrame, *by: str) -> DataFrame:
        return df.groupBy(*by).agg(F.sum("n").alias("n"), *[F.sum(p).alias(p) for p in ps])

    single = evidence.withColumn("n", F.lit(1.0))
    hosts = stored(sums(single, "host", "suffix"), "languages")
    suffixes = stored(sums(hosts, "suffix"), "languages")
    whole = suffixes.agg(F.sum("n").alias("n"), *[F.sum(p).alias(p) for p in ps]).first()
    if whole["n"] is None:
        return evidence.select("id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("probability"))
    suffixes = suffixes.select("suffix", *[
        ((F.col(p) + PRIOR_PAGES * whole[p] / whole["n"]) / (F.col("n") + PRIOR_PAGES)).alias(f"suffix_{p}") for p in ps
    ])
    hosts = join_small(hosts, suffixes, "suffix").select(
        "host", F.col("n").alias("host_n"), *[(F.col(p) + PRIOR_PAGES * F.col(f"suffix_{p}")).alias(f"host_{p}") for p in ps]
    )

    declared = stored(sums(single.where("declared is not null"), "declared"), "languages")
    totals = declared.agg(F.count("*").alias("n"), *[F.coalesce(F.sum(p), F.lit(0.0)).alias(p) for p in ps]).first()
    declared = declared.select("declared", *[
        ((F.col(p) + 0.5) / (totals[p] + 0.5 * totals["n"])).alias(f"declared_{p}") for p in ps
    ])
    rows = join_small(salted_join(evidence, hosts, "host"), declared, "declared", "left")

    def weight(p: str) -> Column:
        prior = (F.col(f"host_{p}") - F.col(p)) / (F.col("host_n") - 1 + PRIOR_PAGES)
        return F.col(p) * F.greatest(prior, F.lit(1e-9)) * F.coalesce(f"declared_{p}", F.lit(1.0))

    total = reduce(lambda a, b: a + b, map(weight, ps))
    chances = [F.struct((weight(p) / total).alias("probability"), F.lit(code).alias("language")) for p, code in zip(ps, codes)]
    best = F.greatest(chances[0], *chances)
    rows = rows.select("id", best.alias("best"))
    sure = F.col("best.probability") >= LEAST_PROBABILITY
    return rows.select("id", F.when(sure, F.col("best.language")).otherwise(UNKNOWN).alias("language"), "best.probability")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, with text models from the labelled documents.

    Without labelled documents every page is of unknown language.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    host = F.lower(F.regexp_extract("url", r"^[^:/?#]+://(?:[^@/?#]*@)?([^:/?#]+)", 1))
    rows = pages.select(
        F.col("page_id").cast("long").alias("id"), F.col("html").alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
        F.coalesce(host, F.lit("")).alias("host"), F.substring_index(F.coalesce(host, F.lit("")), ".", -1).alias("suffix"),
    )
    docs = read_documents(spark, data_dir)
    languages = labelled_languages(docs)
    found = fuse_evidence(stored(text_evidence(rows, trigram_model(docs, languages), is_markup=True), "languages"), languages)
    return found.withColumnRenamed("id", "page_id")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, all columns unchanged.

    ``lang`` is the declaration and ``source`` the host.  Text that no
    language model explains better than chance is rejected, as is text
    without any evidence.  If no document has a language label there is nothing
    to judge by, and all are kept.
    """
    languages = labelled_languages(docs)
    if not languages:
        return docs
    rows = docs.select(
        F.col("doc_id").cast("long").alias("id"), "text", F.lower("lang").alias("declared"),
        F.coalesce("source", F.lit("")).alias("host"), F.lit("").alias("suffix"),
    )
    found = fuse_evidence(stored(text_evidence(rows, trigram_model(docs, languages), is_markup=False), "languages"), languages)
    rejected = stored(found.where(F.col("language") == UNKNOWN).select(F.col("id").alias("doc_id")), "languages")
    return join_small(docs, rejected, "doc_id", "left_anti")
