"""Language, toxicity and text scores: held-out accuracy and exact word statistics."""

import math
import random
import time
import tracemalloc
import zlib
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from retailscope.llm import text_scores
from retailscope.llm.bit_mixing import ORDERS, SpellingModel, count_bits, fit_mixing, leans_if_new
from retailscope.llm.context_mixing import Reader, count_branches, huffman_code
from retailscope.llm.languages import NO_WORD, keep_known_languages, page_languages, visible_text
from retailscope.llm.text_scores import score_texts
from retailscope.llm.toxicity import _fit, document_toxicity, drop_toxic, score_documents, train_chain
from tests.llm.rows import blank_separated, documents, ids, odd_texts, sentence


def test_page_languages(spark, data_root):
    data = f"{data_root}/sf0.001"
    pages = spark.read.parquet(f"{data}/pages.parquet").select("page_id", F.regexp_extract("html", 'lang="(..)"', 1).alias("declared"))
    found = page_languages(spark, data).join(pages, "page_id")
    assert found.count() == pages.count()
    assert found.where("language = declared").count() >= 0.98 * pages.count()


def test_only_unexplained_texts_are_rejected(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    noise = random.Random(3)
    junk = [(10**6 + i, "".join(chr(noise.randint(0x4E00, 0x9FFF)) for _ in range(400)), None, None, 400) for i in range(3)]
    kept = keep_known_languages(docs.union(spark.createDataFrame(junk, docs.schema)))
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()))
    assert keep_known_languages(docs.where("false")).count() == 0


def test_unlabelled_documents_are_kept(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    assert keep_known_languages(docs).count() == docs.count()


def test_visible_text_of_broken_pages():
    page = "a<b>c</b><!-- x > y -->d<SCRIPT src=q>if (a<b) z</script >e<style>f</STYLE>g<i h"
    assert visible_text(page).split() == ["a", "c", "d", "e", "g", "<i", "h"]
    assert visible_text("<!-- open <b>text</b>").split() == ["text"]
    started = time.perf_counter()
    for part in ("<div ", "<script>", "<!--", "<style>x", "<"):
        visible_text(part * 100_000)
    assert not NO_WORD.search("x" * 1_000_000)
    assert time.perf_counter() - started < 2


def test_every_labelled_language_is_kept(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    # Made-up texts of Russian syllables.
    pick = random.Random(5)
    texts = [" ".join("".join(pick.choices(["ко", "на", "ть", "ста", "про", "ени"], k=3)) for _ in range(80)) for _ in range(20)]
    more = spark.createDataFrame([(10**6 + i, text, "ru", None, len(text)) for i, text in enumerate(texts)], docs.schema)
    assert keep_known_languages(docs.union(more)).where("lang = 'ru'").count() == 20


def test_toxicity_on_unseen_documents(spark):
    # Made-up texts; two invented words mark the toxic ones.
    texts = [sentence(i, 60) + (" grumblix zornak" if i % 5 == 0 else "") for i in range(400)] + odd_texts()
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 2100").select("doc_id", F.lit(0).alias("low_quality"), F.coalesce(F.col("text").contains("grumblix"), F.lit(False)).cast("int").alias("toxic"))
    scores = {r.doc_id: r.toxic >= 0.5 for r in score_documents(docs, train_chain(docs, labels)).collect()}
    assert scores == {d: "grumblix" in (t or "") for d, t in ids(texts).items()}
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 80
    assert drop_toxic(docs, labels.where("false")).count() == len(texts)


def test_rare_toxic_words_count(spark):
    # Made-up texts; each of eight invented words stands in six labelled toxic texts and one unlabelled.
    texts = [sentence(i, 60) + (f" {'abcdefgh'[i % 8] * 3}zornak" if i < 56 else "") for i in range(400)]
    docs = documents(spark, texts).withColumn("place", F.expr("(doc_id - 3) div 7"))
    labels = docs.where("place >= 8").select("doc_id", F.lit(0).alias("low_quality"), (F.col("place") < 56).cast("int").alias("toxic"))
    scores = score_documents(docs, train_chain(docs, labels)).where("toxic >= 0.5").select("doc_id").collect()
    assert {r.doc_id for r in scores} == {7 * i + 3 for i in range(56)}


def test_fitting_needs_little_memory_beside_the_occurrences():
    pick = np.random.default_rng(5)
    n, n_words, found = 2_000, 5_000, 1_500_000
    rows, words = np.sort(pick.integers(0, n, found, np.int32)), pick.integers(0, n_words, found, np.int32)
    tracemalloc.start()
    weights = _fit(rows, words, n, n_words, np.zeros((n, 0)), (np.arange(n) % 3 == 0).astype(float))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.isfinite(weights).all() and most < rows.nbytes + words.nbytes


def test_toxicity_job_scores_every_document(spark, data_root):
    data = f"{data_root}/sf0.001"
    assert document_toxicity(spark, data).count() == spark.read.parquet(f"{data}/documents.parquet").count()


def test_mixed_probabilities_of_all_texts_add_up_to_one():
    code = huffman_code([5, 1, 3, 2])
    counters = np.zeros((code.size, 2), np.int64)
    count_branches(code, np.array([0, 2, 0, 3, 1, 0, 2, 3]), np.array([0, 0, 0, 0, 1, 1, 1, 1]), counters)
    texts = list(product(range(4), repeat=4))
    found = Reader(code, counters.astype(np.float32)).log10(np.ravel(texts), np.repeat(np.arange(len(texts)), 4), np.zeros(4 * len(texts), bool), len(texts))
    assert math.isclose(sum(10**found), 1, rel_tol=1e-4)
    assert found[texts.index((0, 2, 0, 3))] > found[texts.index((2, 0, 0, 3))]


def test_long_texts_are_scored_alike_in_any_company():
    symbols = np.random.default_rng(5).zipf(1.5, 90_000) % 50
    code = huffman_code(np.bincount(symbols, minlength=50).tolist())
    counters = np.zeros((code.size, 2), np.int64)
    count_branches(code, symbols, np.zeros(len(symbols), np.int64), counters)
    reader, held_out = Reader(code, counters.astype(np.float32)), np.zeros(len(symbols), bool)
    alone = reader.log10(symbols[10:], np.zeros(len(symbols) - 10, np.int64), held_out[10:], 1)[0]
    second = reader.log10(symbols, np.repeat([0, 1], [10, len(symbols) - 10]), held_out, 2)[1]
    assert math.isclose(alone, second, rel_tol=1e-3)


def test_texts_that_have_ended_do_not_slow_down_a_long_one():
    symbols = np.random.default_rng(6).zipf(1.5, 28_000) % 50
    code = huffman_code(np.bincount(symbols, minlength=50).tolist())
    counters = np.zeros((code.size, 2), np.int64)
    count_branches(code, symbols, np.zeros(len(symbols), np.int64), counters)
    reader, owners = Reader(code, counters.astype(np.float32)), np.append(np.zeros(20_000, np.int64), 1 + np.arange(8_000) // 2)
    times = []
    for part in (slice(0, 20_000), slice(20_000, None), slice(None)):
        some = owners[part] - owners[part][0]
        started = time.process_time()
        reader.log10(symbols[part], some, np.zeros(len(some), bool), int(some[-1]) + 1)
        times.append(time.process_time() - started)
    assert times[2] < 3 * (times[0] + times[1])


def test_shuffled_words_are_less_likely(spark):
    # Made-up texts in which each word mostly decides the next.
    pick = random.Random(11)
    vocabulary = sentence(8, 60).split()

    def ordered() -> list[str]:
        at, words = pick.randrange(60), []
        for _ in range(120):
            words.append(vocabulary[at])
            at = (7 * at + 3 + pick.randrange(2)) % 60
        return words

    texts = [ordered() for _ in range(200)]
    mixed = [pick.sample(words, len(words)) for words in texts[100:]]
    rows = [" ".join(words) for words in texts + mixed]
    scores = {r.doc_id: r for r in score_texts(documents(spark, rows)).collect()}
    pairs = [(scores[7 * i + 3], scores[7 * (i + 100) + 3]) for i in range(100, 200)]
    assert all(real.score > shuffled.score for real, shuffled in pairs if real.held_out and shuffled.held_out)
    assert sum(real.score > shuffled.score for real, shuffled in pairs) > 90


def test_every_distinct_word_teaches_spelling(spark, monkeypatch):
    monkeypatch.setattr(text_scores, "LEARNED_TOGETHER", 4_000)
    words = [f"w{i * 7919}".encode() for i in range(12_000)]
    known = spark.createDataFrame([(w,) for w in words], "word binary")
    fits = text_scores.fit_spelling(known, count_bits(words))
    assert len(fits) == 3 and all(weights.shape == (32, len(ORDERS)) for weights, _ in fits)
    assert sum(right.sum() for _, right in fits) == 8 * sum(len(w) + 1 for w in words)


def test_learning_to_spell_takes_little_longer_than_spelling():
    words = [f"w{i * 7919}".encode() for i in range(40_000)]
    counters = count_bits(words)
    model = SpellingModel(counters, [])
    leans, times = leans_if_new(counters), []
    for step in (model.log10, lambda some: fit_mixing(leans, some)):
        started = time.process_time()
        step(words)
        times.append(time.process_time() - started)
    assert times[1] < 6 * times[0]


def test_text_scores_beat_word_counts(spark, data_root):
    scores = score_texts(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")).where("held_out")
    score, base = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_text_scores(spark):
    texts = odd_texts() + [sentence(i, 80) for i in range(30, 60)]
    held = {d: zlib.crc32(str(d).encode()) % 5 == 1 for d in ids(texts)}
    counts = Counter()
    for doc_id, text in ids(texts).items():
        if not held[doc_id]:
            counts.update([*blank_separated(text), None])
    total = sum(counts.values())
    got = {r.doc_id: r for r in score_texts(documents(spark, texts)).collect()}
    for doc_id, text in ids(texts).items():
        tokens, row = [*blank_separated(text), None], got.pop(doc_id)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[doc_id], len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0 and math.isfinite(row.score)
    assert not got
    assert score_texts(documents(spark, texts).where("false")).count() == 0
    only_held_out = [d for d in held if held[d]]
    alone = score_texts(documents(spark, texts).where(F.col("doc_id").isin(only_held_out))).collect()
    assert len(alone) == len(only_held_out) and all(math.isfinite(r.score) and r.train_tokens == 0 for r in alone)
