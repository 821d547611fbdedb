"""Near duplicates, fingerprints, benchmark passages and licences against brute force."""

import pytest
import xxhash

from retailscope.llm import near_duplicates
from retailscope.llm.decontamination import contamination
from retailscope.llm.fingerprints import compare_edited
from retailscope.llm.licence_texts import LICENCE_TEXTS
from retailscope.llm.licenses import PHRASES, scan_licenses
from tests.llm.rows import blank_separated, documents, ids, odd_texts, plain, sentence


def brute_groups(texts: list) -> dict:
    prints = {}
    for doc_id, text in ids(texts).items():
        words = blank_separated(text)
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    return {d: (f"{prints[d]:016x}", group[d]) for d in prints}


@pytest.mark.parametrize("tree_members", [20_000, 1])
def test_near_duplicate_groups(spark, monkeypatch, tree_members):
    monkeypatch.setattr(near_duplicates, "TREE_MEMBERS", tree_members)  # at 1 every shard takes the way of large ones
    base = sentence(9, 400).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 25)]
    texts = [t for t in odd_texts() if t is None or len(t) < 60_000] + near
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == brute_groups(texts)


def test_fingerprints_follow_edits(spark):
    texts = odd_texts()
    got = {r.doc_id: r for r in compare_edited(documents(spark, texts)).collect()}
    assert set(got) == set(ids(texts))
    known = {}
    for row in got.values():
        text = ids(texts)[row.doc_id] or ""
        assert known.setdefault(text, row.fingerprint) == row.fingerprint
        assert row.n_chars == len(text)
        if len(text) > 2000 and " " in text:
            assert row.near_edited > 0.7
    for row in got.values():
        if row.doc_id % 100 == 0:
            close = [r for r in got.values() if (int(r.fingerprint, 16) ^ int(row.fingerprint, 16)).bit_count() <= 3]
            assert row.near_documents == len(close)


def test_contamination(spark):
    long, short = sentence(20, 40), "three odd wordsxyz"
    items = [(1, long), (2, short), (2, short), (3, None), (4, "..."), (None, sentence(21, 15))]
    words = long.split()
    texts = odd_texts() + [
        long, f"before {long} after", " ".join(words[5:18]), " ".join(words[5:17]), f"{sentence(22, 500)} {' '.join(words[:13])}",
        f"THREE odd, wordsxyz {sentence(23, 30)}", " ".join(words[:10] + ["inserted"] + words[10:20]), sentence(21, 15),
    ]
    windows = {}
    for item_id, text in items:
        item = plain(text)
        n = min(13, len(item))
        for i in range(len(item) - n + 1 if item else 0):
            windows.setdefault(tuple(item[i : i + n]), set()).add("" if item_id is None else str(item_id))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in contamination(documents(spark, texts), benchmark).collect()}
    for doc_id, text in ids(texts).items():
        found, hit, matched = plain(text), set(), set()
        for window, names in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    matched |= names
        row = got.pop(doc_id)
        assert (row.n_words, row.n_hit, row.item_ids) == (len(found), len(hit), sorted(matched))
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(found))
        assert row.n_near_items >= len(matched)
    assert not got
    inserted = contamination(documents(spark, texts[-2:-1]), benchmark).first()
    assert (inserted.n_hit, inserted.n_near_items) == (0, 1)  # a new word breaks the exact match only
    assert contamination(documents(spark, texts), benchmark.where("false")).where("contaminated").count() == 0


def test_licences(spark):
    texts = odd_texts() + ["cc ajccekta", "Released under the MIT License.", "the mit licence", "cc by cc by"]
    got = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    for doc_id, text in ids(texts).items():
        words, at, labels = plain(text), [], set()
        for phrase, label in PHRASES.items():
            phrase = phrase.split()
            places = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
            at += places
            labels |= {label} if places else set()
        row = got[doc_id]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(filter(None, row.labels.split(",")))
    assert "mit" in got[7 * (len(texts) - 3) + 3].labels and got[7 * (len(texts) - 2) + 3].labels == ""


def test_edited_licence_texts(spark):
    texts = []
    for text in LICENCE_TEXTS:
        words = text.split()
        del words[40], words[20:22]
        words[10:10] = ["newly", "added"]
        words[30] = "changed"
        texts.append(f"{sentence(80, 50)} {' '.join(words)} {sentence(81, 30)}")
    texts.append(" ".join(" ".join(LICENCE_TEXTS).split()[::-1]))
    docs = documents(spark, texts)
    got = [r.labels for r in scan_licenses(docs).orderBy("doc_id").collect()]
    assert all(label in found.split(",") for label, found in zip(LICENCE_TEXTS.values(), got)) and got[-1] == ""
    assert scan_licenses(docs.where("false")).count() == 0
