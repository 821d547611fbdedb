"""Removal of passages of earlier documents against a search of all strings."""

import numpy as np
import pytest

from retailscope.llm import repeated_passages
from retailscope.llm.repeated_passages import are_marked, drop_repeated_passages, marked_keys, shared_prefixes, sorted_suffixes, string_keys
from tests.llm.rows import documents, odd_texts, sentence


def brute(docs: list[tuple]) -> list[tuple]:
    first: dict[bytes, int] = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(first.get(data[i : i + 50], doc_id), doc_id)
    out = []
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 50, bool)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < doc_id:
                gone[i : i + 50] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([0], gone[: len(data)], [0]))))
        kept = bytes(b for b, g in zip(data, gone.tolist()) if not g)
        out.append((doc_id, len(data), list(zip(edges[::2].tolist(), edges[1::2].tolist())), kept))
    return sorted(out)


def texts() -> list:
    shared, notice = sentence(50, 60), "é" * 10 + sentence(51, 12)
    made = [sentence(60 + i, 20 + 5 * i) for i in range(8)]
    parts = [f"{a} {shared[i : i + 150]} {b}" for i, (a, b) in enumerate(zip(made, made[::-1]))]
    return [t for t in odd_texts() if t is None or len(t) < 60_000] + parts + [f"{notice}\n{m}\n{notice}" for m in made] + [
        shared[:49], shared[:50], "=" * 300, "x" + "=" * 120 + "y", "ab" * 200, "\0" * 60, "\0" * 61, made[0] + made[0],
    ]


@pytest.mark.parametrize("limits", [{}, {"BROADCAST_KEYS": 0}, {"COMMON_SEGMENTS": 2, "KNOWN_SEGMENTS": 9, "BLOCK_BYTES": 100, "SORTED_BYTES": 3000}])
def test_repeats_match_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(repeated_passages, name, value)
    docs = documents(spark, texts())
    got = [(r.doc_id, r.n_bytes, [(s.start, s.stop) for s in r.removed], bytes(r.kept)) for r in drop_repeated_passages(docs).collect()]
    expected = brute([(r.doc_id, r.text) for r in docs.collect()])
    assert sum(bool(r[2]) for r in expected) > 15
    assert sorted(got) == expected


def test_table_of_repeated_keys_is_small_and_misses_none(spark, monkeypatch):
    keys, others = np.random.default_rng(3).integers(0, 2**63, (2, 20_000), np.uint64)
    repeated = spark.createDataFrame([(k,) for k in keys.view(np.int64).tolist()], "key long")
    table = marked_keys(repeated, len(keys))
    assert table.nbytes <= 4 * len(keys)
    assert are_marked(table, keys).all() and are_marked(table, others).mean() < 0.03
    monkeypatch.setattr(repeated_passages, "TABLE_BITS", 16)
    table = marked_keys(repeated, len(keys))
    assert table.nbytes == 2**13 and are_marked(table, keys).all()


def test_equal_ids_and_empty_tables(spark):
    text = sentence(70, 40)
    docs = spark.createDataFrame([(1, text), (1, text), (1, text + " more"), (None, text), (2, None)], "doc_id long, text string")
    kept = sorted(((r.doc_id or 9, bytes(r.kept).decode()) for r in drop_repeated_passages(docs).collect()))
    assert kept == [(1, text), (1, text), (1, text + " more"), (2, ""), (9, "")]
    assert drop_repeated_passages(docs.where("false")).count() == 0


def test_suffixes_and_shared_prefixes():
    text = np.frombuffer(b"abracadabraabracadabra" * 3 + b"xyzabra" * 5, np.uint8)
    around = bytes(text) * 3
    for length in (3, 9, 20):
        order = sorted_suffixes(text, length)
        strings = [around[i : i + length] for i in order]
        assert strings == sorted(strings)
        assert sorted(order.tolist()) == list(range(len(text)))
        assert shared_prefixes(text, order, length).tolist() == [i == 0 or s != strings[i - 1] for i, s in enumerate(strings)]


def test_keys_depend_on_the_string_alone():
    text = sentence(71, 80).encode()
    keys = string_keys(np.frombuffer(text, np.uint8), 50, 18)
    assert len(keys) == len(text) - 49
    assert all(string_keys(np.frombuffer(text[i : i + 50], np.uint8), 50, 18)[0] == keys[i] for i in range(0, len(keys), 7))
