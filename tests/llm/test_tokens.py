"""Token files, counts and packed sequences against the tokenizer's own output on whole texts."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from retailscope.llm.common import tokenizer_path
from retailscope.llm.packing import hilbert_numbers, pack_documents
from retailscope.llm.token_counts import count_tokens
from retailscope.llm.token_files import TokenFile, document_checksums, read_index, write_token_files
from retailscope.llm.tokens import PieceCache
from tests.llm.rows import documents, ids, odd_texts

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def encoded(name: str, text) -> list[int]:
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_pieces_encode_like_whole_texts(name):
    pick, cache, whole = random.Random(5), PieceCache(tokenizer_path(name), limit=50), Tokenizer.from_file(tokenizer_path(name))
    marks = ["a", "Be", "é", "é", " ", "  ", "\n", "\t", ".", ",", "'s", "'", "1", "²", "\x1c", "<|endoftext|>", "İ", "Σ", "中", "🙂", " ", "_"]
    for _ in range(3000):
        text = "".join(pick.choices(marks, k=pick.randint(1, 14)))
        want = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert cache.encode(text) == want, repr(text)
        assert len(cache) <= 60


def test_token_files_round_trip(spark, tmp_path):
    texts = odd_texts()
    write_token_files(documents(spark, texts), str(tmp_path), tokenizer_path(WORDS), end_id=2, length=16)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in document_checksums(read_index(spark, str(tmp_path)), str(tmp_path)).collect()}
    start = 0
    for doc_id, text in ids(texts).items():
        want = encoded(WORDS, text) + [2]
        assert got.pop(doc_id) == (start, len(want), zlib.crc32(np.array(want, "<u4").tobytes()))
        start += len(want)
    assert not got
    for path in (tmp_path / "tokens").iterdir():
        file = TokenFile(str(path))
        batch = file.reader.get_batch(0)
        assert batch.column("tokens").type.list_size == batch.column("mask").type.list_size == 16


def test_no_documents_give_no_tokens(spark, tmp_path):
    none = documents(spark, ["x"]).where("false")
    write_token_files(none, str(tmp_path), tokenizer_path(WORDS), end_id=2)
    assert read_index(spark, str(tmp_path)).count() == 0
    assert count_tokens(none, tokenizer_path(BYTES), 10).count() == 0
    assert pack_documents(none, tokenizer_path(BYTES), 1).count() == 0


def test_counts(spark):
    texts = odd_texts()
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(documents(spark, texts), tokenizer_path(BYTES), 300).collect()}
    for doc_id, text in ids(texts).items():
        n = len(encoded(BYTES, text))
        assert got.pop(doc_id) == (len((text or "").encode()), n, n > 300)
    assert not got


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    places = hilbert_numbers(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_packing_keeps_every_id_once(spark):
    texts = odd_texts()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(documents(spark, texts), tokenizer_path(BYTES), 1, length=64).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc_id, text in ids(texts).items():
        want, parts = encoded(BYTES, text) + [1], sorted(pieces.pop(doc_id), key=lambda r: r.start)
        assert b"".join(r.ids for r in parts) == np.array(want, "<u4").tobytes()
        assert {r.doc_tokens for r in parts} == {len(want)}
    assert not pieces
    for parts in sequences.values():
        at = 0
        for row in sorted(parts, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 64 and at.bit_count() == 1
