"""Repeating stretches against a search that tries every period at every place."""

import random

from retailscope.llm.periodic_runs import find_runs, periodic_runs
from tests.llm.rows import documents, ids, odd_texts


def brute_runs(words: list) -> list:
    found = []
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            part = words[i : i + length]
            if length >= max(24, 3 * period) and not any(part[d:] == part[:-d] for d in range(1, period)):
                found.append((i, length, period))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating_words(seed: int) -> list[bytes]:
    """Random words from small and large vocabularies with stretches repeated up to five times."""
    pick = random.Random(seed)
    vocabulary, n = pick.choice([1, 2, 3, 30]), pick.randint(0, 260)
    words = [b"%d" % pick.randrange(vocabulary) for _ in range(n)]
    for _ in range(pick.randint(0, 3) if n > 30 else 0):
        start = pick.randrange(n)
        period = pick.randint(1, max(1, (n - start) // 3))
        for i in range(start + period, min(n, start + pick.randint(2, 5) * period + pick.randint(0, period))):
            words[i] = words[i - period]
    return words


def test_runs_match_brute_force():
    texts = [repeating_words(seed) for seed in range(300)]
    expected = [brute_runs(words) for words in texts]
    assert sum(map(len, expected)) > 100
    assert [run for i in range(0, 300, 7) for run in find_runs(texts[i : i + 7])] == expected


def test_collapsed_texts(spark):
    line = "Keep out of reach of children."
    texts = [t for t in odd_texts() if t is None or len(t) < 60_000] + [f"a  {' '.join([line] * 9)} b", "x " * 30, "y " * 23]
    got = {r.doc_id: r for r in periodic_runs(documents(spark, texts)).collect()}
    assert set(got) == set(ids(texts))
    for doc_id, text in ids(texts).items():
        words = (text or "").encode().split()
        assert [(r.start, r.length, r.period) for r in got[doc_id].runs] == brute_runs(words)
        if not got[doc_id].runs:
            assert got[doc_id].collapsed.encode() == b" ".join(words) and got[doc_id].strongest is None
    lines, short, too_short = (got[7 * (len(texts) - i) + 3] for i in (3, 2, 1))
    assert lines.collapsed == f"a {line} b" and lines.strongest.period == 6
    assert (short.collapsed, too_short.collapsed) == ("x", " ".join("y" * 23))
    assert periodic_runs(documents(spark, texts).where("false")).count() == 0
