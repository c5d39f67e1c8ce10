"""Runs of repeated words against a search by brute force, on texts made up for the tests."""

import random

import numpy as np
import pytest

from meterbill.llm.periodic_runs import find_runs, periodic_runs
from meterbill.llm.suffix_arrays import common_prefixes, suffix_array


def runs_by_brute_force(words, least_words=6, least_repeats=4):
    n, found = len(words), {}
    for period in range(1, n // least_repeats + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, least_repeats * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


def sample_texts():
    draw = random.Random(3)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 700, ["a", "b"] * 4, ["a", "b"] * 3 + ["a"], ["a", "b", "c"] * 5 + ["a"]]
    for _ in range(300):
        text = draw.choices("ab" if draw.random() < 0.5 else "abcde", k=draw.randrange(60))
        for _ in range(draw.randrange(3)):
            at = draw.randrange(len(text) + 1)
            text[at:at] = draw.choices("abc", k=draw.randrange(1, 9)) * draw.randrange(1, 9)
        texts.append(text)
    fibonacci = ["a"], ["a", "b"]
    while len(fibonacci[1]) < 600:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    return [*texts, fibonacci[1]]


def test_runs_equal_brute_force():
    texts = sample_texts()
    sizes = np.array([len(t) for t in texts])
    start, length, period = find_runs(np.array([ord(w) for t in texts for w in t], np.uint64), sizes, 6, 4)
    firsts = np.cumsum(sizes) - sizes
    found = [[] for _ in texts]
    for s, n, p in zip(start, length, period, strict=True):
        document = np.searchsorted(firsts + sizes, s, side="right")
        found[document].append((s - firsts[document], n, p))
    assert found == [runs_by_brute_force(t) for t in texts]


def test_rows_and_collapsed_texts(spark):
    texts = [" ".join(t) for t in sample_texts()[:60]]
    odd = [(None, "no id"), (900, None), (901, ""), (902, " \n\t"), (903, "x x x x\nx  x x end"), (903, "x x x x\nx  x x end"), (904, "Ä ä " * 9)]
    documents = spark.createDataFrame([*enumerate(texts), *odd], "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS n_words")
    found = periodic_runs(documents.repartition(3)).collect()
    assert len(found) == len(texts) + len(odd)
    by_id = {r.doc_id: r for r in found}
    for doc_id, text in [*enumerate(texts), *odd]:
        words = (text or "").split()
        runs = runs_by_brute_force(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        row = by_id[doc_id]
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), runs)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs(documents.limit(0)).count() == 0


@pytest.mark.parametrize("letters", ["ab", "abcdefgh"])
def test_suffix_array_and_common_prefixes(letters):
    text = "".join(random.Random(5).choices(letters, k=3000)) * 2
    symbols = np.frombuffer(text.encode(), np.uint8)
    order, rank = suffix_array(symbols)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    assert (order[rank] == np.arange(len(text))).all()

    def common(a, b):
        return next((k for k in range(50) if text[a + k : a + k + 1] != text[b + k : b + k + 1] or b + k >= len(text) or a + k >= len(text)), 50)

    assert common_prefixes(symbols, order, 50).tolist() == [common(a, b) for a, b in zip(order, order[1:])]
