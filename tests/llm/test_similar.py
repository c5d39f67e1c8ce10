"""Pairs that are ruled out by the outlines of their shingle sets."""

import numpy as np
import pytest

from meterbill.llm.similar import differing_bits, outline, possible_pairs


@pytest.mark.parametrize("size", [1, 40, 300, 5000])
def test_outlines_differ_in_no_more_bits_than_sets_in_shingles(size):
    random = np.random.default_rng(size)
    for kept in (0, size // 2, size):
        a = random.integers(0, 1 << 63, size, dtype=np.uint64)
        b = np.concatenate((a[:kept], random.integers(0, 1 << 63, size // 3, dtype=np.uint64)))
        assert differing_bits(outline(a), outline(b)) <= len(np.setxor1d(a, b))
        assert differing_bits(outline(a), outline(np.concatenate((a, a)))) == 0


def test_only_pairs_that_may_be_similar_are_left(spark):
    random = np.random.default_rng(1)
    origin = random.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = np.concatenate((origin[:280], random.integers(0, 1 << 63, 20, dtype=np.uint64)))
    sets = {1: origin, 2: near, **{i: random.integers(0, 1 << 63, 300, dtype=np.uint64) for i in range(3, 30)}}
    outlines = spark.createDataFrame([(i, len(x), bytearray(outline(x))) for i, x in sets.items()], "id long, n long, outline binary")
    pairs = outlines.selectExpr("id AS a").crossJoin(outlines.selectExpr("id AS b")).where("a < b")
    assert [tuple(r) for r in possible_pairs(pairs, outlines, 80).collect()] == [(1, 2)]
