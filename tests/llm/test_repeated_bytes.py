"""Removal of earlier strings against a search by brute force, on texts made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from meterbill.llm.repeated_bytes import repeated_strings, without_earlier_strings


def brute_force(rows, width):
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - width + 1):
            if doc_id is not None:
                first[data[i : i + width]] = min(first.get(data[i : i + width], doc_id), doc_id)
    found = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for i in range(len(data) - width + 1):
            if doc_id is not None and first[data[i : i + width]] < doc_id:
                gone[i + 1 : i + width + 1] = True
        edges = np.flatnonzero(np.diff(gone.astype(int))).reshape(-1, 2)
        kept = bytes(b for b, g in zip(data, gone[1:]) if not g)
        found.append((doc_id, len(data), [(int(a), int(b - a)) for a, b in edges], kept))
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    passages = ["".join(draw.choices("abcdé ", k=draw.choice((30, 49, 50, 51, 60, 200, 400)))) for _ in range(12)]
    found = []
    for doc_id in range(150):
        text = "".join(draw.choice((draw.choice(passages), "".join(draw.choices("abcdé ", k=draw.randrange(40))))) for _ in range(draw.randrange(8)))
        if found and draw.random() < 0.3:
            text = draw.choice(found)[1]
            for _ in range(draw.randrange(3)):
                at = draw.randrange(len(text) + 1)
                text = text[:at] + "x" + text[at + 1 :]
        found.append((draw.randrange(10_000), text))
    odd = [(None, passages[6]), (None, None), (20_000, None), (20_001, ""), (20_002, "a" * 3000), (20_003, "a" * 49), (20_004, "a" * 70), (-5, passages[5])]
    return [*found, *odd, found[3], (found[3][0], "another text under the same id " + passages[4])]


def test_removed_strings_equal_brute_force(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS mark", "2 AS repeated", "3 AS spans")
    found = without_earlier_strings(documents.repartition(4)).collect()
    assert sorted(((r.doc_id, r.n_bytes, [tuple(x) for x in r.removed], bytes(r.kept)) for r in found), key=repr) == brute_force(rows, 50)
    assert without_earlier_strings(documents.limit(0)).count() == 0


def test_strings_are_found_across_shards():
    draw = random.Random(4)
    common = bytes(draw.choices(b"abcd", k=60))
    texts = [(7, doc, 0, bytes(draw.choices(b"abcd", k=9)) + common[: draw.randrange(45, 60)]) for doc in range(40)]
    schema = pa.schema([("mark", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("text", pa.binary())])

    def found(size):
        batches = (pa.RecordBatch.from_pylist([dict(zip(schema.names, t)) for t in texts[i : i + size]], schema) for i in range(0, len(texts), size))
        return [tuple(r.values()) for b in repeated_strings(batches) for r in b.to_pylist()]

    assert found(1) == found(7) == found(40) != []
