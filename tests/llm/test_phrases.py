"""Collocations against a count by brute force, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from meterbill.llm.phrases import collocations


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute_force(rows, longest, least_count, most):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                for size in range(1, longest + 1):
                    if i + size <= len(words):
                        counts[lang or "und"][tuple(words[i : i + size])] += 1
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least_count}
        inside = {(p[i:j], a) for p, a in candidates.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in candidates.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def test_collocations_equal_brute_force(spark):
    draw = random.Random(11)
    vocabulary = ["New", "york", "city", "Straße", "été", "a", "b", "c", "of", "the", "x\x85y", "中文"]
    rows = []
    for lang in ("en", "de", None, "und", "a language with a long name"):
        for _ in range(60):
            words = draw.choices(vocabulary, weights=range(1, 13), k=draw.randrange(40))
            if draw.random() < 0.4:
                words += ["new", "York", "city", "hall"] * draw.randrange(3)
            rows.append((lang, "".join(w + draw.choice([" "] * 9 + ["\t", ", ", ".", "\n", " ! ", "  "]) for w in words)))
    rows += [("en", None), ("en", ""), ("en", " ., "), (None, None), ("fr", None), rows[0], rows[0]]
    documents = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "'x' AS phrase", "1 AS n", "2 AS size")
    for longest, least_count, most in ((5, 8, 2000), (3, 2, 7)):
        found = sorted(map(tuple, collocations(documents.repartition(5), longest, least_count, most).collect()))
        assert found == brute_force(rows, longest, least_count, most)
    assert collocations(documents.limit(0)).count() == 0
