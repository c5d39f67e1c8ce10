"""Corpus operators against plain-Python versions, on rows made up for the tests.

``ODD`` has what tables hold in practice: NULLs, empty and blank texts, repeated
rows, a very long text, and a column whose name the operators use themselves.
"""

import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterbill.llm import (
    ans_tokens, bloom_lm, fingerprints, host_quality, jaccard_join, mixing, packing, paragraph_dedup, tokens, url_filters, warc,
)
from meterbill.llm.components import components
from meterbill.session import scratch_path, stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keys string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(7)
    vocabulary = [f"w{i}é" if i % 9 == 0 else f"w{i}" for i in range(2000)]
    found = []
    for size in (1, 3, 5, 8, 12, 20, 40, 90, 300) * 3:
        text = draw.choices(vocabulary, k=size)
        for _ in range(4):
            copy = list(text)
            for _ in range(draw.choice((0, 0, 1, size // 40))):
                copy[draw.randrange(size)] = draw.choice(vocabulary)
            found.append((len(found) * 3, " ".join(copy), "en", f"s{len(found) % 4}", 0, "x"))
    odd = [(9001, None, None, None, None, None), (9002, "", "", "", 0, ""), (9003, " \n\t ", "en", "s1", 4, "x"),
           (None, "no id here", "en", "s1", 10, "x"), (9004, "long " * 60_000, "en", "s2", 300_000, "x")]
    return [*found, *odd, found[5], found[5]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5000, 5000), (6000, None)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(301), 0), **dict.fromkeys(range(1000, 1200), 1000)}


def linked_by_brute_force(rows):
    """doc_id -> (number of shingles, smallest doc_id that links reach), from all pairs."""
    sets = {}
    for doc_id, text, *_ in rows:
        w = words(text)
        sets[doc_id] = {tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set()
    named = {i: i for i in sets}
    for a, b in itertools.combinations([i for i in sets if i is not None], 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * max(1, len(sets[a] | sets[b])):
            low, high = sorted((named[a], named[b]))
            named = {i: low if c == high else c for i, c in named.items()}
    return {i: (len(s), named[i]) for i, s in sets.items()}


def test_jaccard_components_equal_brute_force(documents, rows):
    found = jaccard_join.similar_documents(documents).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked_by_brute_force(rows)


def test_jaccard_components_of_copies_about_the_threshold(spark):
    draw = random.Random(3)
    origin = [f"w{i}" for i in range(200)]
    rows = []
    for doc_id in range(150):
        copy = list(origin)
        for at in draw.sample(range(200), draw.choice((2, 4, 6, 9, 12))):
            copy[at] = f"x{draw.randrange(5000)}"
        rows.append((doc_id, " ".join(copy)))
    expected = linked_by_brute_force(rows)
    assert 1 < len({component for _, component in expected.values()}) < 150
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_quality_counts_equal_brute_force(documents, rows):
    found = {r.doc_id: r for r in host_quality.judge(documents).collect()}
    for doc_id, text, *_ in rows:
        w = WORD.findall(text or "")
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)}
        got = found[doc_id]
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert got.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def test_repeated_passages(spark):
    draw = random.Random(3)
    passage = " ".join(f"p{draw.randrange(900)}" for _ in range(60))
    own = [" ".join(f"d{i}x{k}" for k in range(70)) for i in range(4)]
    rows = [(i, f"{own[i]}\n{passage}" if i < 3 else own[i]) for i in range(4)] + [(8, None), (9, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.paragraph, r.kept_doc_id, r.kept_paragraph) for r in paragraph_dedup.repeated_passages(documents).collect()}
    assert found == {(1, 1, 0, 1), (2, 1, 0, 1)}
    left = dict(map(tuple, paragraph_dedup.remove_repeats(spark, documents, "").collect()))
    assert left == {0: rows[0][1], 1: own[1], 2: own[2], 3: own[3], 8: None, 9: ""}


def test_repeated_passages_across_and_inside_lines(spark):
    draw = random.Random(5)
    passage = [f"p{draw.randrange(900)}" for _ in range(60)]
    own = [[f"d{i}x{k}" for k in range(70)] for i in range(4)]
    lines = "\n".join(" ".join(passage[i : i + 12]) for i in range(0, 60, 12))
    texts = [" ".join([*own[0], *passage, *own[0][::-1]]), " ".join([*own[1], *passage, *own[1][::-1]]),
             f"{' '.join(own[2])}\n{lines}\nend", " ".join([*own[3], *passage[:49]]), "same " * 300]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.paragraph, r.first_word, r.n_words, r.kept_doc_id, r.kept_first_word)
             for r in paragraph_dedup.repeated_passages(documents).collect()}
    assert found == {(1, 0, 70, 60, 0, 70), (2, 1, 70, 60, 0, 70), (4, 0, 50, 250, 4, 0)}
    left = dict(map(tuple, paragraph_dedup.remove_repeats(spark, documents, "").collect()))
    assert left == {0: texts[0], 1: " ".join([*own[1], *own[1][::-1]]), 2: f"{' '.join(own[2])}\nend", 3: texts[3], 4: " ".join(["same"] * 50)}


def test_fingerprints_estimate_sets(documents, rows):
    found = {r.doc_id: r.sketch for r in fingerprints.fingerprint(documents).collect()}
    assert found[9001] == found[9002] == found[9003] == [] and len(found[9004]) == 1
    pair = documents.sparkSession.createDataFrame(
        [(" ".join(map(str, range(1000))), " ".join(map(str, range(500, 1500))))], "a string, b string").select(
        fingerprints.sketch(F.col("a")).alias("a"), fingerprints.sketch(F.col("b")).alias("b"))
    a, b = F.col("a"), F.col("b")
    near, inside, n = pair.select(fingerprints.resemblance(a, b), fingerprints.containment(a, b), fingerprints.distinct_shingles(a)).first()
    assert abs(near - 1 / 3) < 0.15 and abs(inside - 0.5) < 0.25 and abs(n - 996) < 350


@pytest.mark.parametrize("n_sources, power", [(20, 1.7), (3000, 0.4), (3, 9.0)])
def test_mix_stays_within_one_block(n_sources, power):
    weights = {str(i): (i + 1) ** power for i in range(n_sources)} | {"hot": n_sources**power * n_sources / 2}
    weights = {source: Fraction(weight) for source, weight in weights.items()}
    total, length = sum(weights.values()), 60_000
    slots = mixing.schedule(weights, {s: int(length * w / total) + 2 for s, w in weights.items()})
    for source, weight in weights.items():
        target = weight / total
        for block, slot in enumerate(x for x in slots[source] if x < length):
            # Just before a block the source is furthest behind, and just after it furthest ahead.
            assert slot * target - block < 1 and block + 1 - (slot + 1) * target < 1
    served = sorted(slot for own in slots.values() for slot in own)
    assert served[:length] == list(range(length)) and len(set(served)) == len(served)


def test_sources_that_end_early_leave_the_others_in_order():
    slots = mixing.schedule({"a": 1, "b": 1, "c": 2}, {"a": 1, "b": 5, "c": 2})
    assert {s: len(x) for s, x in slots.items()} == {"a": 1, "b": 5, "c": 2}
    assert all(x == sorted(x) for x in slots.values()) and len({y for x in slots.values() for y in x}) == 8


def test_mix_asks_for_every_weight(spark, documents):
    with pytest.raises(ValueError, match="no positive weight"):
        mixing.mix_sources(documents, {"unknown": 1.0})


STAGES = [host_quality.keep_good_documents, jaccard_join.keep_one_of_each_component, paragraph_dedup.remove_repeats, mixing.in_mixed_order]


@pytest.mark.parametrize("stage", STAGES)
def test_stages_keep_columns_of_any_name(spark, stage):
    names = ["of_id", "removed", "rest", "slot", "place", "row", "copy", "document", "of_row", "kept", "block", "id", "host", "n_words"]
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(7, "s", text, *range(len(names))), (None, None, text.replace("word", "other"), *range(len(names)))]
    schema = "doc_id long, source string, text string, " + ", ".join(f"{name} int" for name in names)
    found = stage(spark, spark.createDataFrame(rows, schema), "")
    assert found.columns == ["doc_id", "source", "text", *names]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)
    assert stage(spark, spark.createDataFrame([], schema), "").count() == 0


def test_quality_judges_rows_and_not_ids(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, "s", good), (1, "s", "short"), (None, "s", "short"), (None, "s", good), (2, "s", None)]
    kept = host_quality.keep_good_documents(spark, spark.createDataFrame(rows, "doc_id long, source string, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[3]], key=str)


def test_mix_keeps_every_row(spark, documents, rows):
    assert mixing.mix_sources(documents, mixing.damped_weights(documents), 500).count() == len(rows)
    assert mixing.in_mixed_order(spark, documents, "").columns == documents.columns


def test_repeated_ids_are_not_multiplied(spark):
    rows = [(1, "a b c d e f g", "s")] * 3 + [(2, "h i j k l m n", "s"), (2, "o p q r s t u", "s"), (None, "x", "s"), (None, "x", "s")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert Counter(map(tuple, mixing.in_mixed_order(spark, documents, "").collect())) == Counter(rows)
    assert Counter(map(tuple, jaccard_join.keep_one_of_each_component(spark, documents, "").collect())) == Counter(set(rows))


def test_packing_fills_sequences(documents, rows):
    found = packing.pack(packing.token_pieces(documents, tokens.default_tokenizer())).collect()
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert len(sequences) <= math.ceil(sum(r.length for r in found) / packing.CAPACITY) + 1


def test_packing_takes_a_sequence_of_one_token_pieces(spark):
    documents = spark.createDataFrame([(i, "") for i in range(3000)], "doc_id long, text string")
    found = packing.pack(packing.token_pieces(documents, tokens.default_tokenizer())).collect()
    assert sorted(Counter(r.sequence_id for r in found).values()) == [3000 - packing.CAPACITY, packing.CAPACITY]
    assert len({(r.sequence_id, r.offset) for r in found}) == 3000


def test_sequences_follow_the_mix(spark):
    draw = random.Random(3)
    # Made-up texts: one source comes after the other.
    rows = [(i, " ".join(["word"] * draw.randrange(100, 1500)), "ab"[i // 1000]) for i in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    stages = dict(corpus_pipeline.STAGES)
    mixed = stored(stages["mixing"](spark, documents, ""), "mixed")
    slots = {r.doc_id: r.mix_slot for r in mixed.collect()}
    found = stages["packing"](spark, mixed, "").collect()
    assert sorted(r.doc_id for r in found) == list(range(2000))
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == list(itertools.accumulate([0, *(r.length for r in pieces)]))[:-1]
        assert sum(r.length for r in pieces) <= packing.CAPACITY
    least = sum(r.length for r in found) / packing.CAPACITY
    assert len(sequences) <= least + 2 * math.ceil(least / packing.STRETCH)
    last = max(slots.values())
    away = [abs(slots[r.doc_id] / last - i / len(sequences)) for i, s in enumerate(sorted(sequences)) for r in sequences[s]]
    assert sum(away) / len(away) < 0.15


def test_encoder_equals_the_tokenizer(rows):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokens.default_tokenizer())
    for text in [*(r[1] for r in rows), " a  b\n c ", "it's  x\n\n", "a\0 b", "x <|endoftext|> y"]:
        ids = np.frombuffer(tokens.encoder(tokens.default_tokenizer()).encode(text), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [tokens.END_ID]


def test_token_files_round_trip(spark, documents, rows):
    folder = scratch_path(spark, "tokens")
    found = ans_tokens.read_tokens(spark, ans_tokens.write_tokens(documents, folder, tokens.default_tokenizer()), folder).collect()
    encode = tokens.encoder(tokens.default_tokenizer()).encode
    assert Counter((r.doc_id, r.ids_crc32) for r in found) == Counter((r[0], zlib.crc32(encode(r[1]))) for r in rows)
    assert sorted(r.start for r in found) == list(itertools.accumulate([0, *(r.n_tokens for r in sorted(found, key=lambda r: r.start))]))[:-1]
    damaged = bytearray(ans_tokens.file_bytes([1], [encode("some text to damage")]))
    damaged[10] ^= 1
    with pytest.raises(ValueError):
        list(ans_tokens.read_file(bytes(damaged)))


def test_language_model(documents, rows):
    found = {r.doc_id: r for r in bloom_lm.score_documents(documents, 5000).collect()}
    seen = Counter(w for i, text, *_ in rows if not bloom_lm.held_out(i) for w in [*words(text), 0])
    total = sum(seen.values())
    for doc_id, text, *_ in rows:
        own = [*words(text), 0]
        score = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in own)
        got = found[doc_id]
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert got.base_score == pytest.approx(score) and got.score <= 1e-9


def test_language_model_is_close_to_exact_counts(spark, documents, rows):
    texts = {i: [*words(text), 0] for i, text, *_ in rows}
    training = [own for i, own in texts.items() if not bloom_lm.held_out(i)]
    seen = Counter(w for own in training for w in own)
    pairs = Counter(pair for own in training for pair in zip([0, *own], own, strict=False))
    rounded = {pair: 2 ** int(math.log2(n)) for pair, n in pairs.items()}
    mass, followers = Counter(), Counter(before for before, _ in pairs)
    for (before, _), n in rounded.items():
        mass[before] += n
    found = {r.doc_id: r.score for r in bloom_lm.score_documents(documents, 5000).collect()}
    errors = []
    for doc_id, own in texts.items():
        score = 0.0
        for before, word in zip([0, *own], own, strict=False):
            chance = (seen[word] + 0.1) / (seen.total() + 0.1 * (len(seen) + 1))
            spread = max(1, followers[before])
            score += math.log10((rounded.get((before, word), 0) + spread * chance) / (mass[before] + spread))
        errors.append(abs(found[doc_id] - score) / len(own))
    assert np.mean(errors) < 0.01 and np.quantile(errors, 0.95) < 0.05


def test_language_model_scores_alike_under_any_partitions(spark, documents):
    before, scores = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in (4, 40):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            scores.append(sorted(map(tuple, bloom_lm.score_documents(documents.repartition(n), 5000).collect()), key=lambda x: (x[0] or -1, x[2:4])))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [x[:-2] for x in scores[0]] == [x[:-2] for x in scores[1]]
    assert [x[-2:] for x in scores[0]] == [pytest.approx(x[-2:], rel=1e-12) for x in scores[1]]


def test_language_model_holds_every_bigram(spark):
    keys = np.arange(1, 200_001, dtype=np.uint64) << np.uint64(20)
    bits = bloom_lm.build_filter(keys, np.where(np.arange(len(keys)) % 4, 1, 5))
    found = bloom_lm.filtered_levels(bits, keys)
    assert (found >= np.where(np.arange(len(keys)) % 4, 1, 3)).all() and (found > 3).mean() < 0.01
    assert (bloom_lm.filtered_levels(bits, keys + np.uint64(1)) > 0).mean() < 0.01
    # Trained once, a pair of words makes its order likelier than the reverse.
    trained, other = [i for i in range(100) if not bloom_lm.held_out(i)], [i for i in range(100) if bloom_lm.held_out(i)]
    rows = [(trained[0], "a b c d e f"), (trained[1], "x y z"), (other[0], "a b c d e f"), (other[1], "f e d c b a")]
    score = {r.doc_id: r.score for r in bloom_lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert score[other[0]] > score[other[1]] + 1


def test_urls_take_decisions_from_aliases(spark):
    pages = [(1, "http://a.net/x"), (2, "http://b.com/1"), (3, "http://www.Example.NET/en/1?q"), (4, "http://c.com/2"), (5, None), (6, "none"), (7, "http://d.com")]
    links = [("http://b.com/1", "http://m.com/"), ("http://m.com/", "http://a.net/x"), ("http://c.com/2", "http://a.net/y"), ("http://c.com/2", "http://example.net/en/2")]
    judged = url_filters.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(links, "from_url string, to_url string"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert found == {1: ("a.net", "/x", "net/", "block"), 2: ("b.com", "/1", None, "block"), 3: ("www.example.net", "/en/1", "example.net/en/", "allow"),
                     4: ("c.com", "/2", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("d.com", "", None, "allow")}


def test_archives_round_trip(spark):
    page = "<p>" + "same " * 50
    pages = [(3, "http://a/", page), (1, "http://b/\r\nX: y", page), (2, None, None), (4, "u", "short"), (5, "u", "short"), (None, "u", page)]
    folder = scratch_path(spark, "warc")
    found = warc.read_archives(warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), folder), folder).collect()
    assert {(r.page_id, r.record_type, r.refers_to, r.payload and bytes(r.payload).decode()) for r in found} == {
        (3, "revisit", 1, None), (1, "response", None, page), (2, "response", None, b""), (4, "response", None, "short"),
        (5, "response", None, "short"), (None, "revisit", 1, None)}


@pytest.mark.parametrize("operator", [
    host_quality.judge, jaccard_join.similar_documents, paragraph_dedup.repeated_passages, bloom_lm.score_documents, fingerprints.fingerprint,
    lambda d: mixing.mix_sources(d, {}), lambda d: packing.pack(packing.token_pieces(d, tokens.default_tokenizer())),
])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
