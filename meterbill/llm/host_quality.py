"""Quality rules that judge a document by its own text and by its host's record.

Every document is measured once. A host's share of documents that break a
strict rule is shrunk towards the share usual among all hosts (an empirical beta
prior), so that a host with few documents isn't condemned by chance. Documents
of a host that is suspect after this must keep the strict rules, all others the
lenient ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.llm.words import Words, chunks, join_hashes
from meterbill.session import stored

_SPACES = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Limits:
    """What a document may have at most, as shares of its words or lines."""

    symbols_per_word: float
    duplicate_lines: float
    repeated_words: float
    word_chars: tuple[float, float]


STRICT = Limits(symbols_per_word=0.1, duplicate_lines=0.3, repeated_words=0.3, word_chars=(2.0, 15.0))
LENIENT = Limits(symbols_per_word=0.5, duplicate_lines=0.6, repeated_words=0.5, word_chars=(1.0, 40.0))


def repeated_words(trigrams: np.ndarray) -> int:
    """Words that lie in a window of three words which the text has twice or more."""
    distinct, inverse, counts = np.unique(trigrams, return_inverse=True, return_counts=True)
    if len(distinct) == len(trigrams):
        return 0
    repeated = counts[inverse] > 1
    covered = np.zeros(len(trigrams) + 2, dtype=bool)
    for k in range(3):
        covered[k : k + len(repeated)] |= repeated
    return int(covered.sum())


def duplicate_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    return len(lines), len(lines) - len(set(lines))


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count what the rules need; columns in: doc_id, host, text."""
    for batch in batches:
        rows: dict[str, list[int]] = {name: [] for name in _COUNTS}
        for first, last, data, offsets in chunks(batch.column(2)):
            found = Words(data, offsets, lower=False)
            trigrams = join_hashes(found.hashes(), 3)
            starts_character = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            for i in range(last - first):
                text = data[offsets[i] : offsets[i + 1]].tobytes()
                low, high = int(found.bounds[i]), int(found.bounds[i + 1])
                n_lines, n_equal = duplicate_lines(text)
                blank = len(text) - len(text.translate(None, _SPACES))
                rows["n_words"].append(high - low)
                rows["word_chars"].append(int(starts_character[offsets[i + 1]] - starts_character[offsets[i]]) - blank)
                rows["n_symbols"].append(len(text) - len(text.translate(None, _SYMBOLS)))
                rows["n_lines"].append(n_lines)
                rows["n_dup_lines"].append(n_equal)
                rows["n_repeat_words"].append(repeated_words(trigrams[low : high - 2]) if high - low > 2 else 0)
        arrays = [batch.column(0), batch.column(1), *(pa.array(rows[name], pa.int64()) for name in _COUNTS)]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "host", *_COUNTS])


def base_failed() -> Column:
    """Too short, or mostly made of repeated word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def breaks(limits: Limits) -> Column:
    words, low, high = F.col("n_words"), *limits.word_chars
    return (
        (F.col("n_symbols") > limits.symbols_per_word * words)
        | (F.col("n_dup_lines") > limits.duplicate_lines * F.col("n_lines"))
        | (F.col("n_repeat_words") > limits.repeated_words * words)
        | ~F.col("word_chars").between(low * words, high * words)
    )


def host_verdicts(measured: DataFrame, suspect_share: float = 0.5) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and whether it is suspect.

    The prior's mean is the mean rate of hosts; its weight follows from how much
    the hosts' rates differ (method of moments), at least one document and at
    most a thousand.
    """
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("n_documents"),
        F.sum((base_failed() | breaks(STRICT)).cast("long")).alias("n_failed"),
    )
    rate = F.col("n_failed") / F.col("n_documents")
    spread = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("variance")).first()
    mean, variance = spread["mean"] or 0.0, spread["variance"] or 0.0
    weight = min(1000.0, max(1.0, mean * (1 - mean) / variance - 1)) if variance > 0 else 1000.0
    shrunk = (F.col("n_failed") + F.lit(weight * mean)) / (F.col("n_documents") + F.lit(weight))
    return hosts.withColumn("failure_rate", shrunk).withColumn("suspect", F.col("failure_rate") > suspect_share)


def judge(documents: DataFrame, suspect_share: float = 0.5) -> DataFrame:
    """Counts and verdict of every row of ``documents`` (doc_id, source, text).

    A NULL or empty text has no words and fails. Rows without a source form one
    host of their own. Repeated rows are judged, and returned, each time. Other
    columns are ignored; an empty table gives an empty result.
    """
    narrow = documents.select("doc_id", F.col("source").cast("string").alias("host"), F.col("text").cast("string"))
    schema = "doc_id long, host string, " + ", ".join(f"{name} long" for name in _COUNTS)
    measured = stored(narrow.mapInArrow(measure, schema), "quality-counts")
    hosts = host_verdicts(measured, suspect_share).select(F.col("host").alias("of_host"), "failure_rate", "suspect")
    failed = base_failed()
    return (
        measured.join(hosts, F.col("host").eqNullSafe(F.col("of_host")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~(failed | breaks(LENIENT) | (F.col("suspect") & breaks(STRICT))))
        .drop("of_host")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rule and verdict of every document."""
    judged = judge(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host", "failure_rate")


def keep_good_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass, with their columns as they were.

    Each row is judged by its own text, whatever rows share its id, and also if the id
    is NULL. NULL and empty texts go; an empty table gives an empty result.
    """
    row = F.xxhash64(documents["doc_id"], documents["source"], documents["text"])
    rejected = judge(documents.select(row.alias("doc_id"), "source", "text")).where(~F.col("kept")).select(
        F.col("doc_id").alias("of_row")).distinct()
    return documents.join(rejected, row == rejected["of_row"], "left_anti")
