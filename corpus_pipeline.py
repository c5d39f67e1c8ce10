"""Preparation of a training corpus: from documents to packed sequences of tokens.

Each stage takes (spark, documents, tables_dir) and works on all that the one
before it kept. All stages but the last return the columns of the documents; mixing adds
each document's slot in the mix, which the packed sequences follow.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterbill.llm.host_quality import keep_good_documents
from meterbill.llm.jaccard_join import keep_one_of_each_component
from meterbill.llm.mixing import in_mixed_order
from meterbill.llm.packing import pack_stage
from meterbill.llm.paragraph_dedup import remove_repeats
from meterbill.session import stored

STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_component),
    ("repeated_passages", remove_repeats),
    ("mixing", partial(in_mixed_order, order="mix_slot")),
    ("packing", partial(pack_stage, order="mix_slot")),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, with each result written and read again."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), name)
    return documents
