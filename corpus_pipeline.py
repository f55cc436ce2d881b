"""A training corpus from raw documents: filtered, de-duplicated, decontaminated, mixed and tokenized.

``STAGES`` lists the steps.  Each takes (spark, documents, data_dir) and returns a DataFrame that is written as Parquet and read
again as the next step's documents.  All but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobstar.llm import queries
from jobstar.llm.contamination import without_benchmark
from jobstar.llm.language import in_known_language
from jobstar.llm.mixing import mixed_documents
from jobstar.llm.near_copies import keep_first_copies
from jobstar.llm.staging import staged
from jobstar.llm.token_files import read_token_files, write_token_files
from jobstar.session import work_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    return in_known_language(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_first_copies(docs, shingle_words=3, max_bits=2)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no 10 consecutive words of a benchmark item."""
    return without_benchmark(docs, queries.benchmark(spark, sf_dir), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the weighted mix, with a row for each pass over a document."""
    return mixed_documents(docs, weights=(3, 1, 2), share=1.5, most=2)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in the written token files."""
    path = work_path(spark, "token-files")
    write_token_files(docs, path, queries.tokenizer())
    return read_token_files(spark, path)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", remove_near_copies),
    ("benchmark decontamination", remove_benchmark),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
