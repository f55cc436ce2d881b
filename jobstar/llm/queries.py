"""The corpus operators applied to a data folder with production settings.

Every function takes (spark, data_dir) and returns a row for every document of the folder, unless it says otherwise.  The
tokenizer is the byte-level one in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from jobstar.llm import (contamination, fingerprints, language, lengths, mixing, near_copies, personal_data, resampling, secret_scan,
                         sharding, shingle_join, token_files)
from jobstar.session import work_path
from jobstar.sources.tables import read_table, table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's documents."""
    return read_table(spark, table_path(data_dir, "documents"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's benchmark items."""
    return read_table(spark, table_path(data_dir, "benchmark"))


def tokenizer() -> str:
    """The tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near copies: shingles of 3 words, at most 2 differing bits."""
    return near_copies.near_copies(documents(spark, data_dir), shingle_words=3, max_bits=2)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words that repeat 10 or more consecutive words of a benchmark item."""
    return contamination.contamination(documents(spark, data_dir), benchmark(spark, data_dir), window=10)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in each document."""
    return secret_scan.secrets(documents(spark, data_dir))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document, with scores."""
    return personal_data.personal_data(documents(spark, data_dir))


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place, length and checksum in the corpus's token files, read back from them."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(documents(spark, data_dir), path, tokenizer())
    return token_files.read_token_files(spark, path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words a mix of 150% of the corpus takes from each document, sources weighing 3, 1 and 2 in turn."""
    return mixing.mix(documents(spark, data_dir), weights=(3, 1, 2), share=1.5, most=2)


def edit_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, compared with an edited version and with the next document."""
    return fingerprints.edited_fingerprints(documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each document length in tokens: how much of the corpus fits a context of that length."""
    return lengths.length_histogram(documents(spark, data_dir), tokenizer())


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in 8 shards of equal bytes."""
    return sharding.shards(documents(spark, data_dir), count=8)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, predicted from its text."""
    return language.languages(documents(spark, data_dir))


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of the documents, of 20 words or more, that a weighted draw towards the benchmark's language takes."""
    return resampling.resampled(documents(spark, data_dir), benchmark(spark, data_dir), percent=25, least_words=20, seed=7)


def alike_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of documents that share nine tenths of their 3-word shingles."""
    return shingle_join.alike_components(documents(spark, data_dir), shingle_words=3, percent=90)
