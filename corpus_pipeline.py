"""Preparation of a text collection for training, as a chain of stages.

Each stage takes the documents that the one before it kept, and is written as Parquet before the
next one reads it. The stages clean and select texts by line, remove lines that a site repeats,
keep one document of each group of near copies, leave out documents that hold benchmark passages,
and turn the rest into tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.contamination import benchmark_hits, contaminated
from quarry.llm.line_quality import clean_lines
from quarry.llm.near_duplicates import MAX_BITS, SHINGLE_WORDS, near_duplicates
from quarry.llm.site_lines import drop_site_lines
from quarry.llm.word_bpe import VOCABULARY_FILE, encode_and_decode
from quarry.session import work_dir
from quarry.sources.tables import read_table


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The whole row in one column beside the columns an operator uses, so that none of its results clashes with the row's."""
    return docs.select(F.struct("*").alias("row"), *used)


def _with_text(packed: DataFrame, text: str) -> DataFrame:
    """The packed rows' columns again, with a new text and its length."""
    changed = F.col("row").withField("text", F.col(text))
    if "n_chars" in packed.schema["row"].dataType.names:
        changed = changed.withField("n_chars", F.char_length(text).cast("long"))
    return packed.select(changed.alias("row")).select("row.*")


def select_by_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the line rules, without the lines that fail them. Null texts go."""
    return _with_text(clean_lines(_packed(docs, "text")).where("kept"), "cleaned")


def remove_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that stand on many pages of their source."""
    return _with_text(drop_site_lines(_packed(docs, "source", "text")), "text")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. Repeated rows stay once; rows without an id stay."""
    found = near_duplicates(docs, shingle_words=SHINGLE_WORDS, max_bits=MAX_BITS)
    copies = found.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated by the benchmark."""
    hits = benchmark_hits(F.col("text"), read_table(spark, sf_dir, "benchmark"))
    return _packed(docs, "text").withColumn("hits", hits).where(~contaminated(F.col("hits"))).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their ``token_ids`` and the text ``decoded`` from them."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


STAGES = [
    ("quality rules", select_by_lines),
    ("line dedup", remove_site_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_copies),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    root = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
