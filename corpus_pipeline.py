"""Five-stage pipeline that turns raw documents into token files for a training run.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains `labels.parquet` and
`benchmark.parquet`. Every stage except the last preserves the columns of `docs`. See the individual
operators for how nulls, empty text and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from table_publish.jobs.workspace import read_table
from table_publish.llm.decontamination import drop_contaminated
from table_publish.llm.jobs import SOURCE_WEIGHTS, stored_as_tokens
from table_publish.llm.mixing import mix_sources
from table_publish.llm.near_duplicates import drop_near_duplicates
from table_publish.llm.quality import drop_low_quality
from table_publish.storage import allocate_folder, remove_owned_folder, shared_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on 5-word shingles), keeping the first per cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words, preserving document ids."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token files and return their index, which includes the output `folder`."""
    return stored_as_tokens(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents.parquet`, and return the index of the token files.

    Each stage's result is written to the shared folder, and removed once the next one is there.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = allocate_folder(f"{shared_folder(spark)}/{name}")
        stage(spark, docs, sf_dir).write.parquet(output_dir)
        if previous_dir:
            remove_owned_folder(spark, previous_dir)
        docs = spark.read.parquet(output_dir)
        previous_dir = output_dir
    return docs
