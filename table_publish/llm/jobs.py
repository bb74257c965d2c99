"""Run each corpus operator with production settings on a directory of `<name>.parquet` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from table_publish.jobs.workspace import read_table
from table_publish.llm.decontamination import find_leaks
from table_publish.llm.documents import WORD_PATTERN
from table_publish.llm.licenses import scan_licenses
from table_publish.llm.mixing import plan_mix, round_robin_weights
from table_publish.llm.near_duplicates import LshConfig, group_near_duplicates
from table_publish.llm.personal_data import BASE_ENTITY_TYPES, TERM_KIND, sanitise
from table_publish.llm.pseudo_likelihood import score_pseudo_likelihood
from table_publish.llm.quality import score_quality
from table_publish.llm.repeated_passages import remove_repeated_passages
from table_publish.llm.token_files import read_token_files, write_token_files
from table_publish.storage import allocate_folder, shared_folder

SOURCE_WEIGHTS = round_robin_weights((1, 2, 3))

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the labels for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix, assigning source weights 1, 2 and 3 round-robin."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that appear in each document, verbatim or edited."""
    documents = read_table(spark, data_dir, "documents")
    return find_leaks(documents, read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans, keeping the first occurrence, and hash the remaining words."""
    report = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    kept_words = F.array_join(
        F.regexp_extract_all("kept_text", F.lit(WORD_PATTERN), 0), " "
    )
    digest = F.sha2(kept_words, 256).alias("kept_sha256")
    return report.select("doc_id", "n_words", "n_removed", digest)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a masked language model trained on the corpus itself."""
    return score_pseudo_likelihood(read_table(spark, data_dir, "documents"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses as a comma-separated string."""
    report = scan_licenses(read_table(spark, data_dir, "documents"))
    return report.withColumn("licenses", F.array_join("licenses", ","))


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token IDs, then read the files back and return their index."""
    return stored_as_tokens(read_table(spark, data_dir, "documents")).drop("folder")


def stored_as_tokens(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a new `folder` in shared storage, read them back and return their index.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    folder = allocate_folder(f"{shared_folder(spark)}/tokens")
    write_token_files(documents, folder, tokenizer_path, END_ID)
    return read_token_files(spark, folder, with_ids=False).withColumn(
        "folder", F.lit(folder)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the PII and the terms that reveal it in each document."""
    report = sanitise(read_table(spark, data_dir, "documents"))
    base_types = [entity_type.name for entity_type in BASE_ENTITY_TYPES]

    def filter_spans(name: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == name)

    def format_spans(entity_types: list[str]) -> Column:
        spans = F.concat(*map(filter_spans, entity_types))
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return report.select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_types
        ),
        F.sha2(format_spans(base_types), 256).alias("base_sha256"),
        format_spans([*base_types, TERM_KIND]).alias("spans"),
        F.sha2("sanitised_text", 256).alias("sanitised_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 3-word shingle sets have a Jaccard similarity of at least 0.85."""
    lsh_config = LshConfig(threshold=0.85, shingle_words=3)
    return group_near_duplicates(read_table(spark, data_dir, "documents"), lsh_config)
