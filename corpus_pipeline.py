"""Build packed training sequences from raw documents: quality filtering, deduplication, source mixing and packing.

Every stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is the input table
directory. All stages but the last return rows of `docs` with the schema unchanged, regardless of column names.
Empty input produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from martwright.cli import main
from martwright.llm.exact_dedup import drop_exact_duplicates
from martwright.llm.mixing import mix_by_curriculum, ramp_schedule, word_count
from martwright.llm.near_dedup import drop_near_duplicates
from martwright.llm.offsets import row_order
from martwright.llm.quality import filter_by_quality_score
from martwright.llm.queries import (
    QUALITY_THRESHOLD,
    tokenize_and_pack,
    build_quality_model,
)
from martwright.locations import new_scratch_folder
from martwright.sources.inputs import input_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects. Null text is scored as empty, and duplicate rows get the same result.

    If there are no usable labels to train the classifier on, all rows are kept.
    """
    model = build_quality_model(docs, sf_dir)
    return (
        filter_by_quality_score(docs, model, QUALITY_THRESHOLD)
        if model.weights.any()
        else docs
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the lowest id (nulls last). Null text counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each near-duplicate cluster. Null text counts as empty."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the curriculum and return the rows in training order.

    Null is treated as a separate source, texts without words are never sampled, and duplicate rows are sampled
    separately.
    """
    nested_docs = docs.select("doc_id", "source", struct("*").alias("document"))
    return mix_by_curriculum(
        nested_docs, ramp_schedule(docs), word_count("document.text")
    ).draws.select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and sequence position, ready for `assemble_sequences`.

    The mix order is recorded in each chunk's `turn`, and only chunks from the same range of that order share a
    sequence. A document sampled twice is packed twice. Null text counts as empty.
    """
    return tokenize_and_pack(docs, turn=row_order(docs))


STAGES = [
    ("quality_filter", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in shared scratch storage for the next stage."""
    docs = spark.read.parquet(input_path(sf_dir, "documents"))
    previous_scratch = None
    for _, stage in STAGES:
        scratch = new_scratch_folder(spark)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
