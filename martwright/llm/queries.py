"""Run each operator with production settings on a data directory's full `documents`, `labels` or `embeddings` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    size,
)

from martwright.llm.exact_dedup import find_exact_duplicates
from martwright.llm.language import identify_language, learn_language_profiles
from martwright.llm.learning import in_fold
from martwright.llm.licenses import scan_licenses
from martwright.llm.mixing import mix_by_curriculum, ramp_schedule, word_count
from martwright.llm.near_dedup import find_near_duplicates
from martwright.llm.packing import pack_pieces
from martwright.llm.quality import QualityModel, score_quality, train_quality_model
from martwright.llm.sharding import shuffle_into_shards
from martwright.llm.text import to_utf8_bytes
from martwright.llm.tokenizing import tokenize_into_pieces
from martwright.llm.toxicity import score_toxicity, train_toxicity_model
from martwright.llm.vector_search import exact_top_k, quantize
from martwright.locations import materialize
from martwright.operators.joins import lookup_join
from martwright.sources.inputs import input_path

SHARDS, RECORD_OVERHEAD_BYTES = 40, 16
SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2
VECTOR_SCALE = 1024
QUERY_EVERY = 100
NEIGHBOURS = 10
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.7, 0.5

# The fold held out from each model's training data, as (number of folds, fold index).
LANGUAGE_HELD_OUT = (5, 0)
QUALITY_HELD_OUT = (4, 2)
TOXICITY_HELD_OUT = (5, 0)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 40 shards balanced by row count, and return each document with a text checksum."""
    sharded = shuffle_into_shards(_read_documents(spark, data_dir, "text"), SHARDS)
    return sharded.select(
        "doc_id",
        (length(to_utf8_bytes()).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(to_utf8_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens, and return each piece's sequence and offset."""
    return tokenize_and_pack(_read_documents(spark, data_dir, "text")).drop("ids")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by fixed-point inner product, excluding self-matches."""
    embeddings = spark.read.parquet(input_path(data_dir, "embeddings"))
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return exact_top_k(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact licence phrase matches and all licences that it mentions or reproduces."""
    scanned = scan_licenses(_read_documents(spark, data_dir, "text"))
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.first_word) AS first_word",
        "array_max(mentions.first_word) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(mentions.label, spans.label)), ',') AS labels",
        "IF(size(mentions) > 0, 1D, coalesce(array_max(spans.coverage), 0D)) AS score",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text after whitespace normalisation."""
    duplicates = find_exact_duplicates(_read_documents(spark, data_dir, "text"))
    return duplicates.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on 80% of the documents, and predict the language of every document."""
    docs = _read_documents(spark, data_dir, "text", "lang").withColumn(
        "held_out", in_fold(*LANGUAGE_HELD_OUT)
    )
    profiles = learn_language_profiles(docs.filter("NOT held_out"))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights 1, 2 and 3, and report each document's sampled word count and first position."""
    docs = _read_documents(spark, data_dir, "text", "source")
    row_id = monotonically_increasing_id().alias("number")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size"), row_id)
    )
    mix = mix_by_curriculum(doc_sizes, ramp_schedule(doc_sizes), col("size"))
    usage = (
        materialize(mix.draws)
        .groupBy("number")
        .agg(F.sum("size").alias("taken"), F.min("position").alias("first"))
    )
    with_targets = lookup_join(doc_sizes, mix.targets, ["source"], nulls_match=True)
    return with_targets.join(usage, "number", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "first AS first_position",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a five-word shingle alignment similarity of >= 0.8."""
    return find_near_duplicates(_read_documents(spark, data_dir, "text")).drop(
        "doc_key"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on 75% of the labels, and score all documents."""
    docs = _read_documents(spark, data_dir, "text")
    return _threshold_predictions(
        score_quality(docs, build_quality_model(docs, data_dir)),
        QUALITY_HELD_OUT,
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model on 80% of the labels, score all documents and count their toxic passages."""
    docs = _read_documents(spark, data_dir, "text")
    model = train_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    )
    num_passages = size("passages").alias("n_passages")
    return _threshold_predictions(
        score_toxicity(docs, model), TOXICITY_HELD_OUT, TOXICITY_THRESHOLD, num_passages
    )


def build_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on `docs` using the labels in `data_dir`, excluding the held-out fold."""
    return train_quality_model(
        docs,
        _read_training_labels(docs.sparkSession, data_dir, "quality", QUALITY_HELD_OUT),
    )


def tokenize_and_pack(docs: DataFrame, turn: Column | None = None) -> DataFrame:
    """Tokenize and pack `docs`, returning each piece with its position, its token `ids` and their checksum.

    If given, `turn` is each document's position in the training order. It is propagated to the document's pieces,
    which are packed with pieces that are close in that order.
    """
    passthrough = {} if turn is None else {"turn": turn.alias("turn")}
    pieces = tokenize_into_pieces(
        docs, SEQUENCE_TOKENS, END_OF_DOCUMENT, carried=list(passthrough.values())
    )
    packed = pack_pieces(pieces, SEQUENCE_TOKENS, order="turn" if passthrough else None)
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "ids",
        *passthrough
    )


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, "documents")).select(
        "doc_id", *columns
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: tuple[int, int]
) -> DataFrame:
    labels = spark.read.parquet(input_path(data_dir, "labels"))
    return labels.filter(~in_fold(*held_out)).select(
        "doc_id", col(column).alias("label")
    )


def _threshold_predictions(
    scored: DataFrame, held_out: tuple[int, int], threshold: float, *extra_cols: Column
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        in_fold(*held_out).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols
    )
