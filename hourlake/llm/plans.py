"""Predefined plans that run the text operators on a directory of Parquet tables.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` and
``conversations``. Each plan is a function of ``(spark, data_dir)`` and reads only what it needs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    crc32,
    element_at,
    inline_outer,
    length,
    lit,
    size,
)

from hourlake.llm import (
    decontamination,
    line_dedup,
    mixing,
    near_duplicates,
    quotations,
    search,
    sharding,
    site_style,
    token_files,
    toxicity,
)
from hourlake.session import new_scratch_path

SHARDS = 8
VOCABULARY, END_ID = "byte_bpe_50k.json", 2

# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.52, "fr": 0.18, "de": 0.18, "es": 0.12}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the quarter of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels that are not held out."""
    labels = table(spark, data_dir, "labels").where(~held_out())
    return toxicity.fit_toxicity(table(spark, data_dir, "documents"), labels)


def train_language_classifier(spark: SparkSession, data_dir: str) -> mixing.DomainModel:
    """Train a language classifier on the documents labeled as high quality."""
    docs = table(spark, data_dir, "documents")
    high_quality = table(spark, data_dir, "labels").where(col("quality") == 1)
    labels = docs.select("doc_id", col("lang").alias("domain")).join(
        high_quality, "doc_id", "left_semi"
    )
    return mixing.fit_domains(docs, labels, list(LANGUAGE_WEIGHTS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the character span of its toxic passages."""
    scored = toxicity.score_toxicity(
        table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
        array_min("passages.start").alias("first_char"),
        array_max("passages.end").alias("end_char"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight contiguous shards of similar byte size."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, SHARDS, col("size")).select(
        *docs.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "offset",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, flagging the one to keep."""
    clusters = near_duplicates.find_duplicate_clusters(
        table(spark, data_dir, "documents")
    )
    return clusters.withColumn("keep", col("doc_id").eqNullSafe(col("class_id")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every fiftieth embedding by quantised inner product."""
    vectors = table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), search.quantise(col("embedding")).alias("vector")
    )
    neighbors = search.top_k(
        vectors.where(col("id") % 50 == 0), vectors, k=5, skip_own=True
    )
    return neighbors.withColumnRenamed("id", "vec_id")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    output_dir = new_scratch_path(spark)
    vocabulary_path = token_files.resolve_vocabulary_path(VOCABULARY)
    token_files.write_token_files(
        table(spark, data_dir, "documents"), output_dir, vocabulary_path, END_ID
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per benchmark item found in a document, and one per clean document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    annotated = decontamination.with_leaks(docs, table(spark, data_dir, "benchmark"))
    is_contaminated = (size("leaks") > 0).alias("contaminated")
    return annotated.select("doc_id", is_contaminated, inline_outer("leaks"))


def reply_ordered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations as chats in reply order, with quotes removed."""
    return quotations.format_chats(table(spark, data_dir, "conversations"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop document lines that duplicate an earlier line, allowing one word in 8 to differ."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_duplicate_lines(docs)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return site_style.extract_main_text(table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count in the largest target language mixture."""
    model = train_language_classifier(spark, data_dir)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    top_domain_pos = array_position("membership", array_max("membership")).cast("int")
    return mixing.with_sampling_rates(docs, model, LANGUAGE_WEIGHTS).select(
        "doc_id",
        element_at(lit(model.domains), top_domain_pos).alias("domain"),
        "membership",
        "n_tokens",
        "rate",
        "copies",
    )
