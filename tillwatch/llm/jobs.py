"""Jobs that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, length, lit, nvl, sha2

from tillwatch.llm import (
    contamination,
    language,
    pieces,
    quality,
    sharding,
    toxicity,
    warc,
)
from tillwatch.llm.deobfuscation import fit_deobfuscator
from tillwatch.llm.documents import is_held_out, read_corpus
from tillwatch.llm.line_dedup import remove_boilerplate_lines
from tillwatch.llm.near_duplicates import near_duplicate_groups
from tillwatch.llm.perspectives import rotate_perspectives
from tillwatch.sources import storage
from tillwatch.sources.tables import materialize

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
TOXICITY_THRESHOLD = 0.7
NEAR_DUPLICATE_THRESHOLD = 0.85


def encode_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids and check that they round-trip."""
    docs = read_corpus(spark, data_dir, "documents")
    model = pieces.load_model(model_path)
    n_tokens = array_size("token_ids").alias("n_tokens")
    return pieces.encode_verified(docs, model).select(
        "doc_id", "token_ids", n_tokens, "round_trip"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 40 shards of equal row count, by language, source and size."""
    text_bytes = nvl("text", lit("")).cast("binary")
    metadata = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        materialize(metadata), ["lang", "source", "size"], SHARDS
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus(spark, data_dir, "documents")
    train_labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    model = toxicity.fit_toxicity_model(docs, train_labels, fit_deobfuscator(docs))
    scored = toxicity.score_toxicity(docs, model)
    score = col("toxicity")
    predicted = (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out(), score.alias("score"), predicted)


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and a hash of the cleaned text."""
    cleaned = remove_boilerplate_lines(
        read_corpus(spark, data_dir, "documents")["doc_id", "text"]
    )
    text_hash = sha2(nvl("text", lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_hash)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted without the held-out documents."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = language.predict_language(
        docs, language.fit_language_profiles(docs.filter(~is_held_out()))
    )
    return scored.select(
        "doc_id", is_held_out(), "lang_pred", col("lang_score").alias("score")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule statistics, anomaly score and filter decision."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.evaluate_quality(docs, labels)
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per conversation and participant, with loss masks."""
    return rotate_perspectives(read_corpus(spark, data_dir, "conversations"))


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and read every record back through the index."""
    path = output_dir or storage.create_scratch_dir(spark)
    warc.write_archive(read_corpus(spark, data_dir, "pages"), path)
    records = warc.read_records(warc.read_index(spark, path), path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and select one to keep per group."""
    docs = read_corpus(spark, data_dir, "documents")
    return near_duplicate_groups(docs, NEAR_DUPLICATE_THRESHOLD).drop("row_key")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps the benchmark and which items it matches."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination.contamination_report(
        docs, contamination.find_overlaps(docs, benchmark)
    )
