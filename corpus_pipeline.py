"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage processes the full output of the previous one. Results are materialized in shared storage
and read back, so losing an executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation and returns empty output for empty
input. Extra columns pass through unchanged, whatever their names, except a stage's documented
output columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, length

from tillwatch.llm import contamination, language, line_dedup, near_duplicates, pieces
from tillwatch.llm.documents import read_corpus
from tillwatch.sources.tables import run_materialized_stages


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus.

    Null, empty and letterless texts are dropped. Rows with a null `lang` are excluded from fitting
    but still scored; if no row is labelled, all texts with letters are kept. Ids and ties between
    languages do not affect the result, and duplicate rows are kept or dropped together.
    """
    return language.filter_by_language_score(docs, language.fit_language_profiles(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents from all but the document with the largest id.

    Rewrites `text` and `n_chars` and keeps every row, even if its text becomes empty. Null and
    empty texts are unchanged. Rows with the same id count as one document, and null ids sort first.
    """
    cleaned_df = line_dedup.remove_boilerplate_lines(docs, counts=False)
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates.

    Null ids sort last, and identical rows are deduplicated. Null, empty and blank texts never match
    other documents, so each is kept under its own id.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts never match, on either side. Each row is evaluated on its own text, even
    with a null or shared id, so duplicate rows are kept or dropped together.
    """
    overlaps = contamination.find_overlaps(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )
    return contamination.drop_contaminated(docs, overlaps)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece `token_ids` and the token count, `n_tokens`, for each text.

    All rows are kept, including duplicates. Null text yields nulls, and empty text yields no ids.
    """
    encoded_df = pieces.encode(docs, pieces.load_model())
    return encoded_df.withColumn("n_tokens", array_size("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the cleaned, tokenized result."""
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_materialized_stages(read_corpus(spark, sf_dir, "documents"), stages)
