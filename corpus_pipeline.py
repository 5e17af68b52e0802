"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage.
All stages except the last preserve the input columns. The first stage filters out null and blank
texts, but every stage accepts them, as well as an empty DataFrame; see each operator for its
behaviour. Stages that modify the text also recompute ``n_chars`` if that column is present.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm import near_duplicates, packing, passages, quality, secret_scan
from ticketlake.llm.corpus import read_table, step
from ticketlake.llm.queries import END_OF_DOCUMENT, TOKENIZER_FILENAME
from ticketlake.llm.tokenizer import get_tokenizer_path

# A repeated span counts as a passage if it meets either the byte or the word threshold.
PASSAGE_BYTES = 250
PASSAGE_WORDS = 51


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each repeated passage, without dropping rows."""
    deduplicated_df = passages.remove_repeats(
        docs, min_bytes=PASSAGE_BYTES, min_words=PASSAGE_WORDS
    )
    return _update_char_counts(deduplicated_df)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the text, without dropping rows."""
    return _update_char_counts(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    return packing.pack(
        packing.split_into_pieces(
            docs, get_tokenizer_path(TOKENIZER_FILENAME), END_OF_DOCUMENT
        )
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = step(stage(spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))
