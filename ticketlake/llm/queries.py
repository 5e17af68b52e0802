"""Queries that run each corpus operator on a directory of tables and report counts and digests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm import (
    embeddings,
    language_model,
    licenses,
    near_duplicates,
    packing,
    passages,
    pii,
    pii_candidates,
    quality,
    secret_scan,
    tokenizer,
)
from ticketlake.llm.corpus import hint_shuffle_hash, read_table
from ticketlake.llm.spans import total

TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether deduplication keeps it."""
    return near_duplicates.find_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing every 400-byte window that repeats in the corpus.

    The last three columns report repeated passages of over 50 words. These include passages
    shorter than 400 bytes, which are not removed from the text.
    """

    def sum_span_lengths(spans: Column | str) -> Column:
        return total(F.transform(spans, lambda span: span["end"] - span["start"])).cast(
            "long"
        )

    documents = read_table(spark, data_dir, "documents")
    deduplicated = passages.cut_repeats(documents, keep_first=False)
    word_repeats = hint_shuffle_hash(
        passages.find_word_repeats(documents, keep_first=False)
    )
    word_spans = F.coalesce("word_spans", F.array())
    return deduplicated.join(word_repeats, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        sum_span_lengths(word_spans).alias("n_passage_words"),
        F.size(word_spans).cast("long").alias("n_passages"),
        (F.size(word_spans) > 0).alias("has_repeated_passage"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return tokenizer.round_trip(
        documents, tokenizer.get_tokenizer_path(TOKENIZER_FILENAME)
    ).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials detected in each document."""
    findings = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(findings, secret_scan.BASE_KINDS)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    findings = pii.find_pii(
        read_table(spark, data_dir, "documents"), pii.default_model(spark)
    )
    return _build_span_report(findings, pii_candidates.BASE_KINDS)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences declared in each document and how restrictive they are."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 4,096-token training sequences."""
    documents = read_table(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(
        documents, tokenizer.get_tokenizer_path(TOKENIZER_FILENAME), END_OF_DOCUMENT
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("packed_ids")).drop("packed_ids")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges and connected component at a cosine similarity of 0.95."""
    return embeddings.find_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 90% of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = language_model.train(documents.filter(~held_out))
    return language_model.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.statistics.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the quality filter."""
    return quality.assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
        F.array_join("objections", ",").alias("objections"),
    )


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
