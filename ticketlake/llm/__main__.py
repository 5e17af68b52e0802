"""Apply one corpus operator to a Parquet table: ``python -m ticketlake.llm OPERATOR IN OUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ticketlake.llm import (
    embeddings,
    language_model,
    licenses,
    near_duplicates,
    packing,
    passages,
    pii,
    quality,
    secret_scan,
    tokenizer,
)
from ticketlake.llm.queries import END_OF_DOCUMENT, TOKENIZER_FILENAME
from ticketlake.session import build_session, tidy_run


def _resolve_tokenizer_path(args: argparse.Namespace) -> str:
    return args.tokenizer or tokenizer.get_tokenizer_path(TOKENIZER_FILENAME)


def _pack(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    pieces = packing.split_into_pieces(
        documents, _resolve_tokenizer_path(args), args.end_id, args.capacity
    )
    return packing.build_sequences(packing.pack(pieces, args.capacity))


def _score(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    spark = documents.sparkSession
    if args.model:
        model = language_model.LanguageModel.load(spark, args.model)
    else:
        model = language_model.train(spark.read.parquet(args.train_on or args.input))
    return language_model.score(documents, model)


def _redact_pii(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    spark = documents.sparkSession
    model = (
        pii.PiiModel.load(spark, args.model) if args.model else pii.default_model(spark)
    )
    return pii.redact_pii(documents, model)


_OPERATORS = {
    "filter-quality": lambda df, _: quality.drop_low_quality(df),
    "drop-duplicates": lambda df, _: near_duplicates.drop_near_duplicates(df),
    "remove-repeats": lambda df, args: passages.remove_repeats(
        df, min_bytes=args.min_bytes
    ),
    "redact-secrets": lambda df, _: secret_scan.redact_secrets(df),
    "redact-pii": _redact_pii,
    "find-licenses": lambda df, _: licenses.find_licenses(df),
    "filter-licenses": lambda df, args: licenses.drop_blocked_licenses(df, args.refuse),
    "score": _score,
    "encode": lambda df, args: tokenizer.encode(df, _resolve_tokenizer_path(args)),
    "decode": lambda df, args: tokenizer.decode(df, _resolve_tokenizer_path(args)),
    "pack": _pack,
    "duplicate-vectors": lambda df, _: embeddings.find_duplicate_vectors(df),
    "drop-duplicate-vectors": lambda df, _: embeddings.drop_duplicate_vectors(df),
}
_TRAINERS = {
    "train-language-model": lambda df, path: language_model.train(df).save(path),
    "train-pii": lambda df, path: pii.train(df).save(df.sparkSession, path),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected operator."""
    parser = argparse.ArgumentParser(
        prog="ticketlake.llm", description="Prepare a text corpus."
    )
    parser.add_argument("operator", choices=[*_OPERATORS, *_TRAINERS])
    parser.add_argument("input", help="Parquet table to read")
    parser.add_argument("output", help="new folder to write")
    parser.add_argument(
        "--tokenizer",
        help=f"tokenizer file (default: $TOKENIZER_DIR/{TOKENIZER_FILENAME})",
    )
    parser.add_argument(
        "--end-id", type=int, default=END_OF_DOCUMENT, help="id after a document"
    )
    parser.add_argument(
        "--capacity", type=int, default=packing.CAPACITY, help="ids per sequence"
    )
    parser.add_argument(
        "--min-bytes", type=int, default=passages.MIN_BYTES, help="shortest repeat"
    )
    parser.add_argument(
        "--refuse",
        nargs="+",
        default=licenses.BLOCKED_CATEGORIES,
        help="licence categories",
    )
    model_group = parser.add_mutually_exclusive_group()
    model_group.add_argument(
        "--train-on", help="documents for the language model (default: the input)"
    )
    model_group.add_argument(
        "--model", help="folder that train-language-model or train-pii wrote"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with tidy_run(spark):
        input_df = spark.read.parquet(args.input)
        if args.operator in _TRAINERS:
            _TRAINERS[args.operator](input_df, args.output)
        else:
            _OPERATORS[args.operator](input_df, args).write.parquet(args.output)


if __name__ == "__main__":
    main()
