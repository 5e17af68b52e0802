"""Tests for the corpus operator CLI. The texts and phone number are synthetic."""

from tests.llm.support import collect_column, create_corpus_df
from tests.support import collect_tuples
from ticketlake.llm.__main__ import main
from ticketlake.llm.pii_examples import generate_labelled_examples


def test_encode_decode_and_pack_read_and_write_parquet(spark, tmp_path):
    input_path, encoded_path, decoded_path, packed_path = (
        str(tmp_path / name) for name in "abcd"
    )
    create_corpus_df(spark, ["Hello world", None]).write.parquet(input_path)
    main(["encode", input_path, encoded_path])
    main(["decode", encoded_path, decoded_path])
    assert collect_column(spark.read.parquet(decoded_path), "text") == [
        "hello</w> world</w>",
        "",
    ]
    main(["pack", input_path, packed_path, "--capacity", "4"])
    assert collect_tuples(spark.read.parquet(packed_path), "doc_ids", "lengths") == [
        ([0, 1], [3, 1])
    ]


def test_trained_models_persist_across_runs(spark, tmp_path):
    input_path, labelled_path, lm_path, pii_model_path, scored_path, redacted_path = (
        str(tmp_path / name) for name in "abcdef"
    )
    create_corpus_df(spark, ["Call (415) 555-0132 now", None]).write.parquet(input_path)
    main(["train-language-model", input_path, lm_path])
    main(["score", input_path, scored_path, "--model", lm_path])
    assert collect_column(spark.read.parquet(scored_path), "n_known") == [5, 1]
    generate_labelled_examples(spark, 600).write.parquet(labelled_path)
    main(["train-pii", labelled_path, pii_model_path])
    main(["redact-pii", input_path, redacted_path, "--model", pii_model_path])
    assert collect_column(spark.read.parquet(redacted_path), "text") == [
        "Call [PII] now",
        None,
    ]


def test_filter_licenses_drops_blocked_categories(spark, tmp_path):
    input_path, output_path = (str(tmp_path / name) for name in "ab")
    notices = ["All rights reserved.", "Released under the MIT License.", None]
    create_corpus_df(spark, notices).write.parquet(input_path)
    main(
        ["filter-licenses", input_path, output_path, "--refuse", "proprietary", "none"]
    )
    assert collect_column(spark.read.parquet(output_path), "doc_id") == [1]
