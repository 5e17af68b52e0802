"""End-to-end tests for the corpus pipeline. All texts and credentials are synthetic."""

import string
import struct

import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    create_corpus_df,
    generate_text,
)
from tests.support import collect_tuples
from ticketlake.llm import queries
from ticketlake.llm.corpus import step
from ticketlake.llm.tokenizer import get_tokenizer_path


def test_pipeline_applies_all_stages(spark, tmp_path):
    passage = generate_text(0, 51)
    expected_texts = {
        0: generate_text(1, 200),
        1: f"{generate_text(2, 100)}:{passage};{generate_text(3, 50)}",
        2: f"{generate_text(4, 100)},.{generate_text(5, 50)}",
        3: f"{generate_text(6, 100)} [SECRET] end",
    }
    texts = [
        expected_texts[0],
        expected_texts[1],
        expected_texts[2].replace(",.", f",{passage}."),
    ]
    texts += [
        expected_texts[3].replace("[SECRET]", "password=hunter2hunter2"),
        expected_texts[0],
        expected_texts[0] + " more",
    ]
    texts += [" | ".join(generate_text(7, 100).split()), *EDGE_CASE_TEXTS]
    create_corpus_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    packed_rows = collect_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "packed_ids", "sequence_id"
    )
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        get_tokenizer_path(queries.TOKENIZER_FILENAME)
    )
    actual = {
        doc_id: [n for (n,) in struct.iter_unpack("<I", ids)]
        for doc_id, ids, _ in packed_rows
    }
    assert actual == {
        doc_id: reference_tokenizer.encode(text).ids + [1]
        for doc_id, text in expected_texts.items()
    }
    assert len({sequence_id for *_, sequence_id in packed_rows}) == 1


def test_removes_repeated_passages_of_51_short_words_but_not_50(spark):
    letters = " ".join(string.ascii_letters[:51])
    numbers, below_threshold = (
        " ".join(map(str, values)) for values in (range(100, 151), range(200, 250))
    )
    texts = [
        text
        for passage in (letters, numbers, below_threshold)
        for text in (passage, f"so <{passage}> on")
    ]
    deduplicated_df = corpus_pipeline.remove_repeated_passages(
        spark, create_corpus_df(spark, texts), ""
    )
    assert collect_column(deduplicated_df, "text") == [
        letters,
        "so <> on",
        numbers,
        "so <> on",
        *texts[4:],
    ]


def test_stages_that_modify_text_update_n_chars(spark):
    texts = [
        generate_text(0, 80),
        f"naïve {generate_text(0, 80)} end",
        "so password=hunter2hunter2",
        None,
    ]
    documents_df = create_corpus_df(spark, texts).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    for stage in (
        corpus_pipeline.remove_repeated_passages,
        corpus_pipeline.redact_secrets,
    ):
        result_df = stage(spark, documents_df, "")
        lengths = dict(collect_tuples(result_df, "text", "n_chars"))
        assert result_df.dtypes == documents_df.dtypes and lengths.keys() != set(texts)
        assert lengths == {text: text and len(text) for text in lengths}


def test_empty_input_preserves_schema_until_final_stage(spark):
    df = input_df = create_corpus_df(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = step(stage(spark, df, ""))
    assert collect_tuples(df) == []
