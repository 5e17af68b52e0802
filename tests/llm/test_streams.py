"""Test that column-expression scanners support Structured Streaming. The credential is synthetic."""

from tests.llm.support import create_corpus_df
from tests.support import collect_tuples
from ticketlake.llm import pii
from ticketlake.llm.secret_scan import redact_secrets


def test_redacts_pii_and_secrets_in_streaming_input(spark, tmp_path):
    input_path, output_path, checkpoint_path = (str(tmp_path / name) for name in "abc")
    create_corpus_df(
        spark, ["jo@mailhost.org has password=hunter2hunter2"]
    ).write.parquet(input_path)
    stream_df = spark.readStream.schema("doc_id long, text string").parquet(input_path)
    redacted_df = pii.redact_pii(redact_secrets(stream_df), pii.default_model(spark))
    writer = redacted_df.writeStream.trigger(availableNow=True)
    writer.start(output_path, checkpointLocation=checkpoint_path).awaitTermination()
    assert collect_tuples(spark.read.parquet(output_path)) == [
        (0, "[PII] has [SECRET]")
    ]
