"""Corpus test helpers. All texts, names, numbers and credentials in these tests are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import collect_dicts
from ticketlake.sources.literal import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "one",
    "\x00",
    "𝒳 naïve 😀\r\nΣΑΣ x",
    "a" * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "spans kept class_id row signals n_words quality group key start stream count".split()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    syllables = "an be ci do el fa gu hi jo ka lu mé no pa ri sö tu ve".split()

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice("the of and to in is that with".split())
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def create_corpus_df(spark, texts, partitions=3):
    """Create documents with ids starting at 0, plus extra columns to expose name collisions."""
    df = create_literal_df(spark, enumerate(texts), "doc_id long, text string")
    extra_columns = {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    return df.withColumns(extra_columns).repartition(partitions)


def collect_sorted(df, key="doc_id"):
    """Collect the rows as dicts, sorted by the ``key`` column."""
    return sorted(collect_dicts(df), key=lambda row: row[key])


def collect_column(df, column):
    return [row[column] for row in collect_sorted(df)]


def load_sample_texts(sample_data, scale="sf0.001"):
    table = pq.read_table(sample_data / scale / "documents.parquet").sort_by("doc_id")
    assert table["doc_id"].to_pylist() == list(range(len(table)))
    return table["text"].to_pylist()


def reference_components(n_nodes, edges):
    """Return the lowest node id in each node's connected component."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]


def assert_single_jvm_stage(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow", "Exchange"))
