"""Corpus loading and helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.session import configured, materialise

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitised_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitised, non-null ``text``."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitised_text().alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def step(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Materialise ``df`` to the shared directory, clean up its shuffle files and read it back."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialise(df, at_most)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow DataFrame that is joined to texts on ``doc_id``.

    It grows with the corpus, so it is never broadcast. Each task builds a hash table from its
    partition, which avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def hash_bucket(key: Column | str, num_buckets: Column | int) -> Column:
    """Assign rows evenly to buckets by hashing ``key``. Deterministic across task retries."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")
