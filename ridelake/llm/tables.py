"""Read corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from ``data_dir``, including any extra columns in its files.

    ``documents`` has the ``DOCUMENT_COLUMNS``; ``labels`` has ``doc_id`` and ``toxic``;
    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``; ``embeddings`` has ``vec_id``
    and ``embedding``; and ``pages`` has ``page_id`` and ``url``.
    """
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
