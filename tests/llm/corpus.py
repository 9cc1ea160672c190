"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_in_order, get_physical_plan

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at ou ing wh sh".split(),
    "bb": "é ou en le ai que eau oi è ment eux ier tre ç".split(),
    "cc": "ка ро ли ну ст во де ми на то ще зы".split(),
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    id lot label size place count rank slot shard stripe score text_hash fingerprint first terms
    host path pattern offset length vector order spans clauses evidence toxic key_salt
""".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate text in a synthetic language where short words recur often, as in real prose."""
    syllables = SYLLABLES[lang]
    syllable_counts = rng.choices([1, 2, 3, 4], k=num_words)
    return " ".join(
        "".join(rng.choices(syllables, k=count)) for count in syllable_counts
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` plus all ``CONFLICTING_COLUMNS``."""
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named like the operators' own to expose column name collisions."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python, pandas or Arrow operators."""
    assert not [
        keyword
        for keyword in ("Python", "Pandas", "Arrow")
        if keyword in get_physical_plan(df)
    ]


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_sizes = Counter(
        partition_id
        for partition_id, *_ in collect_in_order(df, "spark_partition_id()", "*")
    )
    return max(partition_sizes.values()) / partition_sizes.total()
