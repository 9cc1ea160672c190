"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last return exactly the ``documents``
columns. Empty input gives empty output; see each operator for its handling of nulls and duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from ridelake.llm.decontamination import drop_contaminated
from ridelake.llm.language_id import fit_language_model, filter_by_language_score
from ridelake.llm.packing import pack_documents
from ridelake.llm.pii import redact_pii
from ridelake.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from ridelake.llm.simhash import SimHashSettings, drop_near_duplicates
from ridelake.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from ridelake.llm.tokenizing import tokenizer_path
from ridelake.runtime.scratch import scratch_folder, materialize_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or do not confidently match a corpus language."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    settings = SimHashSettings(shingle_words=3, radius=3)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), settings)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase an item in the ``benchmark`` table."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute ``n_chars``, without dropping any documents."""
    return redact_pii(docs.select(*DOCUMENT_COLUMNS)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks, with their token ``ids``, into 2048-token sequences."""
    packed = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet.

    The intermediate files are on shared storage, so losing an executor reruns only its own tasks.
    They are deleted on return, which is safe because packing checkpoints its chunks separately.
    """
    *filter_stages, (_, pack) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_folder(spark) as scratch_dir:
        for name, stage in filter_stages:
            docs = materialize_to_parquet(
                stage(spark, docs, sf_dir), scratch_dir / name
            )
        return pack(spark, docs, sf_dir)
