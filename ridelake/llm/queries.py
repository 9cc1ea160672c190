"""Predefined queries that each apply one operator to a full corpus table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ridelake.llm.decontamination import flag_leaks
from ridelake.llm.language_id import fit_language_model, identify_languages
from ridelake.llm.neighbours import build_index, search_index
from ridelake.llm.packing import chunk_documents, pack_chunks
from ridelake.llm.pii import find_pii
from ridelake.llm.sharding import Shard, ShardTree, assign_shards
from ridelake.llm.simhash import simhash_groups
from ridelake.llm.tables import read_corpus_table
from ridelake.llm.token_counts import UnigramVocabulary, count_tokens
from ridelake.llm.tokenizing import read_tokenizer_file, tokenizer_path
from ridelake.llm.toxicity import fit_toxicity_model, score_toxicity

SHARD_TREE = ShardTree.regular(regions=2, racks_per_region=4, shards_per_rack=5)
NEXT_SHARD = Shard("region-0", "rack-0")
COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards, and report its shard after scaling to 41.

    ``size`` is the text's UTF-8 length plus a 16-byte record header. ``law`` is always ``key``:
    placement depends only on the id, and rebalancing moves documents only to the new shard.
    """
    records = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    rebalanced_shard = SHARD_TREE.extended(NEXT_SHARD).shard_of(col("doc_id"))
    return assign_shards(records, SHARD_TREE).select(
        *records.columns,
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
        "region",
        "rack",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ``contaminated`` documents, with the matching benchmark items and their similarity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document with a unigram model of a public vocabulary's pieces and scores."""
    model = read_tokenizer_file(spark, tokenizer_path(COUNTING_VOCABULARY))
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs, UnigramVocabulary.from_sentencepiece(model))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(folds=4) == 2
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(build_index(embeddings), embeddings.filter("vec_id % 20 = 0"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return their positions and checksums."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = chunk_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% ``held_out`` labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(folds=5) == 0
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the ``BASE_PII_KINDS``."""
    pii_df = find_pii(read_corpus_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word-shingle SimHash and its group's minimum id (3-bit radius)."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _assign_fold(folds: int) -> Column:
    """Hash ``doc_id`` into one of ``folds`` folds. A null id is treated as an empty string."""
    return expr(f"crc32(coalesce(string(doc_id), '')) % {folds}")
