"""End-to-end tests that each pipeline stage's output carries through to the packed sequences.

The texts and the email address are synthetic.
"""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ridelake.runtime.location import Location
from ridelake.runtime.scratch import get_checkpoint_dir, materialize_to_parquet
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import values

RNG = random.Random(1)
BENCHMARK_ITEM = generate_text(RNG, 30)
CLEAN_DOCS = [(generate_text(RNG, 150, lang), lang) for lang in ["aa", "bb"] * 15]
PII_DOC = (f"{generate_text(RNG, 80)} jo@mail.example", None)
REJECTED_DOCS = [
    (None, "aa"),
    ("", None),
    ("12 34 56", "bb"),
    (CLEAN_DOCS[0][0].upper(), "aa"),
    (f"{generate_text(RNG, 50_000)} {BENCHMARK_ITEM}", "aa"),
]


def write_corpus(corpus_dir, rows: list[tuple[str | None, str | None]]) -> str:
    columns = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    schema = pa.schema({**columns, "source": pa.string(), "n_chars": pa.int64()})
    docs = [dict(zip(columns, (n, *row))) for n, row in enumerate(rows)]
    pq.write_table(
        pa.Table.from_pylist(docs + docs[1:2], schema), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [*CLEAN_DOCS, PII_DOC, *REJECTED_DOCS])
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize_to_parquet(
            stage(spark, add_conflicting_columns(docs), corpus_dir),
            Location(spark, corpus_dir),
        )
        assert name == "packing" or result.dtypes == docs.dtypes
        docs = stage_outputs[name] = result
    expected_ids = list(range(31))
    assert {name: values(df, "doc_id") for name, df in stage_outputs.items()} == {
        "language_id": sorted([*expected_ids, 1, 34, 35]),
        "near_dedup": [*expected_ids, 35],
        "decontamination": expected_ids,
        "pii": expected_ids,
        "packing": expected_ids,
    }
    texts = [
        text.replace("jo@mail.example", "<EMAIL>") for text, _ in [*CLEAN_DOCS, PII_DOC]
    ]
    assert values(stage_outputs["pii"], "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in enumerate(texts)
    ]
    assert values(corpus_pipeline.run(spark, corpus_dir)) == values(
        stage_outputs["packing"]
    )
    assert Location(spark, get_checkpoint_dir(spark)).glob("_working-*") == []


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["empty", "only nulls"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input_and_null_rows(
    spark, tmp_path, name, stage, rows
):
    corpus_dir = write_corpus(tmp_path, rows)
    result = stage(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    assert len(values(result)) == (0 if name == "language_id" else len(rows))
