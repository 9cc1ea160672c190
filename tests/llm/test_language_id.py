"""Tests for language identification: held-out accuracy, calibration and edge cases."""

import random
from dataclasses import replace

import numpy as np
import pytest

from ridelake.llm import language_id
from ridelake.llm.char_ngrams import BLANK_BUCKET, count_ngrams
from ridelake.llm.ftrl import FtrlOptimiser, fit_temperature, softmax
from ridelake.llm.language_id import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from ridelake.llm.queries import document_languages
from ridelake.llm.sparse import SparseRows
from ridelake.llm.tables import read_corpus_table
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_in_order, values

SETTINGS = LanguageSettings(sample_per_language=60)


def labelled(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    langs = ["aa"] * 300 + ["bb"] * 50 + ["cc"] * 30
    rows = [
        (n, generate_text(rng, rng.randint(5, 80), lang), lang)
        for n, lang in enumerate(langs)
    ]
    edge_cases = [
        (None, "", "aa"),
        (900, None, "only null texts"),
        (901, "unlabelled", None),
    ]
    return labelled(spark, rows + edge_cases + rows[:1] * 150)


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, SETTINGS)


def test_model_is_sparse_and_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    labels = list(SYLLABLES) * 40
    predicted = identify_languages(
        documents(spark, [generate_text(rng, 12, lang) for lang in labels]), model
    )
    assert collect_in_order(predicted, "lang_pred") == labels
    assert min(values(predicted, "score")) > 0.8
    assert model.languages == tuple(SYLLABLES)
    assert np.count_nonzero(model.weights) < 0.05 * model.weights.size


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(3)
    text = f"{'12 ' * 300_000}{generate_text(rng, 3, 'aa')} {generate_text(rng, 100_000, 'bb')}"
    assert values(identify_languages(documents(spark, [text]), model), "lang_pred") == [
        "bb"
    ]


def test_rejects_texts_without_letters_and_unknown_scripts(spark, model):
    valid_text = generate_text(random.Random(4), 30)
    non_alpha_rows = list(enumerate([None, "", " \n", "12 + 3", "́🚲"]))
    docs = make_documents_df(
        spark,
        [
            *non_alpha_rows,
            (5, "日本語"),
            (6, valid_text),
            (6, valid_text),
            (None, valid_text),
        ],
    )
    assert values(identify_languages(docs, model))[:5] == [
        (n, "und", 0.0) for n in range(5)
    ]
    filtered_df = filter_by_language_score(docs, model)
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        docs.columns,
        [6, 6, None],
    )
    assert values(filter_by_language_score(docs, model, min_score=0), "doc_id") == [
        5,
        6,
        6,
        None,
    ]


def test_model_is_independent_of_partitioning(training, model):
    retrained = fit_language_model(training.repartition(7), SETTINGS)
    assert (
        np.allclose(retrained.weights, model.weights)
        and retrained.temperature == model.temperature
    )


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0.0)), ("xx", ("xx", 1.0))])
def test_fits_model_with_zero_or_one_language(spark, lang, expected):
    docs = labelled(spark, [(1, "some words", lang), (2, "123", None)])
    model = fit_language_model(docs)
    assert values(identify_languages(docs, model)) == [(1, *expected), (2, "und", 0.0)]
    assert values(filter_by_language_score(docs, model), "doc_id") == [1]


def test_too_many_languages_raises(training, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_WEIGHTS", 2 << SETTINGS.bucket_bits)
    with pytest.raises(ValueError, match="Over 2 languages"):
        fit_language_model(training, SETTINGS)


def test_ngram_counts_ignore_case_and_other_texts_in_batch():
    batched = count_ngrams(["xyz", "ABab", "q"], longest=2, bucket_bits=18)
    single = count_ngrams(["abab"], longest=2, bucket_bits=18)
    middle_row = slice(batched.starts[1], batched.starts[2])
    assert batched.columns[middle_row].tolist() == single.columns.tolist()
    assert batched.values[middle_row].tolist() == single.values.tolist()
    assert sorted(single.values[single.columns != BLANK_BUCKET]) == [1, 1, 1, 2, 2, 2]


def test_l1_penalty_zeroes_uninformative_feature():
    labels = np.arange(200) % 2
    columns = np.column_stack([labels, np.full(200, 2)]).ravel()
    examples = SparseRows(np.full(200, 2), columns, np.ones(400))
    for l1, expect_zero in [(0, False), (2, True)]:
        ftrl = replace(FtrlOptimiser(), l1=l1)
        state = np.zeros((3, 2, 2))
        ftrl.learn(state, examples, labels)
        weights = ftrl.weights(state)
        assert weights[:2].argmax(axis=1).tolist() == [0, 1]
        assert (weights[2] == 0).all() == expect_zero


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = np.array([rng.choice(3, p=row) for row in softmax(logits)])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_query_is_accurate_and_ignores_held_out_labels(spark, sample, tmp_path):
    docs = read_corpus_table(spark, sample, "documents")
    result = document_languages(spark, sample)
    assert (
        np.mean(
            values(result.join(docs, "doc_id").filter("held_out"), "lang_pred = lang")
        )
        > 0.95
    )
    corrupted_lang_expr = "if(crc32(string(doc_id)) % 4 = 2, 'zz', lang) AS lang"
    docs.selectExpr(
        "doc_id", "text", corrupted_lang_expr, "'x' AS source", "n_chars"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert values(document_languages(spark, str(tmp_path))) == values(result)
