"""Tests for context-aware toxicity scoring. All abusive sentences here are synthetic."""

import random

import numpy as np
import pytest

from ridelake.llm.abuse_grammar import ClauseScorer
from ridelake.llm.descent import minimise
from ridelake.llm.insult_lexicon import SEED_INSULTS
from ridelake.llm.queries import toxicity_scores
from ridelake.llm.tables import read_corpus_table
from ridelake.llm.toxicity import fit_toxicity_model, score_toxicity
from ridelake.llm.transducers import Transducer
from tests.llm.corpus import documents, make_documents_df, generate_text
from tests.support import collect_in_order, values

SYNTHETIC_TOXIC_WORDS = ["grobnik", "zvarl", "klumf", "drezzik"]


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


@pytest.mark.parametrize(
    "text, weights",
    [
        ("what a fool", [1]),
        ("you are a fool", [2.5]),
        ("fool that you are", [2.5]),
        ("a fool and a fool. fine; a fool", [2, 1]),
        ("you are not a fool", [0.125]),
        ("i don't like you, fool", [2.5]),
        ("not clever but a fool", [1]),
        ("the paper said the man is a fool", [0.05]),
        ('the sign read "stop. you fool" and a fool took it', [1.125]),
        ('an open " mark\nfool', [1]),
        ("i will kill you", [10]),
        ("i'll kill the process", [0.1]),
        ("i will never hurt you", [0.5]),
        ("she wrote: i will kill you", [0.5]),
        ("smoking can kill you", []),
        ("foolish words", []),
    ],
)
def test_clause_weight_depends_on_target_negation_and_reported_speech(text, weights):
    actual = [weight for _, weight in ClauseScorer({"fool": 1.0}).abusive_clauses(text)]
    assert actual == pytest.approx(weights)


@pytest.mark.parametrize("seed", range(10))
def test_composed_transducer_weight_matches_sequential_application(seed):
    rng = random.Random(seed)

    def make_random_transducer() -> Transducer:
        def make_arcs():
            return [
                (rng.choice("ab"), rng.random(), rng.randrange(3)) for _ in range(2)
            ]

        return Transducer(
            [{"a": make_arcs(), "b": make_arcs()} for _ in range(3)], frozenset({0, 1})
        )

    def transduce(transducer: Transducer, word: str) -> list[tuple[str, float]]:
        paths = [("", 1.0, 0)]
        for symbol in word:
            paths = [
                (t + o, w * f, n)
                for t, w, s in paths
                for o, f, n in transducer.arcs[s][symbol]
            ]
        return [
            (text, weight)
            for text, weight, state in paths
            if state in transducer.finals
        ]

    first = make_random_transducer()
    second = make_random_transducer()
    word = "abba"
    sequential_weight = sum(
        w * f
        for intermediate, w in transduce(first, word)
        for _, f in transduce(second, intermediate)
    )
    composed_weight = first.compose(second).total_weight(
        [[(symbol, 1.0)] for symbol in word]
    )
    assert composed_weight == pytest.approx(sequential_weight)


def test_learns_insults_but_not_benign_words_from_duplicated_text(spark):
    rng = random.Random(1)

    def make_text(toxic: bool) -> str:
        words = generate_text(rng, 60).split() + rng.sample(
            SYNTHETIC_TOXIC_WORDS, 2 * toxic
        )
        return " ".join(rng.sample(words, len(words)))

    is_toxic = [n % 8 == 0 for n in range(1000)]
    texts = [
        *map(make_text, is_toxic),
        *[f"harmless bystander {make_text(True)}"] * 300,
    ]
    docs_df = documents(spark, texts)
    label_rows = [(n, int(n >= 1000 or is_toxic[n])) for n in range(200, 1300)]
    model = fit_toxicity_model(docs_df, labels(spark, label_rows), sample_size=1000)
    assert (
        set(SYNTHETIC_TOXIC_WORDS) <= model.insults.keys()
        and "bystander" not in model.insults
    )
    assert (
        collect_in_order(score_toxicity(docs_df, model), "score >= 0.5")[:200]
        == is_toxic[:200]
    )
    unseen_forms_df = documents(
        spark, ["you grobniks, you zvarlish klumfs", "a harmless bystander"]
    )
    assert collect_in_order(score_toxicity(unseen_forms_df, model), "score >= 0.5") == [
        True,
        False,
    ]


def test_default_model_scores_edge_case_rows_without_usable_labels(spark):
    text_ending_in_insult = f"{generate_text(random.Random(2), 200_000)} you idiot"
    harmless = list(enumerate([None, "", "?!", "You are not an idiot."]))
    abusive = [(4, text_ending_in_insult), (5, "IDIOT"), (5, "IDIOT"), (None, "idiot")]
    docs_df = make_documents_df(spark, harmless + abusive)
    model = fit_toxicity_model(docs_df, labels(spark, [(None, 1), (1, None), (99, 1)]))
    scored_df = score_toxicity(docs_df, model)
    assert collect_in_order(scored_df, "score >= 0.5") == [False] * 4 + [True] * 4
    assert all(0 < score < 1 for score in values(scored_df, "score"))
    assert collect_in_order(scored_df, "clauses.clause")[3] == ["you are not an idiot"]


def test_labels_can_remove_seed_insult(spark):
    docs_df = documents(spark, ["the loser pays"] * 200 + ["hard to tell"] * 200)
    model = fit_toxicity_model(
        docs_df, labels(spark, [(n, int(n >= 380)) for n in range(400)])
    )
    assert "loser" not in model.insults and "idiot" in model.insults


def test_learns_less_frequent_insults(spark):
    docs_df = documents(spark, ["zva"] * 40 + ["klu"] * 20 + ["fine"] * 200)
    labels_df = labels(spark, [(n, int(n < 60)) for n in range(260)])
    assert fit_toxicity_model(docs_df, labels_df).insults.keys() - SEED_INSULTS == {
        "zva",
        "klu",
    }


@pytest.mark.parametrize("words, copies", [(21_000, 100), (4000, 700)])
def test_learns_all_insults_when_one_long_toxic_text_has_a_third_of_labels(
    spark, words, copies
):
    rng = random.Random(3)
    # The long text consists of meaningless synthetic tokens.
    noise_text = " ".join(f"q{i:05}" for i in range(words))
    abusive = [
        f"{generate_text(rng, 20)} {insult}" for insult in SYNTHETIC_TOXIC_WORDS * 10
    ]
    harmless = [generate_text(rng, 20) for _ in range(2 * copies - len(abusive))]
    docs_df = documents(spark, [*harmless, *abusive, *[noise_text] * copies])
    labels_df = labels(spark, [(n, int(n >= len(harmless))) for n in range(3 * copies)])
    model = fit_toxicity_model(docs_df, labels_df)
    assert set(SYNTHETIC_TOXIC_WORDS) <= model.insults.keys()
    unseen_df = documents(
        spark, [*(f"you {insult}" for insult in SYNTHETIC_TOXIC_WORDS), "you q00007"]
    )
    assert collect_in_order(score_toxicity(unseen_df, model), "score >= 0.5") == [
        True
    ] * 4 + [False]


@pytest.mark.parametrize("seed", range(5))
def test_minimise_finds_known_minimum_with_active_bounds(seed):
    rng = np.random.default_rng(seed)
    factors = rng.standard_normal((40, 30))
    hessian = factors.T @ factors + np.eye(30)
    optimum = np.maximum(0, rng.standard_normal(30))

    def objective(points):
        quadratic_grads = (points - optimum) @ hessian
        linear_grad = 1.0 * (optimum == 0)
        losses = ((quadratic_grads / 2 + linear_grad) * (points - optimum)).sum(axis=1)
        return (
            losses,
            quadratic_grads + linear_grad,
            np.tile(hessian.diagonal(), (len(points), 1)),
        )

    assert minimise(objective, np.ones(30), np.zeros(30)) == pytest.approx(
        optimum, abs=0.01
    )


def test_empty_input_returns_no_scores(spark):
    empty_df = documents(spark, [])
    assert (
        values(
            score_toxicity(empty_df, fit_toxicity_model(empty_df, labels(spark, [])))
        )
        == []
    )


def test_query_is_accurate_on_held_out_labels(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    scored_df = toxicity_scores(spark, data_dir).join(labels_df, "doc_id")
    toxic, predicted = np.array(
        values(scored_df.filter("held_out"), "toxic", "predicted")
    ).T
    assert predicted[toxic == 1].mean() > 0.85
    assert predicted[toxic == 0].mean() < 0.01
