"""Tests that verbatim and paraphrased benchmark items are detected and clean documents are kept."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm.alignment import lcs_length, has_common_ngram
from ridelake.llm.batches import split_words
from ridelake.llm.benchmark_items import iter_benchmark_chunks
from ridelake.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    flag_leaks,
)
from ridelake.llm.match_bounds import NgramPrefilter, LcsUpperBound
from ridelake.llm.passages import Passages
from ridelake.llm.randomised_svd import randomised_svd
from tests.llm.corpus import documents, make_documents_df, generate_text
from tests.plan_guard import set_job_name, recorded_plans
from tests.support import values

RNG = random.Random(2)
BENCHMARK_ITEMS = [
    generate_text(RNG, num_words) for num_words in (15, 20, 30, 45, 60, 200) * 4
]


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")


def surround_with_random_text(passage: str, rng: random.Random) -> str:
    before, after = (generate_text(rng, rng.randrange(300)) for _ in range(2))
    return f"{before} {passage} {after}"


def perturb_words(text: str, step: int, rng: random.Random) -> str:
    words = text.split()
    words[step - 1 :: step] = [
        generate_text(rng, 1, "bb") for _ in words[step - 1 :: step]
    ]
    return " ".join(words)


@pytest.mark.parametrize(
    "settings",
    [LeakSettings(), LeakSettings(block_bytes=4000), LeakSettings(volume_bytes=6000)],
    ids=["one block", "three blocks", "two volumes"],
)
def test_detects_verbatim_reformatted_paraphrased_and_truncated_items(spark, settings):
    rng = random.Random(3)
    transforms = [
        lambda item: item,
        lambda item: item.upper().replace(" ", " |\n“"),
        lambda item: perturb_words(item, 4, rng),
        lambda item: " ".join(item.split()[:30]),
    ]
    injected = [
        (item_id, transform(item))
        for transform in transforms
        for item_id, item in enumerate(BENCHMARK_ITEMS)
    ]
    reversed_items = [" ".join(reversed(item.split())) for item in BENCHMARK_ITEMS]
    phrases = [" ".join(item.split()[3:8]) for item in BENCHMARK_ITEMS]
    texts = [
        surround_with_random_text(text, rng)
        for text in [*(p for _, p in injected), *reversed_items, *phrases]
    ]
    leaks = find_leaks(
        documents(spark, texts), benchmark(spark, BENCHMARK_ITEMS), settings
    )
    assert values(leaks, "doc_id", "item_id") == list(
        enumerate(item_id for item_id, _ in injected)
    )


def test_loose_paraphrase_is_detected_only_with_answer(spark):
    rng = random.Random(4)
    question = BENCHMARK_ITEMS[3]
    answer = "Forty-two apples"
    paraphrase = perturb_words(question, 2, rng)
    texts = [
        surround_with_random_text(text, rng)
        for text in (f"{paraphrase}: forty two apples!", paraphrase, answer)
    ]
    items = spark.createDataFrame(
        [("q", question, answer)], ["item_id", "text", "answer"]
    )
    leaks = find_leaks(documents(spark, texts), items)
    assert values(
        leaks, "doc_id", "item_id", "answer_found", "round(lcs_share, 1)"
    ) == [(0, "q", True, 0.5)]


def test_detects_paraphrase_with_all_rare_words_replaced(spark):
    rng = random.Random(8)
    common_words = [f"w{i}" for i in range(40)]

    def make_item(item_id: int, rare_prefix: str) -> str:
        words = random.Random(item_id).sample(common_words, 30)
        words[1::3] = [f"{rare_prefix}{item_id}x{position}" for position in range(10)]
        return " ".join(words)

    clean_texts = [" ".join(rng.choices(common_words, k=300)) for _ in range(100)]
    docs = documents(
        spark, [*(make_item(i, "swapped") for i in range(20)), *clean_texts]
    )
    items = benchmark(spark, [make_item(i, "rare") for i in range(20)])
    # Disable the cosine filter so that matching depends only on word overlap.
    leaks = find_leaks(docs, items, LeakSettings(min_cosine=-1))
    assert values(leaks, "doc_id", "item_id") == [(i, i) for i in range(20)]


@pytest.mark.parametrize("vocabulary", [3, 30, 3000])
def test_lcs_bound_and_ngram_prefilter_never_underestimate_overlap(vocabulary):
    rng = np.random.default_rng(vocabulary)
    terms = rng.integers(vocabulary, size=400).astype(np.uint16)
    items = [terms[size : 2 * size] for size in (1, 5, 20, 63, 64, 65, 200)]
    ngram_sizes = np.array([1, 5, 4, 13, 13, 20, 13])
    item_indices = rng.integers(len(items), size=500)
    starts, stops = np.sort(rng.integers(len(terms) + 1, size=(2, 500)), axis=0)
    bounds = LcsUpperBound(items).at_most(item_indices, terms, starts, stops)
    is_candidate = NgramPrefilter(items, ngram_sizes).possible(
        item_indices, terms, starts, stops
    )
    for i, item_index in enumerate(item_indices):
        item = items[item_index].tolist()
        window = terms[starts[i] : stops[i]].tolist()
        exact = lcs_length(item, window)
        assert (
            bounds[i] == exact
            if len(item) <= 64 and vocabulary < 1024
            else bounds[i] >= exact
        )
        assert is_candidate[i] or not has_common_ngram(
            item, window, ngram_sizes[item_index]
        )
    assert not is_candidate.all()


def test_drop_contaminated_handles_nulls_duplicates_and_long_texts(spark, either_join):
    long_text = f"{generate_text(random.Random(5), 200_000)} {BENCHMARK_ITEMS[0]}"
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "fine"),
        (4, "fine"),
        (5, "same id"),
        (None, "ok"),
    ]
    contaminated_rows = [
        (5, BENCHMARK_ITEMS[1]),
        (6, long_text),
        (7, BENCHMARK_ITEMS[1]),
        (7, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[0]),
    ]
    docs = make_documents_df(spark, clean_rows + contaminated_rows)
    items = benchmark(spark, [*BENCHMARK_ITEMS[:2], None, "", "fine"])
    result = drop_contaminated(docs, items)
    assert result.columns == docs.columns
    assert values(result, "doc_id", "text") == clean_rows


def test_flags_rows_by_text_regardless_of_doc_id(spark, either_join):
    rows = [
        (1, None),
        (2, "clean"),
        (2, BENCHMARK_ITEMS[1]),
        (2, BENCHMARK_ITEMS[1]),
        (None, "ok"),
        (None, BENCHMARK_ITEMS[0]),
    ]
    flagged = flag_leaks(
        make_documents_df(spark, rows), benchmark(spark, BENCHMARK_ITEMS[:2])
    )
    assert values(
        flagged, "doc_id", "contaminated", "array_join(item_ids, ',')", "lcs_share"
    ) == [
        (1, False, "", 0),
        (2, False, "", 0),
        (2, True, "1", 1),
        (2, True, "1", 1),
        (None, False, "", 0),
        (None, True, "0", 1),
    ]


def test_scans_documents_once_with_multiple_benchmark_blocks(spark, tmp_path):
    documents(spark, BENCHMARK_ITEMS).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    set_job_name(spark, "leaks")
    with recorded_plans(spark) as plans:
        rows = flag_leaks(
            docs, benchmark(spark, BENCHMARK_ITEMS), LeakSettings(block_bytes=4000)
        ).collect()
    assert [row.contaminated for row in rows] == [True] * len(BENCHMARK_ITEMS)
    assert (
        "".join(plans["leaks"]).count("ReadSchema: struct<doc_id:bigint,text:string>")
        == 1
    )


def test_block_decodes_only_its_own_terms_when_vocabulary_exceeds_uint16(spark):
    items = [" ".join(f"w{n}" for n in range(start, 70_000, 4)) for start in range(4)]
    [chunk] = iter_benchmark_chunks(
        benchmark(spark, items), volume_bytes=1 << 20, min_words=1
    )
    encoded = chunk.vocabulary.encode(pa.array(items))
    blocks = list(chunk.blocks(block_bytes=1, closing_words=2))
    assert [block.ids.to_pylist() for block in blocks] == [[0], [1], [2], [3]]
    for i, block in enumerate(blocks):
        decoded = block.decode(encoded)
        assert decoded.pop(i).tolist() == block.questions[0].tolist()
        assert len(set(block.questions[0])) == 17_500 and not np.any(decoded)


def test_detects_item_that_appears_in_a_third_of_the_corpus(spark):
    rng = random.Random(6)
    texts = [
        surround_with_random_text(BENCHMARK_ITEMS[0] if n % 3 == 0 else "", rng)
        for n in range(300)
    ]
    assert values(
        find_leaks(documents(spark, texts), benchmark(spark, BENCHMARK_ITEMS)), "doc_id"
    ) == list(range(0, 300, 3))


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert (
        values(find_leaks(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)))
        == []
    )
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
    unflagged = flag_leaks(documents(spark, BENCHMARK_ITEMS), benchmark(spark, []))
    assert values(unflagged, "contaminated") == [False] * len(BENCHMARK_ITEMS)


@pytest.mark.parametrize("power_iterations, tolerance", [(0, 0.05), (2, 1e-6)])
def test_randomised_svd_matches_exact_svd(power_iterations, tolerance):
    matrix = np.random.default_rng(0).standard_normal((300, 80)) * 0.7 ** np.arange(80)
    singular_values, vectors = randomised_svd(
        lambda x: matrix.T @ (matrix @ x), 80, 5, power_iterations
    )
    _, exact_values, exact_vectors = np.linalg.svd(matrix)
    assert singular_values == pytest.approx(exact_values[:5], rel=tolerance)
    assert np.abs(np.diag(exact_vectors[:5] @ vectors)) == pytest.approx(
        np.ones(5), abs=tolerance
    )


def test_passages_cover_each_text_and_sparse_counts_match_dense():
    rng = np.random.default_rng(1)
    texts = [rng.integers(9, size=size).astype(np.uint16) for size in (0, 3, 8, 9, 21)]
    passages = Passages.of(texts, stride=4)
    spans = list(zip(passages.texts, passages.starts))
    assert spans == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 4),
        *((4, n) for n in range(0, 20, 4)),
    ]
    dense = np.array(
        [np.bincount(texts[t][start : start + 8], minlength=9) for t, start in spans]
    )
    dense[:, 0] = 0
    assert passages.counts.times(np.eye(9)).tolist() == dense.tolist()
    assert (
        passages.counts.transposed(9).times(np.eye(len(spans))).tolist()
        == dense.T.tolist()
    )


def test_split_words_keeps_unicode_letters_marks_and_digits():
    texts = pa.array(["skipped", "It's ÉTÉ—2x!", None, " … ", "हिन्दी_text"])[1:]
    words = split_words(texts).to_pylist()
    assert words == [["it", "s", "été", "2x"], None, None, ["हिन्दी", "text"]]


@pytest.mark.parametrize("seed", range(20))
def test_lcs_length_matches_dynamic_programming_reference(seed):
    rng = random.Random(seed)
    first, second = (rng.choices(range(5), k=rng.randrange(90)) for _ in range(2))
    row = [0] * (len(second) + 1)
    for term in first:
        prev_row, row = row, [0]
        for j, other in enumerate(second):
            row.append(
                prev_row[j] + 1 if term == other else max(prev_row[j + 1], row[-1])
            )
    assert lcs_length(first, second) == row[-1]


def test_common_ngram_must_be_contiguous():
    matches = [
        has_common_ngram([1, 2, 3, 4], [9, 2, 3, 4, 1], length) for length in range(5)
    ]
    assert matches == [False, True, True, True, False]


def test_detects_short_items_surrounded_by_benchmark_vocabulary(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(1500)]

    def make_text(num_words: int) -> str:
        return " ".join(rng.choices(vocabulary, k=num_words))

    items = [make_text(num_words) for num_words in [*range(4, 20), 60, 60, 60, 60] * 10]
    contaminated_texts = [
        f"{make_text(40 + i % 17)} {item} {make_text(50)}"
        for i, item in enumerate(items)
    ]
    docs = documents(
        spark, [*contaminated_texts, *(make_text(200) for _ in range(200))]
    )
    actual = values(find_leaks(docs, benchmark(spark, items)), "doc_id", "item_id")
    assert actual == [(i, i) for i in range(len(items))]


def test_detects_item_with_small_gaps_but_not_large_gaps(spark):
    words = "what is the name of the capital of the largest northern state".split()

    def insert_fillers(every: int, fillers: int) -> str:
        return " ".join(
            word + " x" * fillers * (n % every == 0) for n, word in enumerate(words)
        )

    docs = documents(
        spark, [insert_fillers(every=3, fillers=1), insert_fillers(every=1, fillers=3)]
    )
    assert values(find_leaks(docs, benchmark(spark, [" ".join(words)])), "doc_id") == [
        0
    ]


def test_very_short_question_is_detected_only_with_answer(spark):
    # The questions and answers are synthetic.
    rows = [
        (0, "Who built Zorn?", "The masons of the lower valley"),
        (1, "Why?", "It was so cold"),
    ]
    items = spark.createDataFrame(rows, "item_id bigint, text string, answer string")
    texts = [f"Q: {text} A: {answer}" for _, text, answer in rows] + [
        text for _, text, _ in rows
    ]
    docs = documents(
        spark, [surround_with_random_text(text, random.Random(9)) for text in texts]
    )
    assert values(find_leaks(docs, items), "doc_id", "item_id") == [(0, 0), (1, 1)]


def test_detects_cjk_items_but_ignores_boilerplate(spark):
    # The questions and surrounding texts are synthetic.
    boilerplate = "次のうち正しいものはどれか"
    items = [
        "小明有五个苹果，吃了两个，还剩几个？",
        f"{boilerplate}。北の村で冬に育つ野菜を選べ",
    ]
    texts = [
        f"今天的题目是{items[0]}请回答",
        f"今日の問題は{items[1]}という問いです",
        "小红有五个苹果，吃掉两个，还剩几个？",
        f"電車の運賃に関し{boilerplate}",
    ]
    leaks = find_leaks(documents(spark, texts), benchmark(spark, items))
    assert values(leaks, "doc_id", "item_id") == [(0, 0), (1, 1), (2, 0)]
