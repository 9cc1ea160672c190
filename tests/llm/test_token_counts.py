"""Token counts match the ``tokenizers`` Unigram model, including its tie-breaking."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from ridelake.llm.queries import COUNTING_VOCABULARY, unigram_token_counts
from ridelake.llm.token_counts import PieceCounter, UnigramVocabulary, count_tokens
from ridelake.llm.tokenizing import read_tokenizer_file, tokenizer_path
from tests.llm.corpus import documents, make_documents_df
from tests.support import collect_in_order, get_physical_plan, values


@pytest.fixture(scope="module")
def vocabulary(spark) -> UnigramVocabulary:
    model = read_tokenizer_file(spark, tokenizer_path(COUNTING_VOCABULARY))
    return UnigramVocabulary.from_sentencepiece(model)


def reference_token_counts(
    vocabulary: UnigramVocabulary, texts: list[str | None]
) -> list[int]:
    min_score = min(vocabulary.scores.values())
    reserved = [
        (piece, min_score)
        for piece in ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    ]
    pieces = [*reserved, *vocabulary.scores.items()]
    tokenizer = Tokenizer(
        models.Unigram(pieces, unk_id=0, byte_fallback=vocabulary.byte_fallback)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return [len(tokenizer.encode(text or "")) for text in texts]


@pytest.mark.parametrize("seed", range(40))
def test_ties_and_unknown_characters_match_reference_tokenizer(seed):
    rng = random.Random(seed)
    pieces = {"".join(rng.choices("▁abcé", k=rng.randint(1, 4))) for _ in range(40)}
    per_char_scores = [-1.0] if seed % 4 < 2 else [-0.1, -0.2, -0.3]
    scores = {
        piece: len(piece) * rng.choice(per_char_scores) for piece in sorted(pieces)
    }
    vocabulary = UnigramVocabulary(scores, byte_fallback=bool(seed % 2))
    texts = [
        "".join(rng.choices("aaabbcé ▁\n🚲", k=rng.randrange(40))) for _ in range(200)
    ]
    counts = PieceCounter(vocabulary).count_texts(pa.array(texts))
    assert counts.to_pylist() == reference_token_counts(vocabulary, texts)


def test_tie_break_prefers_path_with_longer_last_piece():
    scores = {"▁": -1, "a": -1, "d": -1, "▁abc": -4, "bcd": -3}
    counter = PieceCounter(UnigramVocabulary(scores))
    assert counter.count_texts(pa.array(["abcd"])).to_pylist() == [3]


def test_counts_edge_case_rows_without_shuffle(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "tab\tand\r\n",
        "日本語 🚲\x00",
        "ab" * 150_000,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    result_df = count_tokens(make_documents_df(spark, rows), vocabulary)
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_in_order(result_df, "n_tokens") == reference_token_counts(
        vocabulary, [t for _, t in rows]
    )
    assert values(count_tokens(documents(spark, []), vocabulary)) == []


def test_query_matches_reference_for_all_sample_documents(spark, sample, vocabulary):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    expected = sorted(
        zip(docs["doc_id"], reference_token_counts(vocabulary, docs["text"]))
    )
    assert values(unigram_token_counts(spark, sample)) == expected
