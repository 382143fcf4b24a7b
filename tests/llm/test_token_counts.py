import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.samples import frame, edge_case_texts
from wickwork.llm.token_counts import ProvenVocabulary, TokenCounter, count_tokens

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "'s",
    "'",
    "the",
    "7",
    "\x1c",
    "\x85",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return ProvenVocabulary.from_file(TOKENIZER_DIR / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter(vocabulary):
    return TokenCounter(vocabulary)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_counts_match_tokenizers_library(spark, vocabulary, library_count):
    texts = [
        *edge_case_texts(),
        "It's  done.<|endoftext|> <|endoftext|><|endoftext",
        "x" * 100_000,
        "日本語のテキスト 12345",
    ]
    docs = [*enumerate(texts), (None, "no id"), (None, "no id")]
    rows = count_tokens(frame(spark, docs), vocabulary).collect()
    assert len(rows) == len(docs) and all(
        row.n_tokens == library_count(row.text) for row in rows
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)))
def test_counts_match_library_for_arbitrary_text(counter, library_count, fragments):
    assert counter.count("".join(fragments)) == library_count("".join(fragments))


def test_counts_match_library_for_characters_across_unicode_versions(
    counter, library_count
):
    for code_point in [
        *range(0x3100),
        *random.Random(0).sample(range(0xE000, 0x34000), 5000),
    ]:
        text = f"a{chr(code_point)}'s  {chr(code_point)}1"
        assert counter.count(text) == library_count(text), hex(code_point)


def test_whole_tokens_exclude_entries_unreachable_by_merges(tmp_path):
    token_ids = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(token_ids, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    vocabulary = ProvenVocabulary.from_file(tmp_path / "tiny.json")
    assert (
        vocabulary.whole_tokens == token_ids.keys() - {"abc"}
        and TokenCounter(vocabulary).count("abc") == 2
    )


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        ProvenVocabulary.from_file(TOKENIZER_DIR / "word_bpe_49k.json")
