"""Token counting for byte-level BPE tokenizers, with a fast path for single-token strings.

Such a tokenizer first splits a text into pre-tokens and never merges across them. Most pre-tokens in real text are in
the vocabulary, but that doesn't guarantee a single token, because the merge rules may never produce that entry. Each
vocabulary string is therefore encoded once before the job, and those that encode to one token are counted by lookup.
BPE merges run only on the remaining pre-tokens.

Counts match the ``tokenizers`` library without added special tokens, truncation or padding; a special token inside a
text counts as one token. Null text is treated as empty. Rows are counted independently, with no shuffle.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from wickwork.llm.documents import text_or_empty

# Pre-tokenization pattern used by byte-level tokenizers.
_PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Byte-level vocabularies map printable bytes to their Latin-1 characters, and the rest to code points from U+0100.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

# Limits for each task's token count cache: number of entries and pre-token length.
_MAX_CACHE_SIZE = 400_000
_MAX_CACHED_LENGTH = 48


@dataclass(frozen=True)
class ProvenVocabulary:
    """A tokenizer definition and the strings verified to encode to a single token."""

    definition: str
    whole_tokens: frozenset[str]

    @classmethod
    def from_file(cls, path: str) -> "ProvenVocabulary":
        """Load a ``tokenizer.json``. The file only needs to exist on the driver."""
        tokenizer = Tokenizer.from_file(str(path))
        definition = tokenizer.to_str()
        _require_byte_level_bpe(json.loads(definition))
        whole_tokens = set()
        for entry in tokenizer.get_vocab(with_added_tokens=False):
            text = (
                entry.translate(_UNICODE_TO_BYTE)
                .encode("latin-1", "ignore")
                .decode("utf-8", "ignore")
            )
            if (
                _to_vocabulary_entry(text) == entry
                and len(tokenizer.model.tokenize(entry)) == 1
            ):
                whole_tokens.add(text)
        return cls(definition, frozenset(whole_tokens))


def count_tokens(docs: DataFrame, vocabulary: ProvenVocabulary) -> DataFrame:
    """Add or replace the ``n_tokens`` column. The broadcast size is proportional to the vocabulary."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.definition, vocabulary.whole_tokens)
    )

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(ProvenVocabulary(*broadcast_vocabulary.value))
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return docs.withColumn("n_tokens", n_tokens(text_or_empty()))


class TokenCounter(dict):
    """Cache of token counts by pre-token, seeded with the single-token strings. A cache miss runs the BPE merges."""

    def __init__(self, vocabulary: ProvenVocabulary):
        super().__init__(dict.fromkeys(vocabulary.whole_tokens, 1))
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._merge = tokenizer.model.tokenize
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._room = _MAX_CACHE_SIZE
        self._split = regex.compile(_PRE_TOKEN).findall
        self._checked, self._disputed = set(), set()
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special = regex.compile(
            "|".join(map(regex.escape, reversed(special_tokens))) or "(?!)"
        )

    def __missing__(self, pre_token: str) -> int:
        count = len(self._merge(_to_vocabulary_entry(pre_token)))
        if self._room and len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token], self._room = count, self._room - 1
        return count

    def count(self, text: str) -> int:
        parts = self._special.split(text)
        return (
            len(parts)
            - 1
            + sum(sum(map(self.__getitem__, self._pre_tokens(part))) for part in parts)
        )

    def _pre_tokens(self, text: str) -> list[str]:
        """Split with ``regex``, falling back to ``tokenizers`` if their Unicode versions disagree on any character."""
        if not text.isascii():
            characters = set(text)
            for character in characters - self._checked:
                probe = f"a{character}\n1{character}\n!{character}"
                if self._split(probe) != self._split_slowly(probe):
                    self._disputed.add(character)
                self._checked.add(character)
            if not self._disputed.isdisjoint(characters):
                return self._split_slowly(text)
        return self._split(text)

    def _split_slowly(self, text: str) -> list[str]:
        return [
            text[start:end]
            for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(text)
        ]


def _to_vocabulary_entry(text: str) -> str:
    return text.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)


def _require_byte_level_bpe(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    has_unsupported_flags = any(
        token[flag]
        for token in definition["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    )
    if (
        not is_plain_byte_level
        or definition["normalizer"]
        or has_unsupported_flags
        or model["type"] != "BPE"
        or model["dropout"]
    ):
        raise ValueError(
            "the shortcut needs a byte-level BPE tokenizer that neither normalizes nor strips its input"
        )
