"""Exact token counts for byte-level BPE, with a fast path for pre-tokens that encode to one token.

A string in the vocabulary is not necessarily a single token, because the merge rules may never produce
it. Each vocabulary string is therefore encoded once before the job runs. Pre-tokens verified to be
single tokens are counted with a set lookup, and only the rest go through BPE.
"""

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import accumulate, filterfalse, pairwise

import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from dockcast.llm.corpus import doc_id, text_bytes, valid_text
from dockcast.llm.tasks import map_partitions

# The pre-tokenization pattern used by byte-level BPE tokenizers.
_PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# One character per class (letter, number, symbol, whitespace), none of them special-cased by the pattern.
_CLASS_REPRESENTATIVES = "a0!\t"
_PRE_TOKEN_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's BPE model, byte alphabet, special-token pattern and verified single-token strings."""

    merges: BPE
    spelling: str
    special_pattern: str
    stand_ins: dict[str, str]
    whole_tokens: frozenset[str] = frozenset()

    def merged_length(self, pre_token: str) -> int:
        """Return the number of BPE tokens in one pre-token."""
        return len(
            self.merges.tokenize(
                pre_token.encode().decode("latin-1").translate(self.spelling)
            )
        )

    def pre_tokens(self, text: str) -> list[str]:
        """Split text into pre-tokens. The text must not contain special tokens."""
        if text.isascii() or self.stand_ins.keys().isdisjoint(set(text)):
            return _PRE_TOKEN.findall(text)
        matches = _PRE_TOKEN.findall("".join(map(self.stand_ins.get, text, text)))
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, matches), initial=0))
        ]


def _byte_level_alphabet() -> str:
    """Return the character for each byte: printable bytes map to themselves, the rest to U+0100 onwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    extra_code_points = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in printable else next(extra_code_points))
        for byte in range(256)
    )


@lru_cache(maxsize=1)
def _unicode_class_substitutes() -> dict[str, str]:
    """Map each character that ``tokenizers`` and ``regex`` classify differently to a substitute.

    The substitute represents the character's class in ``tokenizers``. The two libraries may support
    different Unicode versions.
    """
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def is_same_class(sample: str, chars: str) -> bool:
        return len(pre_tokenizer.pre_tokenize_str(sample + chars)) == 1

    substitutes = {}
    for start in range(0, sys.maxunicode, 0x800):
        block = (
            "".join(map(chr, range(max(start, 0x80), start + 0x800)))
            if start != 0xD800
            else ""
        )
        for run in _PRE_TOKEN.findall(block):
            regex_sample = next(
                sample
                for sample in _CLASS_REPRESENTATIVES
                if _PRE_TOKEN.fullmatch(sample + run)
            )
            for char in () if is_same_class(regex_sample, run) else run:
                if not is_same_class(regex_sample, char):
                    substitutes[char] = next(
                        sample
                        for sample in _CLASS_REPRESENTATIVES
                        if is_same_class(sample, char)
                    )
    return substitutes


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` JSON file and precompute the strings that encode to a single token.

    Raises ``ValueError`` unless the tokenizer is plain byte-level BPE.
    """
    tokenizer = Tokenizer.from_file(path)
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    alphabet = _byte_level_alphabet()
    base_vocab = Vocabulary(
        tokenizer.model,
        alphabet,
        "|".join(map(regex.escape, special_tokens)) or "(?!)",
        _unicode_class_substitutes(),
    )
    candidates = {
        bytes(map(alphabet.index, token)).decode(errors="replace")
        for token in model["vocab"].keys() - special_tokens
    }
    return replace(
        base_vocab,
        whole_tokens=frozenset(
            text for text in candidates if base_vocab.merged_length(text) == 1
        ),
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole`` (tokens counted without BPE) per input row.

    No tokens are added, and there is no padding or truncation. A special token inside a text counts as
    one token. Null and empty texts count as 0. Null and duplicate ids are passed through.
    Texts of any length are read in full, other columns are ignored, and empty input gives an empty result.
    """

    def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        cached_bpe_length = lru_cache(_PRE_TOKEN_CACHE_SIZE)(vocabulary.merged_length)
        special_token_regex = regex.compile(vocabulary.special_pattern)
        for document_id, n_bytes, text in rows:
            segments = special_token_regex.split(text)
            pre_tokens = [
                pre_token
                for segment in segments
                for pre_token in vocabulary.pre_tokens(segment)
            ]
            needs_bpe = list(
                filterfalse(vocabulary.whole_tokens.__contains__, pre_tokens)
            )
            n_whole = len(segments) - 1 + len(pre_tokens) - len(needs_bpe)
            yield document_id, n_bytes, n_whole + sum(
                map(cached_bpe_length, needs_bpe)
            ), n_whole

    texts = docs.select(doc_id(), octet_length(text_bytes()), valid_text())
    return map_partitions(
        texts, count_partition, "doc_id long, n_bytes long, n_tokens long, n_whole long"
    )
