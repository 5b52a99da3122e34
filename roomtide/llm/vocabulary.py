"""Load and apply byte-level BPE vocabularies in the JSON format of the tokenizers library."""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import Any

import regex
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Regex, normalizers, pre_tokenizers

from roomtide.shipping import ship_file

# The default word pattern of a plain byte-level pre-tokenizer.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Latin script and common punctuation, which are stable across Unicode versions.
_LATIN_CHARS = "".join(map(chr, [*range(0x250), *range(0x2010, 0x2028)]))
_NON_LATIN_PATTERN = re.compile(f"[^{re.escape(_LATIN_CHARS)}]")
_CHARACTER_CLASS_PATTERN = re.compile(r"\[(?:[^\]\\]|\\.)+\]|\\[pP]\{\w+\}|\\[sSdDwW]")
_TOMBSTONE = -1


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """Splits text into words and encodes them, matching the tokenizers library exactly.

    Supports plain byte-level BPE, and lowercasing BPE that drops whitespace and uses an end-of-word
    suffix. Other configurations are rejected because they would be encoded incorrectly.
    """

    def __init__(self, definition: bytes) -> None:
        spec = json.loads(definition)
        model, ids = spec["model"], spec["model"]["vocab"]
        pattern = _get_word_pattern(spec)
        self._folds = spec["normalizer"] is not None
        self._find_words = _compile_latin_pattern(pattern).findall
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._folder = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )

        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_patterns = map(
            regex.escape, sorted(self._specials, key=len, reverse=True)
        )
        self._around_specials = regex.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split

        alphabet = bytes_to_unicode()
        suffix = model.get("end_of_word_suffix") or ""
        self._inner = [ids[char] for char in alphabet]
        self._last = [ids[char + suffix] for char in alphabet]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(pairs)
        }
        self._products = [ids[left + right] for left, right in pairs]

    def words(self, text: str) -> list[str]:
        """Split a text into normalized words, treating each special token as a separate word."""
        first, *rest = self._around_specials(text)
        words = self._ordinary_words(first)
        for special_token, segment in zip(rest[::2], rest[1::2]):
            words += [special_token, *self._ordinary_words(segment)]
        return words

    def count(self, word: str) -> int:
        """Return a word's token count: the number of initial symbols minus the number of merges."""
        symbols = self._symbols(word)
        return len(symbols) - self._merge(symbols)

    def encode(self, word: str) -> list[int]:
        """Return a word's token ids."""
        symbols = self._symbols(word)
        self._merge(symbols)
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]

    def _ordinary_words(self, text: str) -> list[str]:
        if text.isascii() or not _NON_LATIN_PATTERN.search(text):
            return self._find_words(text.lower() if self._folds else text)
        # Fall back to the tokenizers library for non-Latin text, as it has its own Unicode tables.
        text = self._folder.normalize_str(text) if self._folds else text
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _symbols(self, word: str) -> list[int]:
        if word in self._specials:
            return [self._specials[word]]
        word_bytes = word.encode()
        return [
            *map(self._inner.__getitem__, word_bytes[:-1]),
            self._last[word_bytes[-1]],
        ]

    def _merge(self, symbols: list[int]) -> int:
        """Apply BPE merges in place in O(n log n) time and return the number of merges.

        The symbols form a linked list, and a heap orders adjacent pairs by rank, then position.
        Entries made stale by an earlier merge are skipped when popped.
        """
        get_rank, size = self._ranks.get, len(symbols)
        ranks = map(get_rank, zip(symbols, symbols[1:]))
        heap = [(rank, left) for left, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 1))
        n_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if right == size or get_rank((symbols[left], symbols[right])) != rank:
                continue
            symbols[left] = merged_id = self._products[rank]
            symbols[right] = _TOMBSTONE
            next_index[left] = successor = next_index[right]
            prev_index[successor] = left
            n_merges += 1
            if (
                left
                and (rank := get_rank((symbols[prev_index[left]], merged_id)))
                is not None
            ):
                heappush(heap, (rank, prev_index[left]))
            if (
                successor < size
                and (rank := get_rank((merged_id, symbols[successor]))) is not None
            ):
                heappush(heap, (rank, left))
        return n_merges


class WordCache(dict):
    """Memoizes a function per word. Skips long words and clears itself at capacity."""

    def __init__(self, compute: Callable[[str], Any], capacity: int) -> None:
        self._compute, self._capacity = compute, capacity

    def __missing__(self, word: str) -> Any:
        result = self._compute(word)
        if len(self) >= self._capacity:
            self.clear()
        if len(word) <= 64:
            self[word] = result
        return result


def distribute_vocabulary(spark: SparkSession, path: str) -> str:
    """Check that a vocabulary file is supported, distribute it to executors and return its name."""
    definition = Path(path).read_bytes()
    _get_word_pattern(json.loads(definition))
    return ship_file(spark, definition)


@lru_cache(maxsize=1)
def shipped_vocabulary(name: str) -> Vocabulary:
    """Load a distributed vocabulary by name from within a task. Cached per worker."""
    return Vocabulary(Path(SparkFiles.get(name)).read_bytes())


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable in Latin-1, else the next from U+0100."""
    fallback_codes = iter(range(256, 512))
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    return [
        chr(byte if byte in printable else next(fallback_codes)) for byte in range(256)
    ]


def _compile_latin_pattern(pattern: str) -> re.Pattern:
    """Compile the pattern with Unicode classes expanded for Latin text, halving matching time."""

    def expand_class(character_class: re.Match) -> str:
        # A few lowercase forms lie outside the range of their uppercase letters.
        chars = regex.findall(character_class[0], _LATIN_CHARS + _LATIN_CHARS.lower())
        return f"[{re.escape(''.join(chars))}]"

    return re.compile(_CHARACTER_CLASS_PATTERN.sub(expand_class, pattern))


def _get_word_pattern(spec: dict) -> str:
    """Return the pre-tokenizer's word regex, or raise ``ValueError`` for an unsupported spec."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for token in spec["added_tokens"]:
        unsupported += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    unsupported.append(byte_level.get("add_prefix_space"))
    if (
        model.get("type") == "BPE"
        and byte_level.get("type") == "ByteLevel"
        and not any(unsupported)
    ):
        match spec["normalizer"], splits, byte_level.get("use_regex", True):
            case None, [], True:
                return _BYTE_LEVEL_WORD_PATTERN
            case (
                {"normalizers": steps},
                [{"behavior": "Removed", "invert": True} as split],
                False,
            ):
                pattern = split["pattern"].get("Regex", " ")
                if steps == _LOWERCASE_NORMALIZERS and regex.findall(
                    pattern, " a\t1\n. "
                ) == ["a", "1", "."]:
                    return pattern
    raise ValueError(
        "only plain and word-end byte-level BPE vocabularies are supported"
    )
