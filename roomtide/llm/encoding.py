"""BPE encoding and decoding. Encoding uses a compiled lexicon of the corpus's frequent words.

Token ids are stored in a single binary column of little-endian unsigned 32-bit integers, which a
trainer can read without conversion.
"""

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.llm.blocks import (
    Batches,
    Columns,
    map_batches,
    lengths_to_offsets,
    iter_rows,
    iter_text_blocks,
)
from roomtide.llm.corpus import document_id, materialize, text_or_empty
from roomtide.llm.lexicon import MAX_WORD_BYTES, EMPTY_LEXICON, Lexicon, compile_lexicon
from roomtide.llm.vocabulary import (
    WordCache,
    bytes_to_unicode,
    distribute_vocabulary,
    shipped_vocabulary,
)
from roomtide.shipping import ship_file
from roomtide.workspace import scratch_folder

LEXICON_WORDS = 200_000

_BLOCK_BYTES = 1 << 21
_MAX_COUNTER_WORDS = 400_000
_WORD_CACHE_SIZE = 150_000


def encode_texts(
    docs: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS
) -> DataFrame:
    """Tokenize each row, returning its ``doc_id``, ``n_tokens`` and packed ``ids``.

    The ids match those of the tokenizers library. ``tokenizer`` is the path to a vocabulary file
    on the submitting machine. A first pass counts words across all texts. Up to ``lexicon_words``
    of the most frequent are precompiled and the rest are encoded on the fly, so the limit affects
    only performance. No special tokens are added, but any in the text are encoded as their ids.

    Null and empty texts produce no tokens, and texts and words are never truncated. Duplicate rows
    are preserved, and document ids may be null. Other columns are ignored, and empty input returns
    no rows.
    """
    spark = docs.sparkSession
    vocabulary_name = distribute_vocabulary(spark, tokenizer)
    texts = docs.select(document_id(), text_or_empty().alias("text"))
    with scratch_folder(spark) as folder:
        words = _find_frequent_words(texts, vocabulary_name, lexicon_words, folder)
        build_lexicon = partial(
            _compile_lexicon_partition, vocabulary_name=vocabulary_name
        )
        (lexicon,) = map_batches(
            words.repartition(1), build_lexicon, "file binary"
        ).first() or [EMPTY_LEXICON]
    lexicon_name = ship_file(spark, lexicon)
    encode = partial(
        _encode_partition, vocabulary_name=vocabulary_name, lexicon_name=lexicon_name
    )
    return map_batches(texts, encode, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each row, returning its ``doc_id``, packed ``ids`` and ``decoded`` text.

    A vocabulary with a byte-level decoder restores the original text. Without a decoder, tokens
    are joined with spaces, as in the tokenizers library. Special tokens are kept. Null or empty
    ids decode to an empty string, and unknown ids are skipped. Other columns are ignored.
    """
    decoder = json.loads(Path(tokenizer).read_bytes())["decoder"]
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"the decoder {decoder['type']} is not supported")
    decode = partial(
        _decode_partition,
        vocabulary_name=distribute_vocabulary(encoded.sparkSession, tokenizer),
    )
    packed = encoded.select(document_id(), F.coalesce("ids", F.lit(b"")).alias("text"))
    return map_batches(packed, decode, "doc_id long, ids binary, decoded string")


def _find_frequent_words(
    texts: DataFrame, vocabulary_name: str, max_words: int, folder: str
) -> DataFrame:
    """Return the words above the lowest frequency threshold that keeps at most ``max_words``."""
    count_words = partial(_count_words, vocabulary_name=vocabulary_name)
    word_levels = (
        map_batches(texts.select("text"), count_words, "word string, n long")
        .filter(F.octet_length("word") <= MAX_WORD_BYTES)
        .groupBy("word")
        .agg(F.floor(16 * F.log2(F.sum("n"))).alias("level"))
    )
    # Log-scaled counts have at most a thousand levels, so the histogram is safe to collect.
    word_levels = materialize(word_levels.filter("level > 0"), folder)
    selected_levels, cumulative_words = [], 0
    for level, n_words in sorted(
        word_levels.groupBy("level").count().collect(), reverse=True
    ):
        cumulative_words += n_words
        if cumulative_words <= max_words:
            selected_levels.append(level)
    return word_levels.filter(F.col("level").isin(selected_levels)).select("word")


def _compile_lexicon_partition(
    batches: Batches, vocabulary_name: str
) -> Iterator[Columns]:
    encode = shipped_vocabulary(vocabulary_name).encode
    yield [[compile_lexicon({word: encode(word) for (word,) in iter_rows(batches)})]]


def _count_words(batches: Batches, vocabulary_name: str) -> Iterator[Columns]:
    vocabulary = shipped_vocabulary(vocabulary_name)
    counts = Counter()
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        for text in block["text"].to_pylist():
            counts.update(vocabulary.words(text))
        if len(counts) > _MAX_COUNTER_WORDS:
            yield list(counts), list(counts.values())
            counts.clear()
    yield list(counts), list(counts.values())


def _encode_partition(
    batches: Batches, vocabulary_name: str, lexicon_name: str
) -> Iterator[Columns]:
    vocabulary = shipped_vocabulary(vocabulary_name)
    lexicon = Lexicon(SparkFiles.get(lexicon_name))
    word_cache = WordCache(vocabulary.encode, _WORD_CACHE_SIZE)
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        words_by_text = [vocabulary.words(text) for text in block["text"].to_pylist()]
        words = pa.array(
            list(chain.from_iterable(words_by_text)), pa.string()
        ).dictionary_encode()
        lexicon_ids = lexicon.look_up(words.dictionary)
        miss_indices = np.flatnonzero(lexicon_ids.is_null())
        fallback_ids = [
            word_cache[word] for word in words.dictionary.take(miss_indices).to_pylist()
        ]
        word_to_row = np.arange(len(lexicon_ids))
        word_to_row[miss_indices] = len(lexicon_ids) + np.arange(len(miss_indices))
        lookup_table = pa.concat_arrays(
            [lexicon_ids, pa.array(fallback_ids, lexicon_ids.type)]
        )
        ids_by_word = lookup_table.take(word_to_row[words.indices.to_numpy()])

        ids = ids_by_word.values.to_numpy().astype("<u4", copy=False)
        offsets = ids_by_word.offsets.to_numpy()[
            lengths_to_offsets([len(text_words) for text_words in words_by_text])
        ]
        packed = [ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]
        yield block["doc_id"], np.diff(offsets), packed


def _decode_partition(batches: Batches, vocabulary_name: str) -> Iterator[Columns]:
    decoding_table, separator = _load_decoding_table(vocabulary_name)
    in_vocabulary = decoding_table.is_valid().to_numpy(zero_copy_only=False)
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        rows = [
            np.frombuffer(ids, "<u4", len(ids) // 4)
            for ids in block["text"].to_pylist()
        ]
        ids = np.minimum(np.concatenate(rows), len(decoding_table) - 1)
        is_known = in_vocabulary[ids]
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets([len(row) for row in rows])
        ]
        tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), decoding_table.take(ids[is_known])
        )
        texts = pc.binary_join(tokens, separator).to_pylist()
        yield block["doc_id"], block["text"], [
            text.decode(errors="replace") for text in texts
        ]


@lru_cache(maxsize=1)
def _load_decoding_table(vocabulary_name: str) -> tuple[pa.Array, bytes]:
    """Load the id-to-bytes table (with a trailing null for unknown ids) and the token separator."""
    spec = json.loads(Path(SparkFiles.get(vocabulary_name)).read_bytes())
    char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
    id_to_bytes = {
        token_id: (
            bytes(map(char_to_byte.get, token)) if spec["decoder"] else token.encode()
        )
        for token, token_id in spec["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    table = pa.array(
        [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
        pa.binary(),
    )
    return table, b"" if spec["decoder"] else b" "
