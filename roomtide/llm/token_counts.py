"""Count tokens using heap-based BPE merging, without materializing a text's token ids."""

from collections.abc import Iterator
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.llm.blocks import Batches, Columns, map_batches, iter_text_blocks
from roomtide.llm.corpus import document_id, text_or_empty
from roomtide.llm.vocabulary import WordCache, distribute_vocabulary, shipped_vocabulary

_BLOCK_BYTES = 1 << 21
_WORD_CACHE_SIZE = 650_000


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes``, ``n_tokens`` and ``over_limit`` flag.

    ``tokenizer`` is the path of a vocabulary file on the driver. No special tokens are added, but
    one that appears in the text counts as a single token. Requires no shuffle.

    Null and empty texts have zero tokens, and long texts and words are never truncated. A count
    equal to ``limit`` is not flagged. Duplicate rows are preserved, and ids may be null. Other
    columns are ignored, and empty input returns no rows.
    """
    count_partition = partial(
        _count_partition_tokens,
        vocabulary_name=distribute_vocabulary(docs.sparkSession, tokenizer),
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    texts = docs.select(document_id(), n_bytes, text_or_empty().alias("text"))
    token_counts = map_batches(
        texts, count_partition, "doc_id long, n_bytes long, n_tokens long"
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > limit)


def _count_partition_tokens(
    batches: Batches, vocabulary_name: str
) -> Iterator[Columns]:
    split_words = shipped_vocabulary(vocabulary_name).words
    get_token_count = _get_token_count_cache(vocabulary_name).__getitem__
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        counts = [
            sum(map(get_token_count, split_words(text)))
            for text in block["text"].to_pylist()
        ]
        yield block["doc_id"], block["n_bytes"], counts


@lru_cache(maxsize=1)
def _get_token_count_cache(vocabulary_name: str) -> WordCache:
    """Return the worker's cache, reused across tasks so frequent words are rarely re-tokenized."""
    return WordCache(shipped_vocabulary(vocabulary_name).count, _WORD_CACHE_SIZE)
