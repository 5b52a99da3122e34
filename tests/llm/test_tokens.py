import json
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomtide.llm.encoding import decode_ids, encode_texts
from roomtide.llm.lexicon import Lexicon, compile_lexicon
from roomtide.llm.token_counts import count_tokens
from roomtide.llm.vocabulary import Vocabulary, WordCache, resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpora import make_corpus, edge_case_rows

ROWS = [
    (
        1,
        "It's the end<|endoftext|><|startoftext|> of 2024, ISN'T it?! <|ENDOFTEXT|> the end",
    ),
    (2, "a" * 50_000 + " " + "ab" * 999),
    (3, "the " * 2048),
    (4, "the " * 2049),
    *edge_case_rows(),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(Path(path).read_bytes())


def library_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_same_encoding(vocabulary, tokenizer, text):
    words = vocabulary.words(text)
    expected = library_ids(tokenizer, text)
    assert [
        token_id for word in words for token_id in vocabulary.encode(word)
    ] == expected
    assert sum(map(vocabulary.count, words)) == len(expected)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.sampled_from(["'s", "  ", "Σ", "<|endoftext|>", "aaa", "́"])
    )
)
def test_bpe_matches_reference_tokenizer_on_arbitrary_text(vocabulary, library, chunks):
    assert_same_encoding(vocabulary, library, "".join(chunks))


def test_fast_path_characters_match_reference_tokenizer(vocabulary, library):
    for char in map(chr, [*range(0x250), *range(0x2010, 0x2028)]):
        assert_same_encoding(
            vocabulary, library, "a{0}b 1{0}. {0}{0} '{0}  {0}".format(char)
        )


def test_token_counts_match_reference_tokenizer(spark, path, library):
    expected = []
    for doc_id, text in ROWS:
        n_tokens = len(library_ids(library, text))
        expected.append((doc_id, len((text or "").encode()), n_tokens, n_tokens > 2048))
    assert_same_rows(count_tokens(make_corpus(spark, ROWS), path), expected)


@pytest.mark.parametrize("lexicon_words", [0, 1000])
def test_encoding_and_decoding_match_reference_tokenizer(
    spark, path, library, lexicon_words
):
    expected = []
    for doc_id, text in ROWS:
        ids = library_ids(library, text)
        expected.append(
            (doc_id, pack_ids(ids), library.decode(ids, skip_special_tokens=False))
        )
    encoded = encode_texts(make_corpus(spark, ROWS), path, lexicon_words)
    assert_same_rows(decode_ids(encoded, path), expected)


def test_decoding_skips_null_and_unknown_ids(spark, path, library):
    rows = [(1, None), (2, pack_ids([500, 4_000_000_000, 600]))]
    result = decode_ids(spark.createDataFrame(rows, "doc_id long, ids binary"), path)
    assert_same_rows(result.drop("ids"), [(1, ""), (2, library.decode([500, 600]))])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text_produce_no_tokens(spark, rows):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    assert_same_rows(
        count_tokens(make_corpus(spark, rows), path), [(1, 0, 0, False)] * len(rows)
    )
    assert_same_rows(
        encode_texts(make_corpus(spark, rows), path), [(1, 0, b"")] * len(rows)
    )


def test_lexicon_shares_suffixes_and_returns_null_for_unknown_words(tmp_path):
    stems = {"walk": 1, "jump": 2, "climb": 3}
    suffixes = {"": [], "ing": [7], "ed": [8, 9]}
    words = {
        stem + suffix: [n, *ids]
        for stem, n in stems.items()
        for suffix, ids in suffixes.items()
    }
    (tmp_path / "lexicon").write_bytes(compile_lexicon(words))
    lexicon = Lexicon(tmp_path / "lexicon")
    unknown = ["wal", "walki", "walkings", "é"]
    result = lexicon.look_up(pa.array([*words, *unknown]))
    assert result.to_pylist() == [*words.values(), *[None] * 4]
    # 13 stem characters, 5 suffix characters shared by all stems, and 2 end-of-word arcs.
    assert lexicon.n_arcs == 13 + 5 + 2


def test_word_cache_size_is_bounded():
    cache = WordCache(len, capacity=2)
    assert [cache[word] for word in ("a", "bb", "ccc", "d" * 99)] == [1, 2, 3, 99]
    assert list(cache) == ["ccc"]


def test_rejects_unsupported_tokenizer_config(path):
    config = json.loads(Path(path).read_bytes()) | {"normalizer": {"type": "NFKC"}}
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(json.dumps(config).encode())
