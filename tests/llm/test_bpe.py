import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, create_df, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus,
    create_edge_case_corpus,
    sha256,
)
from tillworks.llm import bpe, queries
from tillworks.llm.merges import group_ids_by_word, vocabulary_of
from tillworks.llm.transducer import Transducer, compile_transducer
from tillworks.llm.words import BYTE_CHARACTERS, read_tokenizer, split_words

FRAGMENTS = [
    *" \n\t'stremlvdS1!é٣\u00a0\u2003\x1c\x85\u0301😀",
    "  ",
    "'re",
    "'ll",
    "the",
]
END_OF_TEXT = "<|endoftext|>"


def to_binary_array(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


def load_transducer(directory, content):
    (directory / "lexicon").write_bytes(content)
    return Transducer(str(directory / "lexicon"))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_split_words_matches_library_pre_tokenizer(library_tokenizer, texts):
    words, offsets = split_words(to_binary_array(texts), [])
    byte_level_words = [
        word.decode("latin-1").translate(BYTE_CHARACTERS) for word in words.to_pylist()
    ]
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert byte_level_words[start:end] == [
            word for word, _ in library_tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def test_merges_match_library_for_short_and_long_words(library_tokenizer):
    rng = random.Random(9)
    alphabets = ["a", "ab", "ethans", "0123456789", "-=.", "éñ中"]
    lengths = [1, 2, 3, 5, 9, 30, 64, 65, 700]
    words = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in lengths * 5
    ]
    merged = group_ids_by_word(
        len(words),
        vocabulary_of(read_tokenizer()).merge(
            to_binary_array(words), np.arange(len(words))
        ),
    )
    assert merged.to_pylist() == [library_tokenizer.encode(word).ids for word in words]


def test_transducer_shares_suffixes_and_rejects_unknown_words(tmp_path):
    stems = {"walk": [1], "talk": [2, 3], "balk": [4]}
    suffixes = {"": [], "ed": [7], "ing": [8, 9]}
    entries = {
        stem + suffix: stem_ids + suffix_ids
        for stem, stem_ids in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    transducer = load_transducer(
        tmp_path, compile_transducer(map(str.encode, entries), entries.values())
    )
    # Expected states: the initial state, four along 'alk', one in 'ed', two in 'ing', one after both, and the final state.
    assert transducer.n_states == 10
    words = [*entries, "wal", "walke", "walkings", "x"]
    is_known, ids = transducer.look_up(to_binary_array(words))
    assert is_known.tolist() == [word in entries for word in words]
    assert group_ids_by_word(len(words), [ids]).to_pylist() == [
        entries.get(word, []) for word in words
    ]


def test_lexicon_contains_most_frequent_words_in_corpus(spark, tmp_path):
    docs = create_corpus(
        spark, enumerate([" often"] * 5 + [" tied also"] * 3 + [" once"])
    )
    transducer = load_transducer(
        tmp_path, bpe.compile_lexicon(docs, max_words=2).transducer
    )
    is_known, _ = transducer.look_up(
        to_binary_array([" often", " tied", " also", " once"])
    )
    assert is_known.tolist() == [True, False, False, False]


@pytest.mark.parametrize("lexicon_rows", [0, 1000])
def test_encode_matches_library_on_edge_cases_with_any_lexicon(
    spark, library_tokenizer, lexicon_rows
):
    rng = random.Random(10)
    fragments = [*FRAGMENTS, END_OF_TEXT, END_OF_TEXT[:6], END_OF_TEXT[6:]]
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for n in range(500)
    ]
    docs = create_corpus(
        spark,
        rows,
        create_edge_case_corpus(spark, "token_ids", "decoded", "word").columns[2:],
    )
    result_df = bpe.decode(
        bpe.encode(docs, bpe.compile_lexicon(docs.limit(lexicon_rows)))
    )
    expected = [
        (doc_id, library_tokenizer.encode(text or "").ids, text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(result_df.select("doc_id", "token_ids", "decoded"), expected)


def test_decode_matches_library_for_arbitrary_ids(spark, library_tokenizer):
    rng = random.Random(11)
    id_sequences = [
        rng.choices([*range(90, 256), 50256, 60000], k=6) for _ in range(300)
    ]
    expected = [
        (ids, library_tokenizer.decode(ids, skip_special_tokens=False))
        for ids in id_sequences
    ]
    expected += [(None, ""), ([], ""), ([None, -1, 64], "a")]
    assert_same_rows(
        bpe.decode(create_df(spark, expected, "token_ids array<int>")), expected
    )


def test_empty_input_returns_empty_output(spark):
    assert queries.encode_and_decode(create_corpus(spark, [])).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_token_round_trip_query_matches_library(spark, shop_dir, library_tokenizer):
    docs = read_table_rows(shop_dir, "documents")
    encodings = library_tokenizer.encode_batch(
        [doc["text"] for doc in docs], add_special_tokens=False
    )
    expected = [
        (
            doc["doc_id"],
            len(encoding.ids),
            sha256(",".join(map(str, encoding.ids))),
            sha256(doc["text"]),
        )
        for doc, encoding in zip(docs, encodings)
    ]
    assert_same_rows(queries.token_round_trip(spark, shop_dir), expected)
