import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cupel import ConfigError, MissingDataError
from cupel.llm import bpe
from cupel.llm.queries import resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import make_df, sort_rows, get_executed_plan, collect_sorted

# Fragments that exercise edge cases in the pre-tokenization rules.
TEXT_FRAGMENTS = [
    *" \t\n\r\xa0\u2003\x1c\x85'’!<|.1٣½é中😀\u0301",
    "  ",
    *"s t re ve m ll d S the <|endoftext|>".split(),
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_vocabulary_path())


@pytest.fixture(scope="module")
def codec():
    return bpe.load_codec(resolve_vocabulary_path())


@given(texts=st.lists(TEXTS, max_size=20))
@settings(max_examples=300, deadline=None)
def test_encoding_matches_tokenizers_library_and_round_trips(library, codec, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids) == texts


def test_token_pair_is_compatible_iff_bpe_produces_it(library, codec):
    random = Random(5)
    pairs = [
        (random.randrange(limit), random.randrange(limit))
        for limit in (300, 2000, 50_256)
        for _ in range(4000)
    ]
    pairs += [(token, token) for token in range(3000)]
    texts = ("".join(map(library.id_to_token, pair)) for pair in pairs)
    expected = [
        tuple(token.id for token in library.model.tokenize(text)) == pair
        for text, pair in zip(texts, pairs)
    ]
    assert codec.compatible(*np.array(pairs).T).tolist() == expected
    assert 0 < sum(expected) < len(expected)


def test_falls_back_to_merging_only_when_candidate_tokenization_fails(
    codec, monkeypatch
):
    original_merge = codec._merge_in_lockstep
    merged_words = []

    def merge_spy(data, starts, ends, output):
        merged_words.extend(
            data[start:end].tobytes() for start, end in zip(starts, ends, strict=True)
        )
        original_merge(data, starts, ends, output)

    monkeypatch.setattr(codec, "_merge_in_lockstep", merge_spy)
    codec.encode(pa.array(["the plain tokenizers theaanes"]))
    assert merged_words == [b" theaanes"]


def test_edge_case_long_and_duplicate_rows_round_trip_without_shuffle(spark, library):
    random = Random(6)
    long_texts = [
        "a" * 50_001,
        " " * 999,
        "".join(random.choices("abcdeé", k=60_000)),
        "word, " * 300_000,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts]),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded_df = bpe.encode(documents(spark, rows), resolve_vocabulary_path())
    assert "Exchange" not in get_executed_plan(encoded_df)
    expected = [
        (*row, library.encode(row[1] or "", add_special_tokens=False).ids, row[1] or "")
        for row in rows
    ]
    assert collect_sorted(
        bpe.decode(encoded_df, resolve_vocabulary_path())
    ) == sort_rows(expected)


def test_handles_invalid_token_ids_and_malformed_utf8(spark, library):
    # Synthetic corrupt input: out-of-vocabulary ids, a truncated multi-byte character, and an invalid UTF-8 byte.
    truncated_ids = library.encode("😀").ids[:1]
    token_ids_df = make_df(
        spark,
        "no int, token_ids array<int>",
        enumerate([None, [], [64, None, -1, 10**6, 65], truncated_ids]),
    )
    decoded_df = bpe.decode(token_ids_df, resolve_vocabulary_path())
    assert collect_sorted(decoded_df, "no", "decoded_text") == list(
        enumerate(["", "", "ab", "\ufffd"])
    )
    malformed_df = spark.range(1).selectExpr("string(X'61FF') AS text")
    assert collect_sorted(
        bpe.encode_and_decode(malformed_df, resolve_vocabulary_path()), "decoded_text"
    ) == [("a\ufffd",)]


def test_rejects_unsupported_or_missing_vocabulary(tmp_path):
    with pytest.raises(ConfigError, match="byte-level"):
        bpe.load_codec(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    with pytest.raises(MissingDataError):
        bpe.load_codec(str(tmp_path / "absent.json"))
