"""Encode text to byte-level BPE token ids and decode them, in a single scan with no shuffle.

The vocabulary is a ``tokenizer.json`` file. Its lookup tables are built once and broadcast; their size depends only on
that file. The ids match those of the ``tokenizers`` library without added special tokens, truncation or padding.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.errors import ConfigError, MissingDataError
from cupel.llm.bpe_codec import Codec
from cupel.llm.documents import allows_repeated_names
from cupel.llm.tasks import broadcast, with_computed_columns

_TOKEN_IDS_SCHEMA = "token_ids array<int>"
_DECODED_TEXT_SCHEMA = "decoded_text string"


@allows_repeated_names
def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``token_ids`` by encoding the full ``text`` with the tokenizer file at ``vocabulary``.

    Special token strings in the text map to their token ids. Null or empty text yields an empty array, and invalid
    UTF-8 is treated as U+FFFD. Each row is encoded independently, regardless of its id, with no length limit.
    """
    codec = broadcast(docs.sparkSession, load_codec(vocabulary))
    return with_computed_columns(
        docs,
        ["text"],
        lambda texts: [codec.value.encode(_ensure_utf8(texts))],
        _TOKEN_IDS_SCHEMA,
    )


@allows_repeated_names
def decode(rows: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded_text`` by decoding ``token_ids``, including special tokens.

    A null array yields an empty string. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = broadcast(rows.sparkSession, load_codec(vocabulary))
    return with_computed_columns(
        rows, ["token_ids"], lambda ids: [codec.value.decode(ids)], _DECODED_TEXT_SCHEMA
    )


@allows_repeated_names
def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""
    codec = broadcast(docs.sparkSession, load_codec(vocabulary))

    def round_trip(texts: pa.Array) -> list:
        ids = codec.value.encode(_ensure_utf8(texts))
        return [ids, codec.value.decode(ids)]

    return with_computed_columns(
        docs, ["text"], round_trip, f"{_TOKEN_IDS_SCHEMA}, {_DECODED_TEXT_SCHEMA}"
    )


def load_codec(vocabulary: str) -> Codec:
    """Load a codec from a ``tokenizer.json`` file on the machine that submits the job."""
    if not Path(vocabulary).is_file():
        raise MissingDataError(f"No vocabulary at {vocabulary}")
    return _build_codec(Path(vocabulary).read_bytes())


@lru_cache(maxsize=2)
def _build_codec(file_content: bytes) -> Codec:
    config = json.loads(file_content)
    _validate_byte_level_bpe(config)
    vocab = config["model"]["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = np.array(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        np.int64,
    ).reshape(-1, 3)
    _validate_merge_order(merges)

    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    byte_decoder = _build_byte_decoder()
    tokens = {token_id: token for token, token_id in special_ids.items()}
    tokens |= {
        token_id: bytes(map(byte_decoder.get, token))
        for token, token_id in vocab.items()
        if token_id not in tokens
    }
    return Codec(
        [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
        merges,
        special_ids,
    )


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable non-space bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    is_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and _build_byte_decoder().keys() <= set(model["vocab"])
    if model.get("type") != "BPE" or not is_byte_level or any(unsupported_options):
        raise ConfigError(
            "Only byte-level BPE without normalisation, affixes or dropout is supported"
        )


def _validate_merge_order(merges: np.ndarray) -> None:
    rank_by_token = np.full(merges.max(initial=0) + 1, -1)
    rank_by_token[merges[:, 2]] = ranks = np.arange(len(merges))
    if (rank_by_token[merges[:, 2]] != ranks).any() or (
        rank_by_token[merges[:, :2]] >= ranks[:, None]
    ).any():
        raise ConfigError(
            "Each token must come from one merge, which follows the merges of its parts"
        )


def _ensure_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 with U+FFFD, since Spark does not validate string encoding."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                (text or b"").decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )
    return texts
