"""A byte-level BPE vocabulary loaded from a Hugging Face ``tokenizers`` file."""

import json
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rostrum.llm.arrays import flatten

# Tokenizer files map these bytes to the same code point, and the rest to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary(NamedTuple):
    """Lookup tables that tasks use to encode and decode; about 2 MB for 50,000 tokens."""

    tokens: pa.Array  # token bytes, indexed by token id
    byte_ids: np.ndarray  # token id for each byte value
    special_ids: dict[
        bytes, int
    ]  # special tokens, which encode to one id wherever they appear
    pair_keys: (
        np.ndarray
    )  # left id * len(tokens) + right id for each merge, sorted ascending
    pair_ranks: np.ndarray  # merge rank for each entry in pair_keys
    merged_ids: np.ndarray  # resulting token id, indexed by merge rank
    joinable: (
        np.ndarray
    )  # 256 x 256 mask of byte pairs that are adjacent within any token


def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a tokenizer file, which only needs to be accessible on the driver.

    Raises ``ValueError`` if the encoder cannot reproduce the tokenizer's output.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    token_to_id = config["model"]["vocab"]
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(unprintable)}

    special_ids = {
        added["content"].encode(): added["id"] for added in config["added_tokens"]
    }
    id_to_bytes = {token_id: text for text, token_id in special_ids.items()}
    for token, token_id in token_to_id.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = bytes(char_to_byte[char] for char in token)
    tokens = pa.array(
        [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
    )

    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    merges = np.array(
        [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs],
        np.int64,
    )
    left, right, merged = merges.T
    ranks = np.arange(len(merges), dtype=np.int32)
    creation_rank = np.full(len(tokens), -1)
    np.maximum.at(creation_rank, merged, ranks)
    if (np.maximum(creation_rank[left], creation_rank[right]) > ranks).any():
        raise ValueError(f"{path} merges tokens before it has made them")

    keys = left * len(tokens) + right
    order = np.argsort(keys)
    return Vocabulary(
        tokens=tokens,
        byte_ids=np.array(
            [token_to_id[c] for c in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        ),
        special_ids=special_ids,
        pair_keys=keys[order],
        pair_ranks=ranks[order],
        merged_ids=merged.astype(np.int32),
        joinable=_find_intra_token_byte_pairs(tokens),
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            added[option]
            for added in config["added_tokens"]
            for option in token_options
        )
        and not any(" " in added["content"] for added in config["added_tokens"])
    )


def _find_intra_token_byte_pairs(tokens: pa.Array) -> np.ndarray:
    data, offsets = flatten(tokens)
    second_byte_idx = np.setdiff1d(np.arange(len(data)), offsets)
    is_adjacent = np.zeros((256, 256), bool)
    is_adjacent[data[second_byte_idx - 1], data[second_byte_idx]] = True
    return is_adjacent
