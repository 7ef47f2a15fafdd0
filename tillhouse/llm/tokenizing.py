"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillhouse.llm.batches import map_partition_rows
from tillhouse.llm.documents import or_empty

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_LONG = pa.int64()
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "piece": pa.int32(),
        "start": _LONG,
        "length": _LONG,
        "ids": pa.binary(),
    }
)

# The byte-level pre-tokenization regex, and the pre-tokenizer config it is equivalent to.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BYTE_LEVEL_CONFIG = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize `text` and return one row per piece: doc_id, piece, start, length and binary `ids`.

    `eos_token_id` is appended to every document, so null or empty text yields only that id.
    Documents are split only if they exceed `capacity` ids, and only the first piece may be shorter.
    Duplicate rows and rows with a null id are processed like any other. The tokenizer's JSON file
    is read once and broadcast to the executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    eos_bytes = np.array([eos_token_id], TOKEN_ID_DTYPE).tobytes()
    bytes_per_id = TOKEN_ID_DTYPE.itemsize

    def tokenize_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        get_encoder = cache(lambda: build_encoder(tokenizer_broadcast.value))
        for doc_id, text in rows:
            ids = get_encoder()(text).tobytes() + eos_bytes
            start = 0
            n_tokens = len(ids) // bytes_per_id
            for piece_index, stop in enumerate(
                range((n_tokens - 1) % capacity + 1, n_tokens + 1, capacity)
            ):
                yield doc_id, piece_index, start, stop - start, ids[
                    start * bytes_per_id : stop * bytes_per_id
                ]
                start = stop

    texts_df = docs.select(col("doc_id").cast("long"), or_empty("text"))
    return map_partition_rows(texts_df, tokenize_partition, _PIECE_SCHEMA, bulky="ids")


def build_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Build a text-to-ids encoder from `tokenizers` JSON. The encoder adds no special tokens.

    Plain byte-level BPE uses tiktoken, which produces the same ids five times as fast. Other
    tokenizers, and texts that contain a special token or overflow tiktoken's regex splitter, fall
    back to `tokenizers`.
    """
    config = json.loads(tokenizer_json)
    special_tokens = [token["content"] for token in config["added_tokens"]]
    ranks = _extract_merge_ranks(config)
    fast_encoder = ranks and tiktoken.Encoding(
        "corpus",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    @cache
    def get_fallback_tokenizer() -> Tokenizer:
        return Tokenizer.from_str(
            json.dumps(config | {"truncation": None, "padding": None})
        )

    def encode(text: str) -> np.ndarray:
        if fast_encoder and not any(token in text for token in special_tokens):
            with suppress(ValueError):
                return fast_encoder.encode_to_numpy(text, disallowed_special=()).astype(
                    TOKEN_ID_DTYPE, copy=False
                )
        return np.array(
            get_fallback_tokenizer().encode(text, add_special_tokens=False).ids,
            TOKEN_ID_DTYPE,
        )

    return encode


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = model["type"] == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    if (
        not is_plain_bpe
        or config["normalizer"]
        or not _BYTE_LEVEL_CONFIG.items() <= pre_tokenizer.items()
    ):
        return None
    # The vocabulary maps visible bytes to themselves and the rest to consecutive code points from 256.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    alphabet = [
        chr(byte)
        for byte in range(256 + len(remapped_bytes))
        if byte not in remapped_bytes
    ]
    tokens = alphabet + ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    code_point_to_byte = dict(enumerate(remapped_bytes, 256))
    return {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in zip(tokens, ids)
    }
