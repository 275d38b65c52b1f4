"""Byte-level BPE vocabularies and batch encoding that tokenizes each distinct word only once."""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barflow.llm.tasks import (
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_bytes,
)

MAX_CACHED_CHUNKS = 300_000
_MAX_CACHED_BYTES = 48
_CHUNKS_PER_CALL = 256

# Vocabulary files store each byte as one character: printable bytes map to themselves, the rest to U+0100 and up.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHER_BYTES = sorted(set(range(256)) - set(_PRINTABLE))
BYTE_OF = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + i): byte for i, byte in enumerate(_OTHER_BYTES)
}


@dataclass(frozen=True)
class TokenizerFile:
    """Contents of a `tokenizer.json`, read on the driver so that executors do not need a copy of the file."""

    name: str
    definition: str

    @classmethod
    def load(cls, path: str | Path | None = None) -> "TokenizerFile":
        """Load and validate a tokenizer file. Defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
        definition = path.read_text(encoding="utf-8")
        if not _is_plain_byte_bpe(json.loads(definition)):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without normalisation"
            )
        return cls(path.stem, definition)

    @property
    def version(self) -> str:
        """Version string made of the tokenizer name and a hash of the file contents."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )

    def is_literal(token: dict) -> bool:
        is_single_chunk = not _cuts(
            np.frombuffer(token["content"].encode(), np.uint8)
        ).any()
        return is_single_chunk and not any(
            token[option] for option in ("single_word", "lstrip", "rstrip")
        )

    return (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        == (False, True)
        and not any(map(model.get, unsupported_options))
        and BYTE_OF.keys() <= model["vocab"].keys()
        and all(map(is_literal, spec["added_tokens"]))
    )


def token_bytes(spec: dict) -> pa.Array:
    """Return the bytes of each token, indexed by token id. Ids missing from the vocabulary map to empty bytes."""
    tokens = {
        idx: bytes(BYTE_OF.get(char, 0) for char in token)
        for token, idx in spec["model"]["vocab"].items()
    }
    tokens |= {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    return pa.array(
        [tokens.get(idx, b"") for idx in range(max(tokens) + 1)], pa.large_binary()
    )


def _cuts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where UTF-8 text can be split without changing its tokenization.

    The byte-level pre-tokenizer always starts a new word where whitespace follows non-whitespace, and where a full
    stop or comma follows a letter.
    """
    is_space = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    # Do not split after non-ASCII whitespace, whose second-to-last byte is always one of the values below.
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], (0x80, 0x81, 0x9A, 0xC2)
    )
    return is_boundary


class ChunkEncoder:
    """Encoder that splits texts into roughly word-sized chunks and keeps their token ids in a bounded cache.

    `encode` returns the concatenated ids of a list of texts. The output always matches encoding the unsplit texts.
    """

    def __init__(self, encode: Callable[[list[str]], np.ndarray], tokens: pa.Array):
        self.vocabulary_size = len(tokens)
        self._encode = encode
        self._token_lengths = pc.binary_length(tokens).to_numpy()
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [
                self._encode_slice(texts[batch_slice])
                for batch_slice in slice_by_bytes(texts)
            ]
        )

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = _cuts(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = split_bytes(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._packed_ids(chunks.dictionary).take(chunks.indices)
        )
        list_offsets = id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(
            pa.array(list_offsets, pa.int32()), ids.view(np.int32)
        )

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each distinct chunk as packed int32 bytes, encoding any cache misses."""
        cached_ids = pa.array(
            list(map(self._known.get, chunks.to_numpy(zero_copy_only=False))),
            pa.large_binary(),
        )
        if not cached_ids.null_count:
            return cached_ids
        misses = chunks.filter(cached_ids.is_null())
        ids = self._encode_new(misses)
        if len(self._known) > MAX_CACHED_CHUNKS:
            # Frequent words tend to be cached early, so evict the newest entries.
            self._known = dict(islice(self._known.items(), MAX_CACHED_CHUNKS * 2 // 3))
        cacheable = pc.less_equal(pc.binary_length(misses), _MAX_CACHED_BYTES)
        self._known.update(
            zip(
                *(
                    column.filter(cacheable).to_numpy(zero_copy_only=False)
                    for column in (misses, ids)
                )
            )
        )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), ids)

    def _encode_new(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks joined at safe boundaries to reduce call overhead, then split the ids by byte length."""
        data, offsets = flatten_bytes(chunks)
        is_text_start = ~_cuts(data)[offsets]
        is_text_start[::_CHUNKS_PER_CALL] = True
        ids = self._encode(
            split_bytes(data, offsets[is_text_start])
            .cast(pa.large_string())
            .to_pylist()
        )
        return split_bytes(
            ids,
            4 * np.searchsorted(lengths_to_offsets(self._token_lengths[ids]), offsets),
        )


def library_encoder(definition: str) -> ChunkEncoder:
    """Build an encoder backed by the `tokenizers` library, without added special tokens, truncation or padding."""
    # Avoid oversubscription: Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> np.ndarray:
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )

    return ChunkEncoder(encode, token_bytes(json.loads(definition)))
