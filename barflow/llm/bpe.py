"""Byte-level BPE encoding and decoding of whole texts, producing the same token ids as the tokenizers library.

Merges are applied by `merge_trees`. Only pre-tokenization is delegated to the library, so that both use the same
Unicode version. Neither encoding nor decoding requires a shuffle.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from barflow.llm.columns import sanitize_text
from barflow.llm.merge_trees import Merges
from barflow.llm.tasks import (
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
    cache_per_worker,
)
from barflow.llm.vocabulary import BYTE_OF, ChunkEncoder, TokenizerFile, token_bytes


def tree_encoder(definition: str) -> ChunkEncoder:
    spec = json.loads(definition)
    vocab = spec["model"]["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = Merges(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    )
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    # Map each added token (e.g. end-of-text) to a single-character placeholder word outside the byte alphabet.
    added_tokens = sorted(
        spec["added_tokens"], key=lambda token: -len(token["content"])
    )
    first_unused_code = ord(max(BYTE_OF)) + 1
    placeholders = {
        token["content"]: chr(first_unused_code + i)
        for i, token in enumerate(added_tokens)
    }
    code_to_id = np.array(
        [vocab.get(chr(code), 0) for code in range(first_unused_code)]
        + [token["id"] for token in added_tokens]
    )
    added_token_pattern = re.compile(
        f"({'|'.join(map(re.escape, placeholders)) or '(?!)'})"
    )

    def encode(texts: list[str]) -> np.ndarray:
        words = []
        for part in (
            part for text in texts for part in added_token_pattern.split(text)
        ):
            words += (
                [placeholders[part]]
                if part in placeholders
                else [word for word, _ in pre_tokenizer.pre_tokenize_str(part)]
            )
        symbols = code_to_id[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        return merges.apply(symbols, np.fromiter(map(len, words), np.int64))

    return ChunkEncoder(encode, token_bytes(spec))


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def decode_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    data, offsets = flatten_bytes(tokens.take(pc.if_else(in_vocab, ids, None)))
    texts = split_bytes(data, offsets[_list_offsets(id_lists)])
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def encode(
    docs_df: DataFrame,
    tokenizer: TokenizerFile,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Tokenize `text_col` without truncation and add the token ids as the integer array column `output_col`.

    Null or empty text yields an empty array. Special tokens are not inserted, but any that appear in the text are
    encoded to their ids. Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    """
    get_encoder = cache_per_worker(
        docs_df.sparkSession, tree_encoder, tokenizer.definition
    )

    @F.arrow_udf("array<int>")
    def bpe_ids(texts: pa.Array) -> pa.Array:
        return get_encoder()(texts)

    # Mark the UDF nondeterministic, or Spark inlines it into every downstream Python UDF and re-encodes for each.
    return docs_df.withColumn(
        output_col, bpe_ids.asNondeterministic()(sanitize_text(text_col))
    )


def decode(
    docs_df: DataFrame,
    tokenizer: TokenizerFile,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode the token ids in `ids_col`, including special tokens, and add the text as `output_col`.

    A null array yields an empty string. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_tokens = cache_per_worker(
        docs_df.sparkSession,
        lambda definition: token_bytes(json.loads(definition)),
        tokenizer.definition,
    )

    @F.arrow_udf("string")
    def bpe_text(id_lists: pa.Array) -> pa.Array:
        return decode_ids(id_lists, get_tokens())

    return docs_df.withColumn(output_col, bpe_text(ids_col))


def pack_token_ids(ids: Column | str) -> Column:
    """Serialize an array of token ids to binary as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def id_bytes(id_lists: pa.Array) -> pa.Array:
        return split_bytes(
            id_lists.flatten().to_numpy().astype("<u4"), 4 * _list_offsets(id_lists)
        ).cast(pa.binary())

    return id_bytes(ids)
