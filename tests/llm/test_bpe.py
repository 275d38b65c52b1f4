import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.llm import bpe, tasks, vocabulary
from barflow.llm.merge_trees import Merges
from barflow.llm.vocabulary import TokenizerFile, library_encoder, token_bytes
from tests.llm.support import (
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records

FRAGMENTS = [
    *" \n\t\r.,'!aZ09\x00\x1c\x85\xa0    　éà中😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
        "".join
    ),
    max_size=20,
)


@pytest.fixture(scope="module", params=[bpe.tree_encoder, library_encoder])
def encoder(request, tokenizer):
    return request.param(tokenizer.definition)


def reference_bpe_merge(
    word: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        word = [*word[:pos], merges[rank][2], *word[pos + 2 :]]
    return word


@pytest.mark.parametrize("n_words", [10, 1000])
def test_merge_trees_apply_leftmost_lowest_rank_merge_first(n_words):
    rng = random.Random(n_words)
    pairs = rng.sample([(left, right) for left in range(8) for right in range(8)], 40)
    merges = [(*pair, rng.randrange(3, 10)) for pair in pairs]
    words = [rng.choices(range(3), k=rng.randint(1, 70)) for _ in range(n_words)]
    actual = Merges(merges).apply(
        np.concatenate(words), np.array([len(word) for word in words])
    )
    assert actual.tolist() == [
        token for word in words for token in reference_bpe_merge(word, merges)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(texts=TEXTS)
def test_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_encoding_is_unaffected_by_small_slices_and_full_cache(
    encoder, library_ids, monkeypatch
):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 500)
    monkeypatch.setattr(vocabulary, "MAX_CACHED_CHUNKS", 50)
    texts = [generate_text(seed % 20, 40) for seed in range(60)]
    assert encoder(pa.array(texts)).to_pylist() == [library_ids(text) for text in texts]


def test_decoding_matches_reference_tokenizer(tokenizer, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=rng.randint(0, 12))
        for _ in range(2000)
    ]
    tokens = token_bytes(json.loads(tokenizer.definition))
    decoded = bpe.decode_ids(
        pa.array([*id_lists, None, [None, -1, 64]], pa.list_(pa.int32())), tokens
    )
    assert decoded.to_pylist() == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_edge_case_rows_round_trip(spark, tokenizer, library_ids):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, " a<|endoftext|>\n\n"),
        (4, generate_text(0, 100_000)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (5, "a" * 100_000), (6, " " * 50_000)])
    )
    actual = collect_records(bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer))
    assert len(actual) == 8 and list(actual[0]) == docs_df.columns
    for row in actual:
        assert (row["token_ids"], row["decoded"]) == (
            library_ids(row["text"]),
            row["text"] or "",
        )


def test_encodes_once_when_token_ids_are_reused(spark, tokenizer):
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, [(1, "a")]), tokenizer), tokenizer
    )
    assert (
        get_physical_plan(
            decoded_df.withColumn("packed", bpe.pack_token_ids("token_ids"))
        ).count("bpe_ids(")
        == 1
    )


def test_empty_input(spark, tokenizer):
    assert (
        collect_records(
            bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer)
        )
        == []
    )


def test_rejects_unsupported_tokenizer(tokenizer, tmp_path):
    path = tmp_path / "lower_case.json"
    path.write_text(
        json.dumps(
            json.loads(tokenizer.definition) | {"normalizer": {"type": "Lowercase"}}
        )
    )
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerFile.load(path)
