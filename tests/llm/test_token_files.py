import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.llm import tasks
from barflow.llm.elias_fano import EliasFano
from barflow.llm.token_files import read_token_files, write_token_files
from barflow.llm.token_shards import ShardReader
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_tuples


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)).map(sorted))
def test_elias_fano_round_trips_sorted_values(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert encoded.select(0, len(values)).tolist() == values


def test_elias_fano_selects_ranges_in_near_optimal_space():
    rng = np.random.default_rng(0)
    values = np.cumsum(rng.geometric(1 / 1000, 20_000) * (rng.random(20_000) < 0.9))
    data = EliasFano.encode(values).to_bytes()
    assert 8 * len(data) / len(values) < 2.2 + math.log2(values[-1] / len(values))
    encoded = EliasFano.from_bytes(data)
    for start in [0, 255, 256, 257, 19_999, *rng.integers(0, 20_000, 100).tolist()]:
        for stop in (start + 1, min(start + 600, len(values))):
            assert encoded.select(start, stop).tolist() == values[start:stop].tolist()
    with pytest.raises(IndexError):
        encoded.select(19_999, 20_001)


def read_token_ids(spark, path) -> list[tuple]:
    rows = collect_sorted_tuples(
        read_token_files(spark, path), "start", "doc_id", "n_tokens", "ids"
    )
    assert [start for start, *_ in rows] == np.cumsum([0] + [row[2] for row in rows])[
        :-1
    ].tolist()
    return [(doc_id, np.frombuffer(ids, "<u4").tolist()) for _, doc_id, _, ids in rows]


def test_shards_are_ordered_and_readable_without_spark(
    spark, tokenizer, library_ids, tmp_path, monkeypatch
):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 1000)
    rows = [(i * 7 - 900, generate_text(i, i % 50)) for i in range(600)]
    manifest = write_token_files(
        documents(spark, reversed(rows)), tmp_path, tokenizer, 2, shard_tokens=3000
    )
    expected = [(doc_id, [*library_ids(text), 2]) for doc_id, text in rows]
    assert read_token_ids(spark, tmp_path) == expected

    files = [
        tmp_path / "shards" / name
        for _, name in collect_sorted_tuples(manifest, "start", "file")
    ]
    assert len(files) > 10
    with ShardReader(str(files[0])) as shard:
        assert shard[9].tolist() == expected[9][1]
    assert np.fromfile(files[0], "<u2")[: 1 + len(expected[1][1])].tolist() == [
        2,
        *expected[1][1],
    ]


def test_edge_case_rows_and_32_bit_token_ids(spark, tokenizer, library_ids, tmp_path):
    rows = [
        (None, "a"),
        (None, "b"),
        (-(2**63), None),
        (0, ""),
        (5, "x"),
        (5, "x"),
        (5, "y#"),
    ]
    rows += [(2**63 - 1, generate_text(0, 400_000))]
    path = tmp_path / "with space é"
    write_token_files(
        with_conflicting_columns(documents(spark, reversed(rows))),
        path,
        tokenizer,
        end_id=70_000,
    )
    assert read_token_ids(spark, path) == [
        (doc_id, [*library_ids(text), 70_000]) for doc_id, text in rows
    ]


def test_reads_only_latest_committed_write(spark, tokenizer, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, tmp_path)
    write_token_files(documents(spark, [(1, "a")]), tmp_path, tokenizer, 2)
    orphan_shard = tmp_path / "shards" / "shard-of-a-lost-task.tokens"
    orphan_shard.write_bytes(bytes(99))
    assert read_token_ids(spark, tmp_path) == [(1, [64, 2])]
    with pytest.raises(ValueError, match="not a finished"):
        ShardReader(str(orphan_shard))
    write_token_files(documents(spark, []), tmp_path, tokenizer, 2)
    assert read_token_ids(spark, tmp_path) == []
