import pytest

import corpus_pipeline
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import collect_records


def test_pipeline_applies_all_stages(spark, tmp_path, library):
    footer = "\nAll rights reserved"
    rows = [(doc_id, generate_text(doc_id, 100) + footer, "a") for doc_id in range(4)]
    rows += [(doc_id, generate_text(doc_id, 100), "b") for doc_id in range(10, 14)]
    rows += [
        (20, generate_text(0, 99), "b"),
        (21, generate_text(10, 100), "b"),
        (22, "too short", "a"),
        (23, None, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    actual = collect_records(corpus_pipeline.run(spark, str(tmp_path)))
    # Source "a" has the highest weight and is upsampled to two epochs, leaving budget for one epoch of "b".
    assert sorted(row["doc_id"] for row in actual) == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
        10,
        11,
        12,
        13,
    ]
    for row in actual:
        assert library.decode(row["token_ids"]) == generate_text(row["doc_id"], 100)
        assert row["decodes_to_text"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 60)),
        (3, generate_text(3, 60)),
        (None, generate_text(4, 60)),
        (5, generate_text(5, 50_000), "a"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = stage(spark, docs_df, "")
    expected_counts = {
        "quality_rules": 4,
        "line_dedup": 6,
        "minhash_dedup": 5,
        "source_mix": 7,
        "bpe_encoding": 6,
    }
    assert len(collect_records(result_df)) == expected_counts[name]
    assert result_df.dtypes == docs_df.dtypes or name == "bpe_encoding"
    assert collect_records(stage(spark, docs_df.limit(0), "")) == []
