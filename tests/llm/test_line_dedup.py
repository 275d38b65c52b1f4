from barflow.llm.line_dedup import remove_boilerplate
from tests.llm.support import CONFLICTING_COLUMNS, documents, with_conflicting_columns
from tests.support import collect_records, collect_sorted_tuples


def test_line_frequency_is_computed_per_host(spark, either_join):
    small_host_pages = [
        (i, f"news {i}\nShare this\nend {i}", "small") for i in range(4)
    ]
    large_host_pages = [
        (10 + i, f"story {i}" + "\nShare this" * (i < 5), "large") for i in range(20)
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, small_host_pages + large_host_pages), ratio=0.25
    )
    # 5 of 20 pages is exactly at the threshold, so the large host keeps the line.
    expected = [(i, f"news {i}\nend {i}", 1) for i in range(4)]
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "text", "n_lines_removed"
    ) == expected + [(*page[:2], 0) for page in large_host_pages]


def test_counts_line_once_per_page_but_removes_all_occurrences(spark):
    pages = [
        (1, "menu\necho\necho\necho\n\n menu\r"),
        (2, "menu\n\nb"),
        (3, "\nmenu\t\n"),
    ]
    cleaned_df = remove_boilerplate(documents(spark, pages))
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "n_lines_removed") == [
        (1, "echo\necho\necho\n", 2),
        (2, "\nb", 1),
        (3, "\n", 1),
    ]


def test_edge_case_rows(spark, either_join):
    long_text = "\n".join(f"line {i}" for i in range(100_000))
    pages = [
        (1, "menu"),
        (2, "menu\ntwin"),
        (2, "menu\ntwin"),
        (2, "other\nmenu"),
        (3, None),
        (4, ""),
    ]
    pages += [
        (5, long_text.replace("\n", "\nmenu\n")),
        (None, "menu\nno id"),
        (6, "menu", "elsewhere"),
    ]
    docs_df = with_conflicting_columns(documents(spark, pages))
    cleaned_df = remove_boilerplate(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "n_lines_removed"]
    assert {
        row[name] for row in collect_records(cleaned_df) for name in CONFLICTING_COLUMNS
    } == {"extra"}
    expected = [
        (1, ""),
        (2, "other"),
        (2, "twin"),
        (2, "twin"),
        (3, None),
        (4, ""),
        (5, long_text),
        (6, "menu"),
    ]
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        *expected,
        (None, "no id"),
    ]


def test_empty_input(spark):
    assert remove_boilerplate(documents(spark, [])).count() == 0
