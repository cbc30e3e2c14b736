"""Tests for line deduplication against a sequential, set-based reference implementation."""

import random

import pytest

from metricworks.llm.line_dedup import remove_repeated_lines
from tests.comparison import assert_same_rows
from tests.frames import get_physical_plan
from tests.llm.corpus import make_documents


def reference_line_dedup(rows, width):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n") if text else [], set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - width + 1):
            window_indices = nonblank_indices[start : start + width]
            window = tuple(lines[index].strip() for index in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        kept_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(removed_indices)


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("width", [1, 3])
def test_removes_duplicate_windows_after_first_occurrence(spark, width):
    rng = random.Random(width)
    lines = [*"abcdefghijklm", "", " a\r", "\t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(150)]
    texts += [f"own {n}\nshared\nfooter\nlines" for n in range(400)]
    texts.append("\n".join(str(n % 40_000) for n in range(100_000)))
    rows = list(enumerate(texts))
    deduped_df = remove_repeated_lines(make_documents(spark, rows), width=width)
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed").collect(),
        reference_line_dedup(rows, width),
    )


def test_handles_edge_case_rows_and_merges_spans(spark):
    rows = [
        (None, "a\nb\nc\nd"),
        (1, "x\na\nb\n\nc\nd\ny\nb\nc\nd"),
        *[(2, "p\nq\nr")] * 2,
        (3, None),
        (4, ""),
        (5, "p\nq\nr"),
        (5, "a\nb"),
    ]
    deduped_df = remove_repeated_lines(make_documents(spark, rows, "removed", "kept"))
    assert_same_rows(
        deduped_df.select(
            "doc_id", "text", "removed.first", "removed.last", "kept"
        ).collect(),
        [
            (None, "a\nb\nc\nd", [], [], "extra"),
            (1, "x\ny", [1, 7], [5, 9], "extra"),
            *[(2, "p\nq\nr", [], [], "extra")] * 2,
            (3, "", [], [], "extra"),
            (4, "", [], [], "extra"),
            (5, "", [0], [2], "extra"),
            (5, "a\nb", [], [], "extra"),
        ],
    )
    assert "Python" not in get_physical_plan(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents(spark, [])).isEmpty()
