"""Test the suffix array and repeated-line removal against a brute-force comparison of all suffixes."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import pytest

from starloom.llm.repeated_lines import find_repeated_runs, remove_repeated_lines
from starloom.llm.suffix_array import longest_previous_factors, suffix_array
from starloom.sources.tables import create_small_df
from tests.llm.corpus import make_documents_df, random_text
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    explain_plan,
    to_tuples,
    settings,
)


def reference_longest_previous_factors(suffixes: list[tuple]) -> list[int]:
    return [
        max(
            (len(commonprefix([suffix, previous])) for previous in suffixes[:position]),
            default=0,
        )
        for position, suffix in enumerate(suffixes)
    ]


def reference_remove_repeated_lines(
    texts: list[str], min_chars: int, min_lines: int
) -> list[tuple]:
    lines_by_doc = [tuple(text.split("\n")) for text in texts]
    doc_suffixes = [
        (doc_id, lines[start:])
        for doc_id, lines in enumerate(lines_by_doc)
        for start in range(len(lines))
    ]
    doc_frequencies = Counter(line for lines in lines_by_doc for line in set(lines))
    boilerplate = {
        line
        for line, count in doc_frequencies.items()
        if count >= 10 and any(map(str.isalnum, line))
    }
    removed_positions = set()
    for position, length in enumerate(
        reference_longest_previous_factors([suffix for _, suffix in doc_suffixes])
    ):
        run = doc_suffixes[position][1][:length]
        if length >= min_lines and (
            len("\n".join(run)) >= min_chars or boilerplate.intersection(run)
        ):
            removed_positions.update(range(position, position + length))
    retained_lines = [
        (doc_id, suffix[0])
        for position, (doc_id, suffix) in enumerate(doc_suffixes)
        if position not in removed_positions
    ]
    retained_by_doc = [
        [line for line_doc_id, line in retained_lines if line_doc_id == doc_id]
        for doc_id in range(len(texts))
    ]
    return [
        (doc_id, "\n".join(lines), len(lines_by_doc[doc_id]) - len(lines))
        for doc_id, lines in enumerate(retained_by_doc)
    ]


def test_suffix_order_lcps_and_longest_previous_factors_match_reference(spark):
    rng = random.Random(1)
    sequences = [tuple(rng.choices([-5, 7], k=rng.randint(1, 18))) for _ in range(30)]
    sequences += [
        sequences[0],
        sequences[1][2:] + (9,),
        (7,) * 33,
        (1, 2, 3) * 8,
        (7,) * 16,
    ]
    suffixes = [
        (sequence[start:], len(sequence))
        for sequence in sequences
        for start in range(len(sequence))
    ]
    rows = [
        (position, suffix[0], size, len(suffix))
        for position, (suffix, size) in enumerate(suffixes)
    ]
    suffix_array_df = suffix_array(
        create_small_df(
            spark, rows, "place bigint, symbol bigint, size bigint, remaining bigint"
        )
    )

    ranks, positions, lcps = zip(*sorted(to_tuples(suffix_array_df)))
    ranked_suffixes = [suffixes[position][0] for position in positions]
    assert ranks == tuple(range(1, len(rows) + 1)) and ranked_suffixes == sorted(
        suffix for suffix, _ in suffixes
    )
    assert list(lcps) == [
        len(commonprefix(pair)) for pair in zip(ranked_suffixes, [(), *ranked_suffixes])
    ]
    expected = list(
        enumerate(
            reference_longest_previous_factors([suffix for suffix, _ in suffixes])
        )
    )
    for suffixes_per_task in (25, 10_000):
        assert_same_rows(
            longest_previous_factors(suffix_array_df, suffixes_per_task), expected
        )


@pytest.mark.parametrize(
    "min_chars, min_lines, changes", [(50, 1, {}), (0, 3, CLUSTER_LIKE_SETTINGS)]
)
def test_removes_only_later_occurrences_of_runs_meeting_min_length(
    spark, min_chars, min_lines, changes
):
    rng = random.Random(2)
    line_pool = [
        "",
        "",
        "Yes.",
        "\U0001f600" * 49,
        "x" * 50,
        "ends\r",
        *(random_text(rng, 3) for _ in range(3)),
    ]
    lines_by_doc = (
        rng.choices([*line_pool, random_text(rng, 9)], k=rng.randint(2, 14))
        for _ in range(50)
    )
    texts = list(map("\n".join, lines_by_doc))
    texts += [texts[3], f"new\n{texts[4]}\nnewer"]
    with settings(spark, changes):
        cleaned_df = remove_repeated_lines(
            make_documents_df(spark, enumerate(texts)), min_chars, min_lines, "count"
        )
        assert_same_rows(
            cleaned_df.select("doc_id", "text", "count"),
            reference_remove_repeated_lines(texts, min_chars, min_lines),
        )


def test_removes_short_boilerplate_and_keeps_blank_trivial_and_rare_lines(spark):
    def make_page(doc_id: int, *lines: str) -> str:
        return "\n".join(
            f"{line}\nown line {position} of page {doc_id}"
            for position, line in enumerate(lines)
        )

    # Synthetic pages. "Yes." appears in nine of them; neither repeats within a page nor a duplicate row
    # should raise its document frequency to ten.
    common_lines = ["All rights reserved.", "Menu", "", "---"]
    rows = [
        (doc_id, make_page(doc_id, *common_lines, *["Yes."] * 2 * (doc_id > 0)))
        for doc_id in range(10)
    ]
    rows.append(rows[-1])
    cleaned_rows = [
        (doc_id, text.replace("All rights reserved.\n", "").replace("Menu\n", ""))
        for doc_id, text in rows[1:]
    ]
    assert_same_rows(
        remove_repeated_lines(make_documents_df(spark, rows)).select("doc_id", "text"),
        [rows[0], *cleaned_rows],
    )


def test_repeated_run_is_reported_once_at_full_length(spark):
    passage = "\n".join(f"line {line_no} of the passage" for line_no in range(6))
    runs_df = find_repeated_runs(
        make_documents_df(spark, [(8, f"a\nb\n{passage}\nc"), (3, f"{passage}\nd")])
    )
    assert_same_rows(runs_df.drop("text_hash"), [(8, 2, 6)])


def test_handles_edge_case_rows(spark):
    line, long_line = "a" * 60, "b" * 500_000
    rows = [
        (None, line),
        (1, line),
        (1, line),
        (2, line),
        (3, None),
        (4, ""),
        (5, f"{long_line}\n{long_line}\n"),
    ]
    docs_df = make_documents_df(spark, [*rows, (6, "ha\n" * 200)])
    cleaned_df = remove_repeated_lines(docs_df)
    assert (
        cleaned_df.columns == docs_df.columns
        and explain_plan(cleaned_df.where("text <> ''")).count("ArrowEvalPython") == 1
    )
    expected = [*rows[:3], (2, ""), *rows[4:6], (5, f"{long_line}\n"), (6, "ha\n")]
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).isEmpty()
