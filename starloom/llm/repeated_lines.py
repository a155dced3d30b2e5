"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first occurrence."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.llm.suffix_array import longest_previous_factors, suffix_array
from starloom.llm.tasks import evaluated_once, set_default_arrow_batch_size
from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.ranking import with_sequential_key
from starloom.storage.workspace import materialize, materialize_summary

# Runs under MIN_CHARS repeat by chance, but a line in BOILERPLATE_DOCS or more documents is boilerplate at any length.
MIN_CHARS, BOILERPLATE_DOCS = 50, 10


def find_repeated_runs(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_lines: int = 1,
    boilerplate_docs: int = BOILERPLATE_DOCS,
) -> DataFrame:
    """Return maximal duplicate runs of lines as `doc_id`, `text_hash`, `first_line` (0-based) and `n_lines`.

    Lines are split on `\\n` and compared exactly. A run is a duplicate if the same lines start earlier in the same
    document or in one with a smaller id. It needs at least `min_lines` lines, and either `min_chars` characters
    (including interior newlines) or a boilerplate line: one that has a letter or digit and appears in at least
    `boilerplate_docs` documents. Runs may overlap. Rows without an id or text are ignored entirely.
    Duplicate rows count as one document; different texts with the same id are ordered by hash.
    """
    lines = _candidate_lines(docs, min_chars, min_lines, boilerplate_docs)
    factors = longest_previous_factors(suffix_array(lines)).where(
        f"length >= {max(min_lines, 1)}"
    )
    run_ends = lines.selectExpr("place + 1 AS after", "chars_through")
    # Runs with the same end position are suffixes of the one that starts first.
    maximal_runs = factors.groupBy(*alias_columns(after="place + length")).agg(
        *alias_columns(place="min(place)")
    )
    runs = maximal_runs.join(run_ends, "after").join(
        lines.drop("chars_through"), "place"
    )
    return runs.where(f"chars_through - chars_before - 1 >= {min_chars}").selectExpr(
        "doc_id", "text_hash", "line_no AS first_line", "int(after - place) AS n_lines"
    )


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_lines: int = 1,
    count_column: str | None = None,
    boilerplate_docs: int = BOILERPLATE_DOCS,
) -> DataFrame:
    """Remove the lines reported by `find_repeated_runs` from `text`, preserving all rows and columns.

    The first occurrence of each line in the corpus is kept. A text with all its lines removed becomes empty.
    Null texts, empty texts and empty tables pass through unchanged. Texts of any length are processed in full.
    If `count_column` is given, that column is added or overwritten with the number of deleted lines.
    """

    @evaluated_once
    @F.arrow_udf("struct<text: string, deleted: bigint>")
    def remove_runs_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        results = map(_remove_runs, texts.to_pylist(), runs.to_pylist())
        return pa.array(
            results, pa.struct({"text": pa.string(), "deleted": pa.int64()})
        )

    set_default_arrow_batch_size(docs.sparkSession)
    runs = find_repeated_runs(docs, min_chars, min_lines, boilerplate_docs).groupBy(
        "doc_id", "text_hash"
    )
    runs_by_doc = materialize_summary(
        runs.agg(*alias_columns(runs="collect_list(array(first_line, n_lines))"))
    )
    keyed_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "struct(*) AS whole"
    )
    with_runs = join_lookups(
        keyed_docs, Lookup(runs_by_doc, "doc_id", "text_hash", for_whole_texts=True)
    )
    deduplicated = with_runs.select(
        "whole",
        remove_runs_udf(F.expr("if(runs IS NULL, NULL, whole.text)"), "runs").alias(
            "cut"
        ),
    )
    row_struct = F.col("whole").withField("text", F.coalesce("cut.text", "whole.text"))
    if count_column:
        row_struct = row_struct.withField(count_column, F.col("cut.deleted"))
    return deduplicated.select(row_struct.alias("whole")).select("whole.*")


def _candidate_lines(
    docs: DataFrame, min_chars: int, min_lines: int, boilerplate_docs: int
) -> DataFrame:
    """Return the lines that could belong to a repeated run, in the input schema of `suffix_array`.

    A unique line cannot be in a repeated run, so it splits its document into segments. Only segments that meet
    the length thresholds are kept, usually a small fraction of the corpus. Each line id maps to a 128-bit hash.
    A short boilerplate line counts as `min_chars` long, so any segment or run containing it meets that threshold.
    """
    texts = docs.where("doc_id IS NOT NULL AND text <> ''").selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    exploded = texts.selectExpr(
        "doc_id", "text_hash", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    line_cols = alias_columns(
        high="xxhash64(line)", low="xxhash64(1, line)", chars="length(line) + 1"
    )
    is_short_text = (F.length("line") < min_chars) & F.col("line").rlike(
        r"[\p{L}\p{N}]"
    )
    lines = materialize(
        exploded.select(
            "doc_id",
            "text_hash",
            "line_no",
            *line_cols,
            is_short_text.alias("short_text"),
        )
    )

    doc_freq_expr = (
        "count(DISTINCT if(short_text, doc_id, NULL), if(short_text, text_hash, NULL))"
    )
    line_counts = lines.groupBy("high", "low").agg(
        *alias_columns(copies="count(*)", holders=doc_freq_expr)
    )
    lookup_cols = alias_columns(
        symbol=F.monotonically_increasing_id(),
        boilerplate=f"holders >= {max(boilerplate_docs, 1)}",
    )
    line_ids = materialize(
        line_counts.where("copies > 1").select("high", "low", *lookup_cols)
    )
    repeated_lines = join_lookups(
        lines, Lookup(line_ids, "high", "low"), how="inner"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "line_no",
        f"if(boilerplate, {min_chars + 1}, chars) AS chars",
        "symbol",
    )
    doc_window = "OVER (PARTITION BY doc_id, text_hash ORDER BY line_no)"
    distinct_lines = repeated_lines.repartition("doc_id", "text_hash").distinct()
    segmented_lines = distinct_lines.selectExpr(
        "*",
        f"line_no - row_number() {doc_window} AS stretch",
        f"sum(chars) {doc_window} AS chars_through",
    )
    segment_window = "OVER (PARTITION BY doc_id, text_hash, stretch)"
    with_segment_stats = segmented_lines.selectExpr(
        "*",
        "chars_through - chars AS chars_before",
        f"count(*) {segment_window} AS size",
        f"max(line_no) {segment_window} - line_no + 1 AS remaining",
        f"sum(chars) {segment_window} - 1 AS stretch_chars",
    )
    candidates = with_segment_stats.where(
        f"size >= {min_lines} AND stretch_chars >= {min_chars}"
    )
    sort_keys = ["doc_id", "text_hash", "line_no"]
    return with_sequential_key(
        candidates.drop("chars", "stretch", "stretch_chars"), sort_keys, "place"
    )


def _remove_runs(
    text: str | None, runs: list[list[int]] | None
) -> tuple[str | None, int]:
    if not runs:
        return None, 0
    lines = text.split("\n")
    coverage_deltas = [0] * (len(lines) + 1)
    for first_line, n_lines in runs:
        coverage_deltas[first_line] += 1
        coverage_deltas[first_line + n_lines] -= 1
    retained_lines = [
        line
        for line, coverage in zip(lines, accumulate(coverage_deltas))
        if not coverage
    ]
    return "\n".join(retained_lines), len(lines) - len(retained_lines)
