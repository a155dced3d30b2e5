"""Test raw file ingestion. The malformed lines are synthetic test data."""

from __future__ import annotations

from collections import Counter
from unittest import mock

import pytest

from starloom.plans import curated_zone
from starloom.quality.raw_lines import audit_files
from starloom.schemas import RAW_LINES_SCHEMA, SOURCE_COLUMNS
from starloom.sources import raw_files
from starloom.sources.raw_files import RawFiles
from starloom.storage import file_tasks
from tests.samples import HEADER, raw_line, raw_record, write_raw_file
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    explain_plan,
    to_tuples,
    settings,
)

STANDARD_FILE = "product_category=Video_Games/usual.tsv.gz"
REORDERED_FILE = "product_category=Kids' [A+B] 100%41/resent/reordered.tsv"
DRIFTED_FILE = "drifted.tsv.gz"
NULL_RECORD = dict.fromkeys(SOURCE_COLUMNS)


def expected_record(source_file, **overrides):
    return source_file, *(raw_record(**overrides)[column] for column in SOURCE_COLUMNS)


@pytest.fixture(scope="module")
def zone(tmp_path_factory):
    """Create a raw zone and return its path and expected records."""
    root = tmp_path_factory.mktemp("raw")
    texts = [
        '"unclosed',
        '5" wide \\',
        "# hash",
        " padded ",
        "\0nul",
        "mid\rline",
        "\U0001f600" * 70_000,
    ]
    lines = [raw_line(marketplace=text, review_body=text) for text in texts]
    write_raw_file(
        root / STANDARD_FILE,
        HEADER,
        *lines,
        "",
        " \t",
        HEADER,
        "UK",
        raw_line() + "\tsurplus",
    )
    expected = [
        expected_record(STANDARD_FILE, marketplace=text, review_body=text)
        for text in texts
    ]
    expected += [
        (STANDARD_FILE, *SOURCE_COLUMNS),
        expected_record(STANDARD_FILE, **{**NULL_RECORD, "marketplace": "UK"}),
        expected_record(STANDARD_FILE),
    ]

    reversed_columns = SOURCE_COLUMNS[::-1]
    write_raw_file(
        root / REORDERED_FILE,
        "\t".join(reversed_columns),
        *(raw_line(reversed_columns, review_id=str(n)) for n in range(300)),
    )
    expected += [expected_record(REORDERED_FILE, review_id=str(n)) for n in range(300)]

    drifted_columns = [
        "language",
        *(column for column in SOURCE_COLUMNS if column != "vine"),
    ]
    write_raw_file(
        root / DRIFTED_FILE,
        "\t".join(drifted_columns),
        raw_line(drifted_columns, language="en"),
    )
    write_raw_file(root / "only_header.tsv", HEADER)
    for ignored_file in ("_SUCCESS", ".usual.crc", ".draft-1", "_temporary/0/part.tsv"):
        write_raw_file(root / ignored_file, "not", "data")
    return str(root), [*expected, expected_record(DRIFTED_FILE, vine=None)]


@pytest.fixture(scope="module")
def awkward_zone(tmp_path_factory):
    """Return the path and expected records of a zone with hidden, control-character, Windows and empty files."""
    root = tmp_path_factory.mktemp("awkward")
    hidden_files = ("_resent/b.tsv", "_c [1] 5%.tsv.gz", ".d.tsv", "_batch=1/e.tsv")
    for name in (*hidden_files, "plain.tsv"):
        write_raw_file(root / name, HEADER, raw_line(), "\f", "\r")
    write_raw_file(root / "windows.tsv", "\ufeff" + HEADER, raw_line(), line_end="\r\n")
    write_raw_file(root / "empty.tsv")
    expected = [
        expected_record(name, **{**NULL_RECORD, "marketplace": line})
        for name in (*hidden_files, "plain.tsv")
        for line in "\f\r"
    ]
    expected += [expected_record(name) for name in (*hidden_files, "plain.tsv")]
    return root, [
        *expected,
        expected_record("windows.tsv", marketplace=None, review_date=None),
    ]


def test_fields_are_mapped_by_per_file_header(spark, zone):
    root, expected = zone
    assert_same_rows(RawFiles(spark, root).records(), expected)


def test_reader_audit_and_footprint_agree_on_edge_case_files(
    spark, awkward_zone, tmp_path
):
    root, expected = awkward_zone
    reader = RawFiles(spark, str(root))
    assert_same_rows(reader.records(), expected)

    audit_df = audit_files(reader.numbered_lines())
    assert dict(to_tuples(audit_df.select("source_file", "record_count"))) == Counter(
        row[0] for row in expected
    )
    expected_drift = [
        ("windows.tsv", "marketplace,review_date", "review_date\r,\ufeffmarketplace")
    ]
    assert_same_rows(
        reader.drifted().where("source_file <> 'empty.tsv'"), expected_drift
    )
    assert_same_rows(
        audit_df.where("missing_columns <> ''").select(reader.drifted().columns),
        expected_drift,
    )

    counts = curated_zone.raw_to_curated(spark, str(root), str(tmp_path))
    file_sizes = [file.stat().st_size for file in root.rglob("*") if file.is_file()]
    footprint = curated_zone.compute_storage_footprint(
        spark, str(root), str(tmp_path), counts
    ).first()
    assert footprint[:4] == ("raw", len(expected), len(file_sizes), sum(file_sizes))


def test_hidden_files_can_be_read_by_name(spark, awkward_zone):
    root, expected = awkward_zone
    file_names = ["_resent/b.tsv", ".d.tsv"]
    assert_same_rows(
        RawFiles(spark, str(root), file_names).records(),
        [row for row in expected if row[0] in file_names],
    )


def test_lenient_mode_strips_bom_and_crlf(spark, awkward_zone):
    reader = RawFiles(spark, str(awkward_zone[0]), ["windows.tsv"], lenient=True)
    assert_same_rows(reader.records(), [expected_record("windows.tsv")])


def test_schema_drift_is_reported_for_every_affected_file(spark, tmp_path, caplog):
    for i in range(25):
        write_raw_file(tmp_path / f"{i}.tsv", f"{HEADER}\textra")
    RawFiles(spark, str(tmp_path)).records()
    [(file_count, report_path)] = [
        record.args for record in caplog.records if record.name == raw_files.__name__
    ]
    assert file_count == 25
    assert_same_rows(
        spark.read.parquet(report_path), [(f"{i}.tsv", "", "extra") for i in range(25)]
    )


def test_uncompressed_files_can_be_split_across_tasks(spark, zone):
    root, expected = zone
    with settings(
        spark, {**CLUSTER_LIKE_SETTINGS, "spark.sql.files.maxPartitionBytes": "4000"}
    ):
        assert_same_rows(RawFiles(spark, root).records(), expected)


def test_header_reads_fall_back_to_spark_on_filesystems_unsupported_by_arrow(
    spark, zone, awkward_zone
):
    root, expected = zone
    with mock.patch.object(file_tasks, "fs") as mock_arrow_fs:
        mock_arrow_fs.FileSystem.from_uri.side_effect = OSError
        assert_same_rows(RawFiles(spark, root).records(), expected)
        with pytest.raises(OSError, match="rename them: .*_resent/b.tsv"):
            RawFiles(spark, str(awkward_zone[0])).records()


def test_oversized_gzip_file_is_parsed_by_multiple_tasks(spark, tmp_path):
    write_raw_file(tmp_path / "big.tsv.gz", HEADER, *[raw_line()] * 20_000)
    write_raw_file(tmp_path / "small.tsv.gz", HEADER, raw_line())
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records_df = RawFiles(spark, str(tmp_path)).records(straggler_bytes=0)
        by_file_and_task = records_df.selectExpr(
            "source_file", "spark_partition_id() AS task"
        ).groupBy("source_file", "task")
        row_counts = [row["count"] for row in by_file_and_task.count().collect()]
    assert sum(row_counts) == 20_001 and max(row_counts) < 10_000


def test_gzipped_files_of_similar_size_are_not_shuffled(spark, tmp_path):
    for file_index in range(4):
        lines = (
            raw_line(review_id=str(row_index))
            for row_index in range(1000 + 100 * file_index)
        )
        write_raw_file(tmp_path / f"{file_index}.tsv.gz", HEADER, *lines)
    assert "Exchange hashpartitioning" not in explain_plan(
        RawFiles(spark, str(tmp_path)).records(straggler_bytes=0)
    )


def test_records_and_headers_adds_only_one_header_row_per_file(spark, zone):
    root, expected = zone
    reader = RawFiles(spark, root)
    actual = Counter(
        to_tuples(reader.records_and_headers().select("source_file", *SOURCE_COLUMNS))
    )
    extra_rows = actual - Counter(expected)
    assert (
        actual >= Counter(expected)
        and extra_rows.total() == len(extra_rows) == reader.header_count == 4
    )
    assert {row[1 + SOURCE_COLUMNS.index("star_rating")] for row in extra_rows} == {
        "star_rating"
    }


def test_only_the_named_files_are_read(spark, zone):
    root, expected = zone
    assert_same_rows(
        RawFiles(spark, root, [REORDERED_FILE]).records(),
        [row for row in expected if row[0] == REORDERED_FILE],
    )


def test_drifted_headers_are_listed(spark, zone):
    assert_same_rows(
        RawFiles(spark, zone[0]).drifted(), [(DRIFTED_FILE, "vine", "language")]
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = [HEADER, "", *(raw_line(review_id=str(i)) for i in range(200)), HEADER]
    file_names = ("plain.tsv", "packed.tsv.gz", "windows.tsv", "_hidden.tsv")
    for name in file_names:
        write_raw_file(
            tmp_path / name, *lines, line_end="\r\n" if name == "windows.tsv" else "\n"
        )
    with settings(
        spark, {**CLUSTER_LIKE_SETTINGS, "spark.sql.files.maxPartitionBytes": "3000"}
    ):
        numbered_df = RawFiles(spark, str(tmp_path), lenient=True).numbered_lines()
        assert numbered_df.columns == RAW_LINES_SCHEMA.names
        expected = [
            (name, *line) for name in file_names for line in enumerate(lines, start=1)
        ]
        assert_same_rows(numbered_df.drop("landed_at"), expected)


def test_repairs_only_tabs_attributable_to_review_body(spark, tmp_path):
    cases = {
        "in body": {"review_body": "a\tb\t\tc"},
        "in title": {"product_title": "a\tb"},
        "no date": {"review_body": "a\tb", "review_date": "soon"},
        "sound": {},
    }
    write_raw_file(
        tmp_path / "a.tsv",
        HEADER,
        *(raw_line(review_id=name, **overrides) for name, overrides in cases.items()),
    )
    records_df = RawFiles(spark, str(tmp_path)).records(repair_tabs=True)
    expected = [
        ("in body", "a b  c", "2015-08-31"),
        ("in title", "Bright", "Works well."),
        ("no date", "a", "b"),
        ("sound", "Works well.", "2015-08-31"),
    ]
    assert_same_rows(
        records_df.select("review_id", "review_body", "review_date"), expected
    )
