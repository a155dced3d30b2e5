"""Read the raw zone: nested directories of plain and gzipped TSV files, each with its own header.

Spark's CSV reader applies one header to all files, so a file with reordered columns would load with
values in the wrong columns. Instead, a short job fetches the first line of every file, the files are
scanned once as text, and each line is parsed using the column positions from its own file's header.

All files are treated as data except the marker, checksum and temporary files left by writers. Spark's
readers skip names that start with `_` or `.`, so those files are listed and read by separate tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.columns import (
    column_names_array_sql,
    alias_columns,
    estimate_row_bytes,
)
from starloom.functions.lines import (
    split_fields,
    has_tabs_in_body,
    detect_header_drift,
    is_blank,
    repair_trailing_fields,
)
from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.reshaping import union_all, with_columns_no_pushdown
from starloom.schemas import RAW_REVIEWS_SCHEMA, SOURCE_COLUMNS
from starloom.session import get_task_slots
from starloom.sources.tables import create_small_df, write_parquet
from starloom.storage.file_tasks import (
    HIDDEN_PATH_PATTERN,
    LISTING_SCHEMA,
    list_files,
    list_hidden_or_empty_files,
    read_lines,
    is_arrow_accessible,
    with_first_lines,
)
from starloom.storage.folders import Folder, child_path, literal_path
from starloom.storage.workspace import materialize, materialize_summary, new_workspace

log = logging.getLogger(__name__)

# A file is identified by its URI and by which of the two readers loads it.
FILE_KEY_COLUMNS = ("file_uri", "overlooked")
SCAN_EXPRS = (
    "_metadata.file_path AS file_uri",
    "false AS overlooked",
    "_metadata.file_block_start AS split",
    "value",
)
# File-level metadata joined to each line for parsing.
FILE_LAYOUT_COLUMNS = (
    *FILE_KEY_COLUMNS,
    "source_file",
    "landed_at",
    "crlf",
    "names",
    "places",
)

# Shuffling lines costs about as much as parsing them, so a gzipped file is only repartitioned if it
# exceeds both this size and this multiple of the average bytes per task slot.
STRAGGLER_BYTES = 8 * 1024 * 1024
STRAGGLER_LOAD_FACTOR = 2


class RawFiles:
    """Reader for the data files under `root`, optionally limited to the relative paths in `source_files`.

    Lines are not trimmed unless `lenient` is set. Lenient mode strips the byte order mark (BOM) and,
    in files whose header ends with a carriage return, the trailing carriage returns of every line.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source_files: Sequence[str] | None = None,
        lenient: bool = False,
    ):
        self.spark = spark
        self._lenient = lenient
        self._chosen = source_files
        self._root = Folder(spark, root)
        self._paths = (
            [root]
            if source_files is None
            else [child_path(root, name) for name in source_files]
        )

    def listing(self) -> DataFrame:
        """List each file's relative `source_file`, `file_uri`, `file_bytes` and `landed_at` without opening it."""
        relative_path_start = len(self._root.full_path().rstrip("/")) + 2
        visible_df = list_files(self.spark, self._paths).selectExpr(
            f"substr(path, {relative_path_start}) AS source_file",
            "file_uri",
            "file_bytes",
            "written_at AS landed_at",
        )
        visible_df = visible_df.where(
            ~F.col("source_file").rlike(HIDDEN_PATH_PATTERN)
        ).withColumn("overlooked", F.lit(False))
        return (
            visible_df
            if self._overlooked is None
            else visible_df.unionByName(self._overlooked)
        )

    def without(self, ingested_df: DataFrame) -> RawFiles | None:
        """Return a reader for the files not in `ingested_df.source_file`, or None if there are none.

        The file list is resolved at call time. Empty files and files that land later are left for the next run.
        """
        non_empty_df = self.listing().where("file_bytes > 0")
        new_files_df = non_empty_df.join(
            ingested_df.select("source_file").distinct(), "source_file", "left_anti"
        )
        new_paths = sorted(
            row.source_file for row in new_files_df.select("source_file").collect()
        )
        log.info("%d new files have landed in %s", len(new_paths), self._root.path)
        return (
            RawFiles(self.spark, self._root.path, new_paths, self._lenient)
            if new_paths
            else None
        )

    def headers(self) -> DataFrame:
        """Return the listing with each file's `header`, column `names`, `missing_columns` and `unknown_columns`."""
        files_df = self.listing()
        if is_arrow_accessible(self._root):
            first_lines_df = with_first_lines(
                files_df.coalesce(get_task_slots(self.spark))
            )
        else:
            first_lines_df = files_df.join(self._scan_first_lines(), "file_uri")
        with_crlf_df = first_lines_df.withColumn(
            "crlf", F.col("first_line").endswith("\r") & self._lenient
        )
        header_sql = _strip_line_ending_sql(
            r"trim(LEADING '\uFEFF' FROM first_line)" if self._lenient else "first_line"
        )
        headers_df = with_crlf_df.withColumn("header", F.expr(header_sql)).withColumn(
            "names", split_fields("header")
        )
        return headers_df.withColumns(detect_header_drift("names")).drop("first_line")

    def drifted(self) -> DataFrame:
        """Return the files whose header has missing or unknown columns."""
        return _find_header_drift(self.headers())

    def records(
        self, repair_tabs: bool = False, straggler_bytes: int = STRAGGLER_BYTES
    ) -> DataFrame:
        """Parse every non-blank data line into `source_file` and the 15 source columns, as strings.

        Empty or missing fields become null. Extra fields are ignored, which usually leaves the record
        without a valid date, unless `repair_tabs` rejoins a review body that was split by embedded tabs.
        Files with header drift are read normally and listed in a report table whose path is logged.
        """
        return self.landed_records(repair_tabs, straggler_bytes).select(
            "source_file", *SOURCE_COLUMNS
        )

    def landed_records(
        self, repair_tabs: bool = False, straggler_bytes: int = STRAGGLER_BYTES
    ) -> DataFrame:
        """Return the same rows as `records` in the raw table schema, which includes the file's `landed_at`."""
        return _parse_fields(
            self._headed_lines(straggler_bytes, keep_headers=False), repair_tabs
        )

    def records_and_headers(self, repair_tabs: bool = False) -> DataFrame:
        """Return `landed_records` plus the `header_count` header lines, parsed as records.

        This avoids passing lines through Python. It suits curation, which rejects header rows as invalid.
        """
        return _parse_fields(
            self._headed_lines(STRAGGLER_BYTES, keep_headers=True), repair_tabs
        )

    @property
    def header_count(self) -> int:
        """Number of files whose first line is not blank."""
        return self._stored_headers[1]["headed"]

    def numbered_lines(self) -> DataFrame:
        """Return all lines for auditing, including headers and blank lines, with a per-file `line_no`.

        Lines are numbered within each file split, then offset by the line counts of the preceding splits.
        """
        scans = [self._text().selectExpr(*SCAN_EXPRS), *self._overlooked_lines()]
        lines_df = materialize(
            union_all(scans).withColumn("place", F.monotonically_increasing_id())
        )
        split_stats_df = lines_df.groupBy(*FILE_KEY_COLUMNS, "split").agg(
            *alias_columns(size="count(*)", last_place="max(place)")
        )
        offset_sql = f"sum(size) OVER (PARTITION BY {', '.join(FILE_KEY_COLUMNS)} ORDER BY split) - last_place AS shift"
        headers_df = self.headers().select(
            *FILE_KEY_COLUMNS, "source_file", "landed_at", "header", "crlf"
        )
        offsets_df = materialize_summary(
            split_stats_df.selectExpr(*FILE_KEY_COLUMNS, "split", offset_sql).join(
                headers_df, list(FILE_KEY_COLUMNS)
            )
        )
        # Use the fetched header as line 1 because it retains the BOM that Spark's reader drops.
        line_text_sql = f"if(place + shift = 1, header, {_strip_line_ending_sql('value')}) AS line_text"
        numbered_df = join_lookups(
            lines_df,
            Lookup(offsets_df, *FILE_KEY_COLUMNS, "split", for_whole_texts=True),
            how="inner",
        )
        return numbered_df.selectExpr(
            "source_file", "place + shift AS line_no", line_text_sql, "landed_at"
        )

    @cached_property
    def _overlooked(self) -> DataFrame | None:
        skipped_files = list_hidden_or_empty_files(self._root, self._chosen)
        if not skipped_files:
            return None
        files_df = create_small_df(
            self.spark, skipped_files, LISTING_SCHEMA
        ).withColumn("overlooked", F.lit(True))
        return files_df.repartition(min(len(skipped_files), get_task_slots(self.spark)))

    @cached_property
    def _stored_headers(self) -> tuple[DataFrame, dict[str, int]]:
        """Materialize the headers once and return them with aggregate file metrics."""
        observation = Observation()
        header_without_bom_sql = r"regexp_replace(header, '^\uFEFF', '')"
        positions_sql = f"transform({column_names_array_sql(SOURCE_COLUMNS)}, name -> int(array_position(names, name)) - 1) AS places"
        layouts_df = self.headers().selectExpr("*", positions_sql)
        metric_exprs = alias_columns(
            layout_bytes=F.coalesce(
                F.sum(
                    estimate_row_bytes(
                        StructType(
                            [layouts_df.schema[name] for name in FILE_LAYOUT_COLUMNS]
                        )
                    )
                ),
                F.lit(0),
            ),
            size="coalesce(sum(file_bytes), 0)",
            largest_gzip="coalesce(max(if(endswith(source_file, '.gz'), file_bytes, 0)), 0)",
            headed=F.count_if(~is_blank(header_without_bom_sql)),
            drifted="count_if(missing_columns <> '' OR unknown_columns <> '')",
        )
        headers_df = materialize(
            layouts_df.hint("rebalance").observe(observation, *metric_exprs)
        )
        if observation.get["drifted"]:
            report_path = new_workspace(self.spark, "header_drift")
            write_parquet(_find_header_drift(headers_df), report_path)
            log.warning(
                "%d files have a drifted header; they are listed in %s",
                observation.get["drifted"],
                report_path,
            )
        return headers_df, observation.get

    def _text(self) -> DataFrame:
        # recursiveFileLookup also disables partition discovery on `product_category=...` directories.
        return self.spark.read.text(
            list(map(literal_path, self._paths)), lineSep="\n", recursiveFileLookup=True
        )

    def _overlooked_lines(self) -> list[DataFrame]:
        if self._overlooked is None:
            return []
        return [
            read_lines(self._overlooked).selectExpr(
                "file_uri", "true AS overlooked", "0L AS split", "value"
            )
        ]

    def _headed_lines(self, straggler_bytes: int, keep_headers: bool) -> DataFrame:
        """Join each non-blank `line` to its file's layout, including the source column positions (`places`).

        Files that land after the headers were fetched are excluded.
        """
        headers_df, metrics = self._stored_headers
        text_df = self._text()
        skewed_scans = self._overlooked_lines()
        threshold_bytes = max(
            straggler_bytes,
            STRAGGLER_LOAD_FACTOR * metrics["size"] // get_task_slots(self.spark),
        )
        if metrics["largest_gzip"] > threshold_bytes:
            # Filtering on file metadata prunes whole files, so each is still read only once.
            is_straggler = F.expr(
                f"endswith(_metadata.file_name, '.gz') AND _metadata.file_size > {threshold_bytes}"
            )
            skewed_scans.append(text_df.where(is_straggler).selectExpr(*SCAN_EXPRS))
            text_df = text_df.where(~is_straggler)
        scans = [text_df.selectExpr(*SCAN_EXPRS), *skewed_scans]
        balanced_scan, *skewed_scans = (
            scans if keep_headers else map(_drop_header_lines, scans)
        )

        layout_lookup = Lookup(
            headers_df.selectExpr(*FILE_LAYOUT_COLUMNS),
            *FILE_KEY_COLUMNS,
            for_whole_texts=True,
            known_bytes=metrics["layout_bytes"],
        )
        joined_df = join_lookups(
            union_all([balanced_scan, *map(_repartition_unsplittable, skewed_scans)]),
            layout_lookup,
            how="inner",
        )
        return joined_df.withColumn(
            "line", F.expr(_strip_line_ending_sql("value"))
        ).where(~is_blank("line"))

    def _scan_first_lines(self) -> DataFrame:
        """Fallback for `with_first_lines` that works on any file system but reads each file's entire first split."""
        lines_df = self._text().selectExpr(*SCAN_EXPRS).where("split = 0")
        numbered_df = lines_df.withColumn("place", F.monotonically_increasing_id())
        return numbered_df.groupBy("file_uri").agg(
            *alias_columns(first_line="min_by(value, place)")
        )


def _drop_header_lines(scan: DataFrame) -> DataFrame:
    """Drop the first line of each file.

    Only row position distinguishes the header from a later duplicate, and SQL expressions cannot access it.
    """

    def skip_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_uri = ""
        for batch in batches:
            first_split_uris = pc.if_else(
                pc.equal(batch["split"], 0), batch["file_uri"], ""
            )
            previous_uris = pa.concat_arrays(
                [pa.array([last_uri], first_split_uris.type), first_split_uris[:-1]]
            )
            last_uri = first_split_uris[-1].as_py()
            yield batch.filter(
                pc.or_(
                    pc.equal(first_split_uris, previous_uris),
                    pc.equal(first_split_uris, ""),
                )
            )

    return scan.mapInArrow(skip_headers, scan.schema)


def _repartition_unsplittable(scan: DataFrame) -> DataFrame:
    """Repartition the lines of unsplittable files across all tasks."""
    return (
        scan.withColumn("block", F.expr("monotonically_increasing_id() div 1024"))
        .repartition("block")
        .drop("block")
    )


def _parse_fields(lines_df: DataFrame, repair_tabs: bool) -> DataFrame:
    field_exprs = (
        f"nullif(get(fields, places[{index}]), '') AS {name}"
        for index, name in enumerate(SOURCE_COLUMNS)
    )
    records_df = with_columns_no_pushdown(
        lines_df, {"fields": split_fields("line")}
    ).selectExpr("*", *field_exprs)
    if repair_tabs:
        needs_repair = has_tabs_in_body("names", "fields")
        repaired_fields = repair_trailing_fields("names", "fields")
        records_df = records_df.withColumns(
            {
                name: F.when(needs_repair, repaired_fields[name]).otherwise(F.col(name))
                for name in repaired_fields
            }
        )
    return records_df.selectExpr(*RAW_REVIEWS_SCHEMA.names)


def _strip_line_ending_sql(line_sql: str) -> str:
    return rf"if(crlf, trim(TRAILING '\r' FROM {line_sql}), {line_sql})"


def _find_header_drift(headers_df: DataFrame) -> DataFrame:
    drift_df = headers_df.select("source_file", "missing_columns", "unknown_columns")
    return drift_df.where("missing_columns <> '' OR unknown_columns <> ''")
