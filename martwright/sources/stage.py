"""Reading and validating CSV files in a stage, the landing folder for files waiting to be loaded.

Files must appear atomically, for example by a rename, and must not change afterwards. They are read as
splittable text, so a large file is parsed by many tasks.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import DateType, NumericType, StructType, TimestampNTZType

from martwright.functions.csv_text import split_fields, parse_value_sql
from martwright.locations import FileInfo, Location, OwnedLocation, new_scratch_folder
from martwright.operators.conform import create_local_df
from martwright.operators.joins import lookup_join
from martwright.schemas import BIGINT, TEXT, TIMESTAMP, build_schema, max_length

ALL_FILES_PATTERN = ".*"
FILE_SYSTEM_PREFIX = "^[^/]*(?://[^/]*)?"
FILE_LISTING_SCHEMA = build_schema(
    stage_file=TEXT, size_bytes=BIGINT, modified_utc=TIMESTAMP
)


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options for a stage. Header lines are ignored and columns are mapped by position."""

    delimiter: str = ","
    header_lines: int = 1


class ParsedFiles(NamedTuple):
    """The result of parsing staged files.

    `lines` has one row per data line: `stage_file`, `line_no`, the typed values and the file's count of
    `bad_lines`; a malformed line also has its `reason` and `line_text`. `files` has one row per file,
    excluding zero-byte files, with `data_lines` and `bad_lines`.
    """

    lines: DataFrame
    files: DataFrame

    def bad_lines(self) -> DataFrame:
        return self.lines.filter("reason IS NOT NULL").select(
            "stage_file", "line_no", "reason", "line_text"
        )


def parse_lines(
    lines_df: DataFrame, schema: StructType, delimiter: str = ","
) -> DataFrame:
    """Parse `line_text` into the typed columns of `schema` and add a `reason` for malformed lines.

    The reason is the first check that fails: 'shape' (invalid quoting or wrong field count), 'length'
    (string over its maximum length), 'number' or 'timestamp'. Empty fields are null and always valid.
    """
    raw = {field.name: f"get(_fields, {index})" for index, field in enumerate(schema)}

    def build_cast_checks(*data_types: type) -> list[str]:
        return [
            f"{raw[f.name]} != '' AND `{f.name}` IS NULL"
            for f in schema
            if isinstance(f.dataType, data_types)
        ]

    rules = {
        "shape": [f"_fields IS NULL OR size(_fields) != {len(schema)}"],
        "length": [
            f"length({raw[f.name]}) > {max_length(f)}" for f in schema if max_length(f)
        ],
        "number": build_cast_checks(NumericType),
        "timestamp": build_cast_checks(DateType, TimestampNTZType),
    }
    when_sql = " ".join(
        f"WHEN {' OR '.join(checks)} THEN '{reason}'"
        for reason, checks in rules.items()
        if checks
    )
    split_df = lines_df.withColumn("_fields", split_fields(col("line_text"), delimiter))
    typed_df = split_df.selectExpr(
        "*",
        *[f"{parse_value_sql(raw[f.name], f.dataType)} AS `{f.name}`" for f in schema],
    )
    # explode() blocks predicate pushdown on `reason`, which would re-split the line for every field checked.
    return typed_df.selectExpr(
        "* EXCEPT (_fields)", f"explode(array(CASE {when_sql} END)) AS reason"
    )


class Stage:
    """A landing folder with its file format.

    A file's name is its path relative to the stage, such as `2024/a.csv`. A `pattern` is a regular expression
    that must match the entire name.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_format: CsvFormat = CsvFormat()
    ):
        self.spark = spark
        self.folder = Location(spark, path).make_folder()
        self.file_format = file_format

    def files(self, pattern: str = ALL_FILES_PATTERN) -> list[FileInfo]:
        return [
            info for info in self.folder.files() if re.fullmatch(pattern, info.name)
        ]

    def listing(self, pattern: str = ALL_FILES_PATTERN) -> DataFrame:
        """Return one row per file with its size and modification time. Spark's own listing omits zero-byte files."""
        return create_local_df(self.spark, self.files(pattern), FILE_LISTING_SCHEMA)

    def lines(self, file_names: Sequence[str] | None = None) -> DataFrame:
        """Read the raw lines of the given files, or of all files by default."""
        paths = (
            [self.folder.path]
            if file_names is None
            else [f"{self.folder}/{name}" for name in file_names]
        )
        reader = self.spark.read.option("recursiveFileLookup", True)
        return self._with_origin(reader.text([_escape_glob(path) for path in paths]))

    def line_stream(self, pattern: str = ALL_FILES_PATTERN) -> DataFrame:
        """Stream the raw lines of files as they arrive, regardless of their modification times."""
        reader = self.spark.readStream.schema(build_schema(value=TEXT))
        df = reader.options(maxFileAge="3650000d", recursiveFileLookup=True).text(
            self.folder.path
        )
        df = self._with_origin(df)
        return (
            df
            if pattern == ALL_FILES_PATTERN
            else df.filter(col("stage_file").rlike(f"\\A(?:{pattern})\\z"))
        )

    def check(
        self,
        lines_df: DataFrame,
        schema: StructType,
        scratch: OwnedLocation,
        skip_files_df: DataFrame | None = None,
    ) -> ParsedFiles:
        """Parse and validate raw lines from `lines()` or `line_stream()`, excluding the files in `skip_files_df`.

        The lines are parsed once and materialized in `scratch` with monotonically increasing IDs. A small
        table of per-split offsets then converts the IDs to line numbers, which identifies the headers
        without sorting a file or moving it to a single partition.
        """
        numbered_df = lines_df.withColumn("_scan_no", monotonically_increasing_id())
        if skip_files_df is not None:
            numbered_df = lookup_join(
                numbered_df, skip_files_df, ["stage_file"], "left_anti"
            )
        parsed_df = scratch.keep(
            parse_lines(numbered_df, schema, self.file_format.delimiter).selectExpr(
                "* EXCEPT (line_text, reason)",
                "line_text != '' AS _filled",
                "IF(line_text != '', reason, NULL) AS reason",
                "IF(reason IS NULL, NULL, line_text) AS line_text",
            )
        )
        splits_df = scratch.keep(
            _summarize_splits(parsed_df, self.file_format.header_lines)
        )
        data_df = (
            parsed_df.join(splits_df, ["stage_file", "split_start"])
            .withColumn("line_no", expr("_scan_no + _shift"))
            .filter(f"_filled AND line_no > {self.file_format.header_lines}")
            .select(
                "stage_file",
                "line_no",
                *schema.names,
                "reason",
                "line_text",
                "bad_lines",
            )
        )
        return ParsedFiles(
            data_df,
            splits_df.filter("split_start = 0").select(
                "stage_file", "data_lines", "bad_lines"
            ),
        )

    def read(self, columns: Sequence[str]) -> DataFrame:
        """Query the files in place, returning `stage_file` and the string fields of every well-formed line."""
        string_schema = build_schema(**dict.fromkeys(columns, TEXT))
        parsed_files = self.check(
            self.lines(), string_schema, new_scratch_folder(self.spark)
        )
        return parsed_files.lines.filter("reason IS NULL").select(
            "stage_file", *columns
        )

    def validate(self, schema: StructType) -> DataFrame:
        """Dry-run a load and return every malformed line with its file, line number and reason."""
        return self.check(
            self.lines(), schema, new_scratch_folder(self.spark)
        ).bad_lines()

    def _with_origin(self, text_df: DataFrame) -> DataFrame:
        depth = re.sub(FILE_SYSTEM_PREFIX, "", self.folder.uri).rstrip("/").count("/")
        relative_path = regexp_replace(
            "_metadata.file_path", f"{FILE_SYSTEM_PREFIX}(?:/[^/]+){{{depth}}}/", ""
        )
        # Spark URL-encodes paths but leaves plus signs literal, so escape them before decoding.
        return text_df.select(
            url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias(
                "stage_file"
            ),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
        )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _summarize_splits(parsed_df: DataFrame, header_lines: int) -> DataFrame:
    """Return each file split's offset from scan IDs to line numbers (`_shift`) and its file's total line counts."""
    split_keys = ["stage_file", "split_start"]
    sizes = parsed_df.groupBy(*split_keys).agg(
        F.max("_scan_no").alias("_last"), count("*").alias("_lines")
    )
    cumulative_lines_sql = (
        "sum(_lines) OVER (PARTITION BY stage_file ORDER BY split_start)"
    )
    offsets = sizes.selectExpr(*split_keys, f"{cumulative_lines_sql} - _last AS _shift")
    is_data = expr(f"_filled AND _scan_no + _shift > {header_lines}")
    counts = parsed_df.join(offsets, split_keys).groupBy(*split_keys, "_shift")
    counts = counts.agg(
        count_if(is_data).alias("_data"),
        count(when(is_data, col("reason"))).alias("_bad"),
    )
    return counts.selectExpr(
        *split_keys,
        "_shift",
        "sum(_data) OVER (PARTITION BY stage_file) AS data_lines",
        "sum(_bad) OVER (PARTITION BY stage_file) AS bad_lines",
    )
