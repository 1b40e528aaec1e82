"""CSV files archived as two tables: a manifest with one row per file, and the files' lines."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, xxhash64

from martwright.locations import OwnedLocation, materialize, scratch_folder
from martwright.operators.joins import lookup_join
from martwright.operators.ordering import with_row_number
from martwright.sources.inputs import read_inputs
from martwright.sources.stage import Stage

STAGED_NAME_SQL = "concat('wave', wave, '_file', file_id, '.csv')"


@dataclass(frozen=True)
class FileArchive:
    """An archive of CSV files.

    `files` has file_id, file_name, wave and modified_at; `lines` has file_id, line_no and line_text.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls(*read_inputs(spark, data_dir, "stage_files", "stage_lines"))

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        return lookup_join(self.lines, files_df, ["file_id"], "left_semi")

    def data_lines(self) -> DataFrame:
        """Return the lines of the files in the manifest, excluding each file's header line and empty lines."""
        first_lines_df = self.lines.groupBy("file_id").agg(
            F.min("line_no").alias("header_no")
        )
        headers_df = materialize(
            first_lines_df.join(self.files, "file_id", "left_semi")
        )
        lines_df = lookup_join(self.lines, headers_df, ["file_id"])
        return lines_df.filter("line_no > header_no AND line_text != ''").drop(
            "header_no"
        )

    def duplicate_files(self) -> DataFrame:
        """Return files with the same lines in the same order as an earlier file, identified by `original_file_id`.

        An order-independent checksum rules out most files without a sort. Only files with matching
        checksums have their lines numbered and are compared by a SHA-256 digest of position and text.
        """
        with scratch_folder(self.files.sparkSession) as scratch:
            digests = materialize(self._contents(self._suspects(scratch), scratch))
        originals = digests.groupBy("content").agg(
            expr("min(struct(wave, file_id)).file_id AS original_file_id")
        )
        return (
            lookup_join(digests, originals, ["content"])
            .filter("file_id != original_file_id")
            .select("file_id", "file_name", "original_file_id", "line_count")
        )

    def _suspects(self, scratch: OwnedLocation) -> DataFrame:
        checksums_df = self.lines.groupBy("file_id").agg(
            count("*").alias("line_count"),
            bit_xor(xxhash64("line_text")).alias("checksum"),
        )
        files_df = scratch.keep(
            self.files.join(checksums_df, "file_id", "left").fillna(
                0, ["line_count", "checksum"]
            )
        )
        duplicate_checksums_df = (
            files_df.groupBy("line_count", "checksum").count().filter("count > 1")
        )
        return lookup_join(
            files_df, duplicate_checksums_df, ["line_count", "checksum"], "left_semi"
        )

    def _contents(self, files_df: DataFrame, scratch: OwnedLocation) -> DataFrame:
        line_digests_df = scratch.keep(
            self.lines_of(files_df).selectExpr(
                "file_id", "line_no", "unhex(sha2(line_text, 256)) AS line_digest"
            )
        )
        positional_df = with_row_number(
            line_digests_df, ["file_id"], "line_no", "position"
        ).selectExpr(
            "file_id",
            "sha2(concat(line_digest, binary(string(position))), 256) AS digest",
        )
        # XOR requires integers, so the digests are combined in four chunks of 15 hex digits.
        xor_sql = ", ".join(
            f"bit_xor(bigint(conv(substr(digest, {start}, 15), 16, 10)))"
            for start in (1, 16, 31, 46)
        )
        file_digests_df = positional_df.groupBy("file_id").agg(
            expr(f"concat_ws(' ', {xor_sql})").alias("content")
        )
        return files_df.join(file_digests_df, "file_id", "left").fillna("", ["content"])


class ArchiveStager:
    """Writes archived files to a stage by delivery wave, preserving their modification times.

    A file is staged as `wave<wave>_file<file_id>.csv`, since its original name may not be a valid path.
    `path_sql` overrides the path within the stage with a SQL expression over the manifest.
    """

    def __init__(
        self, archive: FileArchive, stage: Stage, path_sql: str = STAGED_NAME_SQL
    ):
        self.archive = archive
        self.stage = stage
        self.path_sql = path_sql
        self._outbox: OwnedLocation | None = None
        self._landed: dict[int, OwnedLocation] = {}

    @staticmethod
    def pattern(*waves: int) -> str:
        """Return a regex that matches the staged files of the given waves."""
        return f"wave(?:{'|'.join(map(str, waves))})_file.*"

    @staticmethod
    def wave_of(path_col: str) -> Column:
        return expr(
            f"int(substr(substring_index({path_col}, '_', 1), length('wave') + 1))"
        )

    @staticmethod
    def file_id_of(path_col: str) -> Column:
        return expr(
            f"bigint(substring_index(substring_index({path_col}, '_file', -1), '.', 1))"
        )

    @property
    def waves(self) -> list[int]:
        return sorted({file.wave for file in self._manifest})

    def with_manifest(self, staged_df: DataFrame) -> DataFrame:
        """Join the archive's manifest columns to a DataFrame that has a few rows per `stage_file`."""
        return staged_df.withColumn("file_id", self.file_id_of("stage_file")).join(
            self.archive.files, "file_id"
        )

    def land(self, *waves: int) -> None:
        """Write the files of the given waves to the stage, skipping any that already exist."""
        staged_names = {file.name for file in self.stage.files()}
        missing_files = [
            file for file in self._manifest if file.stage_file not in staged_names
        ]
        files_to_stage = [file for file in missing_files if file.wave in waves]
        if files_to_stage and self._outbox is None:
            self._outbox = self._write_parts({file.wave for file in missing_files})
        for file in files_to_stage:
            merged_file = self._assemble(self._outbox / f"file_id={file.file_id}")
            merged_file.set_modified(file.modified_at)
            self._landed[file.file_id] = merged_file.move_to(
                self.stage.folder / file.stage_file
            )
        if files_to_stage and files_to_stage == missing_files:
            self._outbox.remove()
            self._outbox = None

    def withdraw_last(self) -> None:
        """Delete the file with the highest `file_id` staged by this instance. Other files are never removed."""
        if self._landed:
            self._landed.pop(max(self._landed)).remove()

    @cached_property
    def _manifest(self) -> list[Row]:
        """Collect one row per file to the driver. The result is only as large as the stage's file listing."""
        stage_file_sql = f"{self.path_sql} AS stage_file"
        return self.archive.files.selectExpr(
            "file_id", "wave", "modified_at", stage_file_sql
        ).collect()

    def _write_parts(self, waves: set[int]) -> OwnedLocation:
        """Write the given waves to a hidden folder, splitting large files across tasks into ordered part files."""
        temp_dir = self.stage.folder.unique_child("_outbox-")
        lines_df = self.archive.lines_of(
            self.archive.files.filter(col("wave").isin(waves))
        )
        if temp_dir.can_join_files():
            partitioned_df = lines_df.repartitionByRange("file_id", "line_no")
        else:
            # If part files cannot be concatenated, each file must be written by a single task.
            partitioned_df = lines_df.repartition("file_id")
        sorted_df = partitioned_df.sortWithinPartitions("file_id", "line_no").select(
            "file_id", "line_text"
        )
        sorted_df.write.partitionBy("file_id").text(
            temp_dir.path, compression="none", lineSep="\n"
        )
        return temp_dir

    @staticmethod
    def _assemble(folder: OwnedLocation) -> OwnedLocation:
        # Sort part-<task number>-... files numerically, since the number exceeds its zero padding in large jobs.
        parts = [
            folder / name
            for name in sorted(folder.names(), key=lambda name: int(name.split("-")[1]))
        ]
        if len(parts) == 1:
            return parts[0]
        return (
            (folder / "whole").join_from(parts)
            if parts
            else (folder / "whole").create()
        )
