"""Files and folders on shared storage, and scratch space for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache, cached_property
from typing import NamedTuple, Self

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

_EPOCH = datetime(1970, 1, 1)


class FileInfo(NamedTuple):
    name: str
    size_bytes: int
    modified_utc: datetime


class Location:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Self:
        child = type(self)(self.spark, f"{self.path}/{name}")
        child._fs = self._fs
        return child

    def __repr__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        fs = self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        # The local checksum wrapper does not support concat, but the underlying raw file system does.
        is_wrapped = is_instance_of(
            self.spark.sparkContext._gateway,
            fs,
            "org.apache.hadoop.fs.FilterFileSystem",
        )
        return (
            fs.getRawFileSystem()
            if is_wrapped and fs.getUri().getScheme() == "file"
            else fs
        )

    @cached_property
    def uri(self) -> str:
        """The normalized, fully qualified URI of this path."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._hadoop_path).isDirectory()

    def _visible(self) -> Iterator[tuple[str, object]]:
        for status in self._fs.listStatus(self._hadoop_path) if self.exists() else ():
            name = status.getPath().getName()
            if not name.startswith(("_", ".")) and not name.endswith("._COPYING_"):
                yield name, status

    def names(self) -> list[str]:
        """List the sorted entry names in this folder, excluding hidden entries that Spark's readers also skip."""
        return sorted(name for name, _ in self._visible())

    def files(self) -> list[FileInfo]:
        """List visible files recursively, including zero-byte files, with names relative to this folder."""
        file_infos = []
        for name, status in self._visible():
            if status.isFile():
                modified = _EPOCH + timedelta(milliseconds=status.getModificationTime())
                file_infos.append(FileInfo(name, status.getLen(), modified))
            else:
                file_infos += [
                    info._replace(name=f"{name}/{info.name}")
                    for info in (self / name).files()
                ]
        return sorted(file_infos)

    def make_folder(self) -> Self:
        self._fs.mkdirs(self._hadoop_path)
        return self

    def unique_child(self, prefix: str = "") -> OwnedLocation:
        """Return a uniquely named child path."""
        child = OwnedLocation(self.spark, f"{self.path}/{prefix}{uuid.uuid4().hex}")
        child._fs = self._fs
        return child

    def store(
        self, rows: DataFrame, partition_by: str | None = None, **options: object
    ) -> OwnedLocation:
        """Write `rows` as Parquet to a new subfolder and return its location."""
        folder = self.unique_child()
        # The folder is only returned after a successful write, so no _SUCCESS marker is needed.
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).options(**options)
        writer.parquet(folder.path, partitionBy=partition_by)
        return folder

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> Self:
        """Create a small text file; fails if the path already exists."""
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return self

    def move_to(self, target: Location) -> Self:
        """Rename to `target`, failing rather than overwriting if it already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target._hadoop_path.getParent())
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self} to {target}")
        moved = type(self)(self.spark, target.path)
        moved._fs = self._fs
        return moved


class OwnedLocation(Location):
    """A path created by the current run. Only owned locations can be modified or deleted."""

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def set_modified(self, modified_utc: datetime) -> None:
        """Set the modification time. File systems support no times before 1970 and at most millisecond precision."""
        self._fs.setTimes(
            self._hadoop_path,
            max(0, (modified_utc - _EPOCH) // timedelta(milliseconds=1)),
            -1,
        )

    def can_join_files(self) -> bool:
        return self._fs.hasPathCapability(
            self._hadoop_path, "fs.capability.paths.concat"
        )

    def join_from(self, parts: Sequence[OwnedLocation]) -> Self:
        """Create this file from `parts` using the file system's concat. The parts must be in the same folder."""
        gateway = self.spark.sparkContext._gateway
        sources = gateway.new_array(
            getattr(gateway.jvm, "org.apache.hadoop.fs.Path"), len(parts)
        )
        for index, part in enumerate(parts):
            sources[index] = part._hadoop_path
        self._fs.concat(self.create()._hadoop_path, sources)
        return self

    def keep(self, rows: DataFrame, **options: object) -> DataFrame:
        """Checkpoint `rows` by writing them under this folder and reading them back.

        The result has no lineage, survives executor loss and has a known size, which Spark
        uses to decide whether it is small enough to broadcast.
        """
        return self.spark.read.schema(rows.schema).parquet(
            self.store(rows, **options).path
        )


def new_scratch_folder(spark: SparkSession) -> OwnedLocation:
    """A fresh folder inside the shared one that `spark.checkpoint.dir` names."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Location(spark, checkpoint_dir or _create_local_scratch_dir()).unique_child(
        "martwright-"
    )


@cache
def _create_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="martwright-")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[OwnedLocation]:
    """Yield a new shared scratch folder and delete it on exit."""
    folder = new_scratch_folder(spark)
    try:
        yield folder
    finally:
        folder.remove()


def materialize(rows: DataFrame, **options: object) -> DataFrame:
    """Write `rows` to shared scratch space so they can be read repeatedly without recomputation."""
    return new_scratch_folder(rows.sparkSession).keep(rows, **options)
