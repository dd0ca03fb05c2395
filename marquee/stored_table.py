"""Tables that grow by merging: kept in parts, with only the touched parts rewritten.

Every row belongs to a part, named by an expression over its columns (a hash of
the key, or a date). The data of each part lies in a folder of its own, and a
small manifest lists the folders that make up the table. A merge writes new
folders for the parts it touches and then a new manifest that takes the others
over. Nothing is overwritten or deleted, so a merge that fails leaves the last
version as it was.

Manifests are numbered. A writer puts its own in place under the number after
the one it started from, by a rename that fails where that number is taken: of
two merges at the same time, one fails and can be repeated, and none is lost.
That needs a file system whose rename is atomic, as HDFS and shared mounts have.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.storage import list_dirs

PART = "_part"


class WriteConflict(RuntimeError):
    """Another writer changed the table since this one read it."""


def hashed(key: str, parts: int = 16) -> Column:
    """Part numbers by a hash of ``key``; take more parts for a larger table."""
    return F.pmod(F.xxhash64(key), F.lit(parts))


@dataclass
class Manifest:
    """One version of a table: its schema and the folder of each part."""

    version: int = 0
    schema: StructType | None = None
    folders: dict[str, str] = field(default_factory=dict)


class StoredTable:
    """A table under ``path`` in parts named by ``part``, which must stay the same for all of its life."""

    def __init__(self, spark: SparkSession, path: str, part: Column):
        self.spark, self.path, self.part = spark, path.rstrip("/"), part.cast("string")
        self._fs = spark.sparkContext._jvm.org.apache.hadoop.fs

    def _file(self, *names: str):
        return self._fs.Path("/".join([self.path, *names]))

    def latest(self) -> Manifest:
        """The newest version; number 0 without a schema where nothing is stored yet."""
        folder = self._file("manifests")
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        fs = folder.getFileSystem(conf)
        if not fs.exists(folder):
            return Manifest()
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        names = sorted(name for name in names if name.endswith(".json") and not name.startswith((".", "_")))
        if not names:
            return Manifest()
        stream = fs.open(self._file("manifests", names[-1]))
        try:
            stored = json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
        if stored["part"] != str(self.part):
            raise ValueError(f"{self.path} is kept in parts by {stored['part']}, not by {self.part}")
        return Manifest(int(names[-1].split(".")[0]), StructType.fromJson(stored["schema"]), stored["folders"])

    def _commit(self, manifest: Manifest) -> None:
        content = {"part": str(self.part), "schema": manifest.schema.jsonValue(), "folders": manifest.folders}
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        written = self._file("manifests", f"_{uuid.uuid4().hex}")
        stream = written.getFileSystem(conf).create(written)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        options = self.spark.sparkContext._gateway.new_array(getattr(self._fs, "Options$Rename"), 0)
        place = self._file("manifests", f"{manifest.version:09d}.json")
        try:
            self._fs.FileContext.getFileContext(place.toUri(), conf).rename(written, place, options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" in str(error.java_exception):
                raise WriteConflict(f"version {manifest.version} of {self.path} was written by another merge") from error
            raise

    def rows(self, manifest: Manifest, parts: list[str] | None = None) -> DataFrame | None:
        """The rows of a version, or of some of its parts; None where nothing is stored yet."""
        if manifest.schema is None:
            return None
        folders = [folder for part, folder in sorted(manifest.folders.items()) if parts is None or part in parts]
        if not folders:
            return self.spark.createDataFrame([], manifest.schema)
        return self.spark.read.schema(manifest.schema).parquet(*(f"{self.path}/{folder}" for folder in folders))

    def read(self) -> DataFrame | None:
        """The newest version; None where nothing is stored yet."""
        return self.rows(self.latest())

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The parts that ``rows`` belong to."""
        return sorted(row[0] for row in rows.select(self.part).distinct().collect())

    def touched_parts(self, start: Manifest, batch: DataFrame) -> list[str] | None:
        """The parts of ``batch``, or None, for all, where nothing is stored yet."""
        return None if start.schema is None else self.parts_of(batch)

    def replace(self, start: Manifest, rows: DataFrame, parts: list[str] | None) -> DataFrame:
        """Puts ``rows`` in place of all rows of ``parts`` (None: of the whole table) and returns the table.

        The new version is the one after ``start``.

        Raises WriteConflict where that version exists already.
        """
        attempt = f"data/{uuid.uuid4().hex}"
        # a very large part is split over several tasks and files
        dealt = rows.withColumn(PART, self.part).hint("rebalance", PART)
        dealt.write.partitionBy(PART).parquet(f"{self.path}/{attempt}")
        written = {name.removeprefix(f"{PART}="): f"{attempt}/{name}" for name in list_dirs(self.spark, f"{self.path}/{attempt}")}
        if parts is not None and not written.keys() <= set(parts):
            raise ValueError(f"rows of parts {sorted(written.keys() - set(parts))} were not to be replaced")
        kept = {part: folder for part, folder in start.folders.items() if parts is not None and part not in parts}
        made = Manifest(start.version + 1, rows.schema, kept | written)
        self._commit(made)
        return self.rows(made)

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
        """Replaces the parts that ``batch`` touches by ``combine(their stored rows, batch)``; returns the table."""
        start = self.latest()
        parts = self.touched_parts(start, batch)
        return self.replace(start, combine(self.rows(start, parts), batch), parts)
