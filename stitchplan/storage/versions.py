"""Versioned output with atomic commits, even on stores that cannot rename directories."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stitchplan.storage import files
from stitchplan.storage.scratch import COMPRESSION

_VERSION_PATTERN = re.compile(r"v(\d+)(\.json)?")


@dataclass(frozen=True)
class Version:
    """A numbered data directory and its commit metadata (``note``)."""

    number: int
    path: str
    note: dict


@dataclass(frozen=True)
class VersionStore:
    """A single-writer store in which every write creates a new version directory.

    ``v00003`` is committed only once its metadata file ``v00003.json`` exists, and that file is
    written last. Uncommitted output is never read, and the next writer skips its version number.
    """

    spark: SparkSession
    folder: str

    def path(self, number: int) -> str:
        """Return the data directory for a version."""
        return f"{self.folder}/v{number:05d}"

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        number = max(
            (number for number, committed in self._entries() if committed), default=None
        )
        if number is None:
            return None
        path = self.path(number)
        return Version(number, path, files.read_json(self.spark, f"{path}.json"))

    @contextmanager
    def new(self, **metadata) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        number = 1 + max((number for number, _ in self._entries()), default=0)
        version = Version(number, self.path(number), metadata)
        yield version
        files.create_json(self.spark, f"{version.path}.json", version.note)

    def write(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame and its schema as the next version, and read it back."""
        with self.new(schema=df.schema.jsonValue()) as version:
            df.write.parquet(version.path, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(version.path)

    def read(self) -> DataFrame | None:
        """Read the output of the last committed :meth:`write`, or return ``None``."""
        version = self.latest()
        if version is None:
            return None
        schema = StructType.fromJson(version.note["schema"])
        return self.spark.read.schema(schema).parquet(version.path)

    def read_or_write(self, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the latest version, building and writing one first if none is committed."""
        existing_df = self.read()
        return self.write(build_df()) if existing_df is None else existing_df

    def _entries(self) -> list[tuple[int, bool]]:
        matches = map(
            _VERSION_PATTERN.fullmatch, files.list_names(self.spark, self.folder)
        )
        return [(int(match[1]), bool(match[2])) for match in matches if match]
