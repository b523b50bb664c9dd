"""Write multi-member gzip files from Spark tasks and read them back by byte range.

Spark has no writer for this format, so tasks access shared storage through PyArrow.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyarrow import fs

from stitchplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

LOCATION_SCHEMA = "file string, offset bigint, length bigint"
STRIPE_BYTES = 4 * 2**20

_SCAN_BYTES = 2**15
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class MemberWriter:
    """Write gzip members to a file that is renamed to its content hash on completion.

    A failed task leaves only a hidden temporary file, and a retry can never overwrite a file with
    different bytes, so the offsets reported by any attempt remain valid.
    """

    def __init__(self, folder: str, suffix: str):
        self._folder, self._suffix = folder, suffix
        self._system, self._path = _resolve_filesystem(folder)
        self._system.create_dir(self._path)
        self._draft = f"{self._path}/.{uuid.uuid4().hex}.draft"
        self._stream = self._system.open_output_stream(
            self._draft, None, buffer_size=2**20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def add(self, content: bytes) -> dict:
        """Append one gzip member and return its ``offset`` and ``length``."""
        member = zlib.compress(content, wbits=_GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return {"offset": self.size - len(member), "length": len(member)}

    def finish(self) -> str:
        """Close the file, move it to its final name and return its full path."""
        self._stream.close()
        filename = self._digest.hexdigest()[:32] + self._suffix
        self._system.move(self._draft, f"{self._path}/{filename}")
        return f"{self._folder}/{filename}"


def read_members(locations: Iterable[dict]) -> Iterator[tuple[dict, bytes]]:
    """Yield each location (``file``, ``offset``, ``length``) with its decompressed content.

    If the locations are sorted, each file is opened once and nearby members share one range read.
    """
    for file, file_group in groupby(locations, itemgetter("file")):
        filesystem, path = _resolve_filesystem(file)
        with filesystem.open_input_file(path) as source:
            for _, stripe_group in groupby(
                file_group, lambda loc: loc["offset"] // STRIPE_BYTES
            ):
                stripe_locations = list(stripe_group)
                start = min(loc["offset"] for loc in stripe_locations)
                stop = max(loc["offset"] + loc["length"] for loc in stripe_locations)
                data = memoryview(source.read_at(stop - start, start))
                for loc in stripe_locations:
                    member = data[loc["offset"] - start :][: loc["length"]]
                    yield loc, zlib.decompress(member, _GZIP_WBITS)


def scan_members(file: str) -> Iterator[tuple[dict, bytes]]:
    """Scan a file sequentially, yielding each member's location and decompressed content."""
    filesystem, path = _resolve_filesystem(file)
    with filesystem.open_input_stream(path, None, buffer_size=STRIPE_BYTES) as source:
        offset, buffer = 0, b""
        while buffer := buffer or source.read(_SCAN_BYTES):
            decompressor, chunks, start = zlib.decompressobj(_GZIP_WBITS), [], offset
            while not decompressor.eof:
                if not (data := buffer or source.read(_SCAN_BYTES)):
                    raise EOFError(f"{file} ends within the member at byte {start}")
                chunks.append(decompressor.decompress(data))
                buffer = decompressor.unused_data
                offset += len(data) - len(buffer)
            yield {"file": file, "offset": start, "length": offset - start}, b"".join(
                chunks
            )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow filesystem and path.

    Hadoop doesn't percent-encode local paths, and uses the ``s3a`` scheme for S3.
    """
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)
