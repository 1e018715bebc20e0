"""Release archives read straight out of their ZIP files, one task per member.

A Python data source (``format("registry_zip")``): the driver lists each
archive's central directory (names only), and every XML member becomes one input
partition. A task streams its member through the ZIP decompressor in chunks and
emits one row per element (``version_id, archive, member, line_no, line``), the
same shape as the landed line table, so ``archive_scan`` and every job after it
work unchanged. Nothing is unpacked to disk and no member is held whole in memory.

Options: ``path`` (comma-separated archive paths named ``<version>_<full|delta>.zip``).
"""

from __future__ import annotations

import os
import re
import zipfile

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

ARCHIVE_NAME = re.compile(r"(\d+)_(full|delta)\.zip$")
CHUNK_BYTES = 1 << 20
SCHEMA = "version_id bigint, archive string, member string, line_no bigint, line string"


class MemberPartition(InputPartition):
    def __init__(self, path: str, version_id: int, archive: str, member: str):
        super().__init__((path, member))
        self.path, self.version_id, self.archive, self.member = path, version_id, archive, member


def split_elements(chunks):
    """Yield XML markup pieces from a stream of text chunks, each up to a '>' outside quotes."""
    rest, piece = "", ""
    for chunk in chunks:
        parts = (rest + chunk).split(">")
        rest = parts.pop()
        for p in parts:
            piece += p + ">"
            if not re.search("[\"']", re.sub("\"[^\"]*\"|'[^']*'", "", piece)):
                if piece.strip():
                    yield piece.strip()
                piece = ""
    rest = piece + rest
    if rest.strip():
        yield rest.strip()


def _text_chunks(handle):
    import codecs

    decoder = codecs.getincrementaldecoder("utf-8")()
    while True:
        block = handle.read(CHUNK_BYTES)
        if not block:
            tail = decoder.decode(b"", final=True)
            if tail:
                yield tail
            return
        yield decoder.decode(block)


class ZipArchiveReader(DataSourceReader):
    def __init__(self, options):
        self.paths = [p for p in options.get("path", "").split(",") if p]

    def partitions(self):
        parts = []
        for path in self.paths:
            m = ARCHIVE_NAME.search(os.path.basename(path))
            if not m:
                raise ValueError(f"archive name must be <version>_<full|delta>.zip: {path}")
            with zipfile.ZipFile(path) as zf:
                for name in zf.namelist():
                    if not name.endswith("/"):
                        parts.append(MemberPartition(path, int(m.group(1)), m.group(2), name))
        return parts

    def read(self, partition: MemberPartition):
        with zipfile.ZipFile(partition.path) as zf, zf.open(partition.member) as handle:
            for i, element in enumerate(split_elements(_text_chunks(handle)), start=1):
                yield (partition.version_id, partition.archive, partition.member, i, element)


class ZipArchiveSource(DataSource):
    @classmethod
    def name(cls):
        return "registry_zip"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return ZipArchiveReader(self.options)


def read_archives(spark, paths: list[str]):
    """Lines of every member of the given release archives."""
    spark.dataSource.register(ZipArchiveSource)
    return spark.read.format("registry_zip").option("path", ",".join(paths)).load()
