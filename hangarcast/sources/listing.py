"""List a directory tree on the executors, in batches of bounded size.

Listing is parallelized by subdirectory. Local and mounted directories are scanned lazily. On other
file systems Arrow loads each directory listing in full, so large deliveries should land in daily
subdirectories.
"""

import os
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from hangarcast.sources.storage import resolve_hadoop_path, create_small_dataframe

_ENTRY_SCHEMA = (
    "path string, name string, is_folder boolean, n_bytes bigint, modified_ms bigint"
)
# Number of directory levels distributed across tasks; below that, a task walks its whole subtree.
_FAN_OUT_LEVELS = 2
_ENTRIES_PER_BATCH = 1000


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``name``, ``n_bytes`` and ``modified_ms`` for every file, including empty files.

    Like Spark's readers, this skips names that start with a dot or an underscore. Executors list
    files through Arrow, which supports local and mounted directories, HDFS, S3, GCS and Azure.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    uri = re.sub(
        "^s3a:", "s3:", file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    )
    entries = create_small_dataframe(
        spark, [(None, "", True, None, None)], _ENTRY_SCHEMA
    )
    for level in range(_FAN_OUT_LEVELS + 1):
        partitioned_entries = entries.repartition("path") if level else entries
        entries = _expand_folders(
            partitioned_entries, uri, to_the_bottom=level == _FAN_OUT_LEVELS
        )
    return entries.select("name", "n_bytes", "modified_ms")


def _expand_folders(entries: DataFrame, uri: str, to_the_bottom: bool) -> DataFrame:
    """Replace each directory row with its contents. A null path denotes the root directory."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
            yield batch.filter(~is_folder)
            for folder in batch["path"].filter(is_folder).to_pylist():
                folder_entries = _walk(file_system, folder or root_path, to_the_bottom)
                rows = (dict(zip(batch.schema.names, row)) for row in folder_entries)
                while chunk := list(islice(rows, _ENTRIES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, batch.schema)

    return entries.mapInArrow(expand_batches, _ENTRY_SCHEMA)


def _walk(
    file_system: fs.FileSystem, folder: str, to_the_bottom: bool
) -> Iterator[tuple]:
    """Yield ``_ENTRY_SCHEMA`` rows for a directory's files and subdirectories.

    If ``to_the_bottom`` is true, recurse into subdirectories and yield only files.
    """
    pending_folders = [folder]
    while pending_folders:
        for entry in _list_folder(file_system, pending_folders.pop()):
            if entry.base_name.startswith((".", "_")):
                continue
            if entry.is_file:
                yield entry.path, entry.base_name, False, entry.size, entry.mtime_ns // 1_000_000
            elif to_the_bottom:
                pending_folders.append(entry.path)
            else:
                yield entry.path, entry.base_name, True, None, None


def _list_folder(file_system: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    if not isinstance(file_system, fs.LocalFileSystem):
        yield from file_system.get_file_info(fs.FileSelector(folder))
        return
    with os.scandir(folder) as entries:
        file_infos = (file_system.get_file_info(entry.path) for entry in entries)
        yield from (info for info in file_infos if info.type != fs.FileType.NotFound)
