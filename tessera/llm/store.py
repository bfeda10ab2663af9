"""Tables and binary files in the folder the whole cluster shares.

Intermediate tables cut a plan's lineage: once written, a lost executor costs a
task, not the steps before it. Binary files get a name of their own per task
attempt and count only when a table written by Spark lists them, so a retried or
speculative task never mixes its output with another's.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from tessera.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attempt_file(folder: str, stem: str, suffix: str) -> str:
    """A file name in ``folder`` that no other task attempt uses."""
    return f"{folder}/{stem}-{uuid.uuid4().hex[:12]}{suffix}"


def dealt_files(files: DataFrame) -> DataFrame:
    """A list of files with about one to a task, however short the list is."""
    return files.repartition(max(1, files.count()))


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def write_file(uri: str, chunks) -> int:
    """Write byte chunks to ``uri`` (a path or any address pyarrow can open); returns the bytes written."""
    where, path = _located(uri)
    where.create_dir(path.rsplit("/", 1)[0], recursive=True)
    size = 0
    with where.open_output_stream(path, compression=None) as out:
        for chunk in chunks:
            out.write(chunk)
            size += len(chunk)
    return size


def open_file(uri: str):
    """Open ``uri`` for reading at any offset."""
    where, path = _located(uri)
    return where.open_input_file(path)
