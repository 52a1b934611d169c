"""Binary files in the shared folder, read and written by tasks.

Any store that Arrow opens by address works: file, hdfs, s3, gs or abfs.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

#: Tasks that read files at the most; with more files, each task reads several.
READING_TASKS = 10_000


def locate(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path in it; an address without a scheme is a local path."""
    if ":/" not in address:
        return fs.LocalFileSystem(), address
    if address.startswith("file:/"):
        address = "file:///" + address[5:].lstrip("/")
    return fs.FileSystem.from_uri(address)


def open_output(address: str):
    """A new file for writing; missing folders above it are made."""
    store, path = locate(address)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def open_input(address: str):
    """A file for reading from start to end."""
    store, path = locate(address)
    return store.open_input_stream(path, compression=None, buffer_size=1 << 20)


def spread_files(files: DataFrame) -> DataFrame:
    """A table of files, dealt out so that they are read by as many tasks as possible.

    The number is given because Spark would merge a table that is as small as this one.
    """
    return files.repartition(min(max(1, files.count()), READING_TASKS))
