"""Tables and files in the shared folder, written so that lost executors do no harm."""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame

from shopstream.session import run_folder


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once to a new folder of the shared root and read it back.

    For results that several later steps read: the work is done once, and a
    lost executor costs only a new read. Rows of several megabytes need a limit of ``rows_per_file``,
    as a task holds a hundred rows or more of a Parquet file in memory at once, on writing and on reading.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the rows whose ``doc_id`` is in ``ids``. All columns stay as they are, whatever their names; rows without an id stay too."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select([f"`{c}`" for c in docs.columns])


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path for a URI or a plain path."""
    if not re.match(r"[a-zA-Z][\w+.-]*:", uri):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/(?!/)", "file:///", uri)))


@contextmanager
def new_file(uri: str):
    """A binary stream whose file appears under ``uri`` only once it is complete.

    Each attempt of a task writes its own file and moves it into place, so a
    repeated or speculative attempt replaces the file with equal content.
    """
    system, path = file_system(uri)
    if isinstance(system, fs.LocalFileSystem):
        system.create_dir(path.rpartition("/")[0], recursive=True)
    attempt = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(attempt, compression=None) as stream:
        yield stream
    system.move(attempt, path)
