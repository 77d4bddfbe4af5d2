"""Files of formats that Spark lacks, in any folder that pyarrow can open: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+|^(?=/)", "file:///", path))


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder below the session's checkpoint folder, which all executors share."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share, or pass a folder")
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def new_file(path: str) -> Iterator:
    """A file to write, which gets its name when it is complete. A repeated task replaces the file of its first run."""
    system, place = _opened(path)
    folder, _, name = place.rpartition("/")
    system.create_dir(folder, recursive=True)
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        yield out
    system.move(draft, place)


def open_file(path: str):
    """A complete file, to read at any place."""
    system, place = _opened(path)
    return system.open_input_file(place)


def list_files(path: str, ending: str) -> list[tuple[str, int]]:
    """Paths and sizes of a folder's complete files, by name; of a file, itself."""
    system, place = _opened(path)
    info = system.get_file_info(place)
    found = [info] if info.is_file else system.get_file_info(fs.FileSelector(place))
    head = path[: -len(place)] if path.endswith(place) else ""
    return sorted((head + f.path, f.size) for f in found if f.is_file and f.base_name.endswith(ending) and not f.base_name.startswith("."))
