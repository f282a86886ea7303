"""Numpy arrays in the shared checkpoint folder, memory-mapped by Spark's Python workers."""

from __future__ import annotations

import mmap
import os
import shutil
import tempfile
import uuid
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs


class Shelf:
    """Groups of named arrays under one folder that every executor reaches.

    A group is one Arrow file.  Reading maps it and closes it again, so the
    number of groups isn't bound by how many files a process may hold open,
    only by its mappings (65,530 by Linux's default).
    Where the folder is mounted (a plain path or ``file:``) readers map the
    files in place.  From any other store that pyarrow can open, a reader
    copies a file once to its local disk, maps it and unlinks it, so nothing
    stays behind.  A write replaces the whole file at once: a task that runs
    again after a lost executor leaves the same content.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self._open: dict[str, dict[str, np.ndarray]] = {}

    def __getstate__(self) -> dict:
        return {"folder": self.folder, "_open": {}}

    def _store(self, name: str) -> tuple[fs.FileSystem | None, str]:
        place = f"{self.folder}/{name}.arrow"
        if urlparse(place).scheme in ("", "file"):
            return None, unquote(urlparse(place).path)
        return fs.FileSystem.from_uri(place.replace("s3a://", "s3://", 1))

    def put(self, name: str, **arrays: np.ndarray) -> None:
        """Store a group; its arrays may differ in length."""
        group = pa.record_batch({k: pa.LargeListArray.from_arrays([0, len(v)], pa.array(v)) for k, v in arrays.items()})
        store, path = self._store(name)
        part = f"{path}.{uuid.uuid4().hex}"
        if store is None:
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with pa.OSFile(part, "wb") as out, pa.ipc.new_file(out, group.schema) as writer:
                writer.write(group)
            os.replace(part, path)
            return
        store.create_dir(path.rpartition("/")[0], recursive=True)
        with store.open_output_stream(part) as out, pa.ipc.new_file(out, group.schema) as writer:
            writer.write(group)
        store.move(part, path)

    def get(self, name: str) -> dict[str, np.ndarray]:
        if name not in self._open:
            store, path = self._store(name)
            if store is None:
                with open(path, "rb") as source:
                    self._open[name] = _mapped(source.fileno())
            else:
                with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(path) as source:
                    shutil.copyfileobj(source, copy)
                    copy.flush()
                    self._open[name] = _mapped(copy.fileno())
        return self._open[name]


def _mapped(file: int) -> dict[str, np.ndarray]:
    """The arrays of an open file, in place; they stay valid after it is closed."""
    data = mmap.mmap(file, 0, access=mmap.ACCESS_READ, trackfd=False)
    group = pa.ipc.open_file(pa.py_buffer(data)).get_batch(0)
    return {name: group.column(name).values.to_numpy() for name in group.schema.names}
