"""Sorted arrays of 64-bit hashes with values, in files that workers map into memory.

A table is split by the highest bits of its hashes into numbered files in a folder that all machines mount.  Tasks
write a file under another name first and then rename it, so one that runs again replaces it with the same content.
"""

from __future__ import annotations

import os
import uuid
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np


def mounted(folder: str) -> str:
    """The local path of a shared folder; memory mapping needs one."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{folder} can't be mapped into memory; set spark.checkpoint.dir to a folder that all machines mount")
    return unquote(parts.path)


def bucket_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def write_hashes(folder: str, bucket: int, hashes: np.ndarray, values: np.ndarray) -> None:
    """Write one file of ascending ``hashes`` and the row of ``values`` for each."""
    os.makedirs(folder, exist_ok=True)
    for name, array in (("values", values), ("hashes", hashes)):
        new = f"{folder}/{uuid.uuid4().hex}.new"
        with open(new, "wb") as out:
            np.save(out, array)
        os.replace(new, f"{folder}/{bucket}.{name}.npy")


@lru_cache(maxsize=4096)
def _opened(path: str) -> np.ndarray:
    return np.load(path, mmap_mode="r")


class HashTable:
    """The files that tasks wrote to ``folder``, ``written`` of them: one for each bucket that has any hashes.

    The driver lists them when all are written.  Where it sees fewer, or a worker misses one, the folder isn't shared by
    all machines, which is an error.
    """

    def __init__(self, folder: str, bits: int, written: int):
        self.folder, self.bits = folder, bits
        names = os.listdir(folder) if os.path.isdir(folder) else []
        self.buckets = np.sort(np.array([name.split(".")[0] for name in names if name.endswith(".hashes.npy")], np.int64))
        if len(self.buckets) != written:
            raise FileNotFoundError(f"{folder} holds {len(self.buckets)} of {written} files; spark.checkpoint.dir must be a folder that all machines mount")

    def look_up(self, hashes: np.ndarray, columns: int, kind: type = np.int64) -> np.ndarray:
        """The row of values of each hash, zeros where the table lacks it.  Asked in ascending order, so that each file
        is read from front to end."""
        found = np.zeros((len(hashes), columns), kind)
        order = np.argsort(hashes)
        ascending = hashes[order]
        buckets = bucket_of(ascending, self.bits)
        cuts = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1)) if len(buckets) else []
        there = np.isin(buckets[cuts[:-1]], self.buckets) if len(buckets) else []
        for start, end, exists in zip(cuts[:-1], cuts[1:], there, strict=True):
            if not exists:
                continue
            path = f"{self.folder}/{buckets[start]}"
            table, part = _opened(f"{path}.hashes.npy"), ascending[start:end]
            if not len(table):
                continue
            at = np.minimum(np.searchsorted(table, part), len(table) - 1)
            hit = table[at] == part
            found[order[start:end][hit]] = _opened(f"{path}.values.npy")[at[hit]]
        return found
