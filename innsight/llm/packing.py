"""Pairs of 64-bit keys and members, packed into a few binary rows per part.

Candidate searches handle more (key, member) pairs than Spark should carry as
single rows.  Here a row holds all pairs that one slice of texts sends to one
part; each part is small, because the number of parts follows the input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PACKED = "part int, keys binary, sizes binary, members binary, weights binary"


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Equal ranges of hash values, so that sorted hashes are also sorted by part."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def runs(*values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    if not len(values[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.any([v[1:] != v[:-1] for v in values], axis=0)]))


def pack(
    keys: np.ndarray, members: np.ndarray, weights: np.ndarray, parts: int, by_member: bool = False, of_key: bool = False
) -> pa.RecordBatch:
    """Rows for (key, member, weight), dealt to parts by the key's hash or the member's.

    A key is stored once for all its members of a part, and so is its weight
    if weights are ``of_key``.
    """
    part = part_of(members if by_member else keys, parts)
    order = np.lexsort((keys, part)) if by_member else np.argsort(keys)
    part, keys, members, weights = part[order], keys[order], members[order], weights[order].astype(np.uint32)
    cuts = np.append(runs(part), len(part))
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        at = runs(keys[a:b])
        sizes = np.diff(np.append(at, b - a)).astype(np.uint32)
        rows.append((int(part[a]), keys[a:b][at].tobytes(), sizes.tobytes(), members[a:b].tobytes(),
                     (weights[a:b][at] if of_key else weights[a:b]).tobytes()))
    columns = list(zip(*rows, strict=True)) or [()] * 5
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays(
        [pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["part", "keys", "sizes", "members", "weights"])


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The (keys, members, weights) of all rows of a part."""
    def read(column: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)

    sizes, weights, members = read("sizes", np.uint32), read("weights", np.uint32), read("members", np.uint64)
    if len(weights) < len(members):
        weights = np.repeat(weights, sizes)
    return np.repeat(read("keys", np.uint64), sizes), members, weights
