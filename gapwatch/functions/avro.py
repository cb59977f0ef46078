"""Avro bodies of any registered layout, read a batch at a time.

A layout is the schema text of the registry.  Its fields are walked once for a
whole batch of bodies: each step moves the places of all of them with numpy, so
the work in Python grows with the layout and not with the rows.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa

WIDTHS = {"null": 0, "boolean": 1, "float": 4, "double": 8}

#: Writer types that a float field can be read from.
FLOAT_SOURCES = ("float", "int", "long")


#: Types that are described by more than their name.
COMPLEX = ("record", "error", "enum", "array", "map", "fixed")


def plain_type(kind):
    """A type without wrappers such as ``{"type": "float"}``."""
    while isinstance(kind, dict) and kind["type"] not in COMPLEX:
        kind = kind["type"]
    return kind


def readable(schema: str, wanted: list[str]) -> bool:
    """Whether a writer's schema gives every wanted field a value that is a float
    or becomes one without loss of range; a double does not."""
    kinds = {f["name"]: plain_type(f["type"]) for f in json.loads(schema).get("fields", [])}
    return all(isinstance(kinds.get(w), str) and kinds[w] in FLOAT_SOURCES for w in wanted)


class Bodies:
    """A column of Avro bodies, with the place reached in each and whether it is
    sound so far."""

    def __init__(self, values: pa.BinaryArray, skip: int):
        ends = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
        data = values.buffers()[2]
        # Reads past the end of a body are found out afterwards, and must not fail.
        self.data = np.concatenate([np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), np.zeros(16, np.uint8)])
        self.at, self.ends = ends[:-1] + skip, ends[1:]
        self.sound = self.at <= self.ends
        self.named: dict[str, object] = {}

    def move(self, rows: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
        """Pass over bytes; the rows that still have that many."""
        room = self.ends[rows] - self.at[rows]
        fits = (np.asarray(steps) >= 0) & (np.asarray(steps) <= room)
        self.at[rows] += np.where(fits, steps, 0)
        self.sound[rows[~fits]] = False
        return fits

    def varints(self, rows: np.ndarray) -> np.ndarray:
        """The next zigzag number of each row, of up to ten bytes."""
        value, going = np.zeros(len(rows), np.uint64), np.ones(len(rows), bool)
        for i in range(10):
            left = rows[going]
            if not len(left):
                break
            byte = self.data[np.minimum(self.at[left], len(self.data) - 1)]
            fits = self.move(left, 1)
            value[going] |= np.where(fits, byte & 127, 0).astype(np.uint64) << np.uint64(7 * i)
            going[going] = fits & (byte > 127)
        self.sound[rows[going]] = False
        return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)

    def floats(self, rows: np.ndarray, kind: str) -> np.ndarray:
        if kind != "float":
            return self.varints(rows).astype(np.float32)
        start = np.minimum(self.at[rows], len(self.data) - 4)
        self.move(rows, 4)
        return self.data[start[:, None] + np.arange(4)].view("<f4")[:, 0]

    def skip(self, rows: np.ndarray, kind) -> None:
        """Pass over one value of a type in each row that is sound so far."""
        rows = rows[self.sound[rows]]
        if not len(rows):
            return
        kind = plain_type(kind)
        if isinstance(kind, list):
            branch = self.varints(rows)
            self.sound[rows[(branch < 0) | (branch >= len(kind))]] = False
            for i, option in enumerate(kind):
                self.skip(rows[branch == i], option)
        elif isinstance(kind, dict):
            self._skip_complex(rows, kind)
        elif kind in WIDTHS:
            self.move(rows, WIDTHS[kind])
        elif kind in ("string", "bytes"):
            self.move(rows, self.varints(rows))
        elif kind in ("int", "long"):
            self.varints(rows)
        else:
            self._skip_complex(rows, self.named[kind.rsplit(".", 1)[-1]])

    def _skip_complex(self, rows: np.ndarray, kind: dict) -> None:
        if "name" in kind:
            self.named[kind["name"].rsplit(".", 1)[-1]] = kind
        if kind["type"] in ("record", "error"):
            for field in kind["fields"]:
                self.skip(rows, field["type"])
        elif kind["type"] == "fixed":
            self.move(rows, kind["size"])
        elif kind["type"] == "enum":
            self.varints(rows)
        else:
            self._skip_blocks(rows, [kind["items"]] if kind["type"] == "array" else ["string", kind["values"]])

    def _skip_blocks(self, rows: np.ndarray, parts: list) -> None:
        """Blocks of items, each led by their number; zero ends them.  A negative
        number is followed by the block's size in bytes."""
        while len(rows):
            count = self.varints(rows)
            rows, count = rows[self.sound[rows] & (count != 0)], count[self.sound[rows] & (count != 0)]
            sized = rows[count < 0]
            self.move(sized, self.varints(sized))
            left, count = rows[count > 0], count[count > 0]
            while len(left):
                for part in parts:
                    self.skip(left, part)
                count = count - 1
                going = (count > 0) & self.sound[left]
                left, count = left[going], count[going]
            rows = rows[self.sound[rows]]


def read_floats(values: pa.BinaryArray, schema: str, wanted: list[str], skip: int = 0) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The wanted float fields of bodies that ``schema`` wrote, and which bodies
    it fits: those it ends with, neither earlier nor later.

    The body follows ``skip`` bytes of each value.  Fields are matched by name,
    in any order; whole numbers become floats and other fields are passed over.
    """
    bodies, rows = Bodies(values, skip), np.arange(len(values))
    found = {}
    for field in json.loads(schema)["fields"]:
        if field["name"] in wanted:
            found[field["name"]] = bodies.floats(rows, plain_type(field["type"]))
        else:
            bodies.skip(rows, field["type"])
    return found, bodies.sound & (bodies.at == bodies.ends)
