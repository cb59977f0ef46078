"""Registry-framed Avro values: byte 00, a 4-byte big-endian schema id, then
the Avro body.

Command and colour payloads are parameters of a run, a handful of constants,
so their bytes are built once here and chosen per row by ``when``.
"""

from __future__ import annotations

import struct

MAGIC = b"\x00"


def frame_header(schema_id: int) -> bytes:
    """Magic byte and big-endian schema id."""
    return MAGIC + struct.pack(">I", schema_id)


def zigzag_varint(n: int) -> bytes:
    """Avro encoding of a 32-bit int: zigzag, then 7-bit little-endian groups."""
    z = ((n << 1) ^ (n >> 31)) & 0xFFFFFFFF
    out = bytearray()
    while True:
        byte = z & 0x7F
        z >>= 7
        if z:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def twist_body(twist) -> bytes:
    """Avro Twist: six little-endian doubles, linear x, y, z, angular x, y, z."""
    return struct.pack("<6d", *[float(v) for v in twist])


def color_body(rgb) -> bytes:
    """Avro Color: r, g, b as zigzag varints."""
    return b"".join(zigzag_varint(int(v)) for v in rgb)


def twist_frame(twist, schema_id: int) -> bytes:
    return frame_header(schema_id) + twist_body(twist)


def color_frame(rgb, schema_id: int) -> bytes:
    return frame_header(schema_id) + color_body(rgb)
