"""Minimal GeoTIFF codec for four-band 16-bit scene images.

Only the subset the scene images use is written and read: little-endian
TIFF (classic, or BigTIFF when 32-bit offsets cannot address the file),
uncompressed, pixel-interleaved unsigned 16-bit samples in strips, with the
GeoTIFF tags of a north-up grid in EPSG:4326 (pixel scale, one tie point,
and a key directory for a geographic WGS 84 model) and the band names as
GDAL band descriptions.  Anything else is rejected clearly.

The header and the strips are separate pieces: the header depends only on
the image size, so strips can be encoded by different tasks and a file is
the header followed by its strips in order.  Readers parse the header
through a ``read_at(offset, size)`` callable and fetch strips one by one,
so neither side needs a whole image in memory.
"""

from __future__ import annotations

import struct

import numpy as np

# TIFF tag numbers (TIFF 6.0 and the GeoTIFF 1.0 specification).
IMAGE_WIDTH = 256
IMAGE_LENGTH = 257
BITS_PER_SAMPLE = 258
COMPRESSION = 259
PHOTOMETRIC = 262
STRIP_OFFSETS = 273
SAMPLES_PER_PIXEL = 277
ROWS_PER_STRIP = 278
STRIP_BYTE_COUNTS = 279
PLANAR_CONFIG = 284
EXTRA_SAMPLES = 338
SAMPLE_FORMAT = 339
MODEL_PIXEL_SCALE = 33550
MODEL_TIEPOINT = 33922
GEO_KEY_DIRECTORY = 34735
GDAL_METADATA = 42112

SHORT, LONG, DOUBLE, ASCII, LONG8 = 3, 4, 12, 2, 16
_TYPE_SIZE = {SHORT: 2, LONG: 4, DOUBLE: 8, ASCII: 1, LONG8: 8}
_TYPE_CHAR = {SHORT: "H", LONG: "I", DOUBLE: "d", LONG8: "Q"}

# GeoKey directory: version 1.1.0, three keys - model type geographic (2),
# raster type pixel-is-area (1), geographic type WGS 84 (EPSG 4326).
GEO_KEYS = [1, 1, 0, 3, 1024, 0, 1, 2, 1025, 0, 1, 1, 2048, 0, 1, 4326]

# Largest number of pixels in one strip (2 MB of four-band samples): the
# unit of work of the image writer and reader.
STRIP_MAX_PIXELS = 1 << 18
_CLASSIC_LIMIT = (1 << 32) - 1


def _band_metadata(names) -> bytes:
    items = "".join(f'<Item name="DESCRIPTION" sample="{i}" role="description">{n}</Item>'
                    for i, n in enumerate(names))
    return f"<GDALMetadata>{items}</GDALMetadata>".encode("ascii") + b"\x00"


def rows_per_strip(width: int, height: int, max_pixels: int = STRIP_MAX_PIXELS) -> int:
    """Whole image rows per strip so that a strip holds at most
    ``max_pixels`` pixels (at least one row)."""
    return max(1, min(max(height, 1), max_pixels // max(width, 1)))


def strip_byte_counts(width: int, height: int, n_bands: int, strip_rows: int) -> list[int]:
    """Byte size of every strip; the last strip may hold fewer rows."""
    row_bytes = width * n_bands * 2
    return [min(strip_rows, height - r) * row_bytes for r in range(0, height, strip_rows)]


def strip_bytes(block: np.ndarray) -> bytes:
    """Pixel-interleaved little-endian bytes of ``block`` (n_bands, rows, width)."""
    return np.ascontiguousarray(np.asarray(block).transpose(1, 2, 0)).astype("<u2").tobytes()


def header(width: int, height: int, n_bands: int, strip_rows: int, west: float, north: float,
           dx: float, dy: float, band_names) -> bytes:
    """File header and image directory; the strips follow it directly, in order."""
    counts = strip_byte_counts(width, height, n_bands, strip_rows)
    head = _header(width, height, n_bands, strip_rows, counts, west, north, dx, dy,
                   band_names, big=False)
    if len(head) + sum(counts) > _CLASSIC_LIMIT:
        head = _header(width, height, n_bands, strip_rows, counts, west, north, dx, dy,
                       band_names, big=True)
    return head


def _header(width, height, n_bands, strip_rows, counts, west, north, dx, dy, band_names,
            big: bool) -> bytes:
    offset_type = LONG8 if big else LONG
    entries = [
        (IMAGE_WIDTH, LONG, [width]),
        (IMAGE_LENGTH, LONG, [height]),
        (BITS_PER_SAMPLE, SHORT, [16] * n_bands),
        (COMPRESSION, SHORT, [1]),
        (PHOTOMETRIC, SHORT, [1]),
        (STRIP_OFFSETS, offset_type, [0] * len(counts)),
        (SAMPLES_PER_PIXEL, SHORT, [n_bands]),
        (ROWS_PER_STRIP, LONG, [strip_rows]),
        (STRIP_BYTE_COUNTS, offset_type, counts),
        (PLANAR_CONFIG, SHORT, [1]),
        (EXTRA_SAMPLES, SHORT, [0] * (n_bands - 1)),
        (SAMPLE_FORMAT, SHORT, [1] * n_bands),
        (MODEL_PIXEL_SCALE, DOUBLE, [dx, dy, 0.0]),
        (MODEL_TIEPOINT, DOUBLE, [0.0, 0.0, 0.0, west, north, 0.0]),
        (GEO_KEY_DIRECTORY, SHORT, GEO_KEYS),
        (GDAL_METADATA, ASCII, _band_metadata(band_names)),
    ]
    entries = [e for e in entries if len(e[2]) > 0]
    # Classic: 8-byte file header, 2-byte entry count, 12-byte entries with
    # 4 inline value bytes.  BigTIFF: 16, 8 and 20 bytes with 8 inline bytes.
    if big:
        file_head, count_fmt, entry_size, inline, next_fmt = 16, "<Q", 20, 8, "<Q"
    else:
        file_head, count_fmt, entry_size, inline, next_fmt = 8, "<H", 12, 4, "<I"
    ifd_size = struct.calcsize(count_fmt) + entry_size * len(entries) + struct.calcsize(next_fmt)

    def payload(ftype, values):
        if ftype == ASCII:
            return bytes(values)
        return struct.pack("<" + _TYPE_CHAR[ftype] * len(values), *values)

    # Values that do not fit inline go after the directory, word aligned.
    cursor = file_head + ifd_size
    placed = []
    for tag, ftype, values in entries:
        size = _TYPE_SIZE[ftype] * len(values)
        if size > inline:
            placed.append((tag, ftype, values, cursor))
            cursor += size + size % 2
        else:
            placed.append((tag, ftype, values, None))
    offsets, at = [], cursor
    for c in counts:
        offsets.append(at)
        at += c

    out = bytearray(b"II+\x00" + struct.pack("<HHQ", 8, 0, file_head) if big
                    else b"II*\x00" + struct.pack("<I", file_head))
    out += struct.pack(count_fmt, len(placed))
    blobs = bytearray()
    for tag, ftype, values, where in placed:
        raw = payload(ftype, offsets if tag == STRIP_OFFSETS else values)
        count = len(values)
        if where is None:
            out += struct.pack("<HH" + ("Q" if big else "I"), tag, ftype, count) + raw.ljust(inline, b"\x00")
        else:
            out += struct.pack("<HH" + ("QQ" if big else "II"), tag, ftype, count, where)
            blobs += raw + (b"\x00" if len(raw) % 2 else b"")
    out += struct.pack(next_fmt, 0)
    out += blobs
    return bytes(out)


def encode(bands: np.ndarray, west: float, north: float, dx: float, dy: float,
           band_names, strip_rows: int | None = None) -> bytes:
    """TIFF bytes of ``bands`` shaped (n_bands, height, width), uint16."""
    bands = np.asarray(bands)
    if bands.ndim != 3 or bands.dtype != np.uint16:
        raise ValueError("bands must be a uint16 array shaped (bands, height, width)")
    n_bands, height, width = bands.shape
    rows = strip_rows or rows_per_strip(width, height)
    out = bytearray(header(width, height, n_bands, rows, west, north, dx, dy, band_names))
    for r in range(0, height, rows):
        out += strip_bytes(bands[:, r:r + rows])
    return bytes(out)


def read_tags(read_at) -> tuple[str, dict]:
    """Byte order (``<`` or ``>``) and tags of the first image of a TIFF or
    BigTIFF file, read through ``read_at(offset, size)``."""
    head = read_at(0, 16)
    order = {b"II": "<", b"MM": ">"}.get(head[:2], "")
    version = struct.unpack_from(order + "H", head, 2)[0] if order else None
    if version not in (42, 43):
        raise ValueError("not a TIFF file")
    big = version == 43
    (ifd,) = struct.unpack_from(order + "Q", head, 8) if big else struct.unpack_from(order + "I", head, 4)
    count_fmt, entry_size, inline = (order + "Q", 20, 8) if big else (order + "H", 12, 4)
    long_fmt = order + ("Q" if big else "I")
    count_size = struct.calcsize(count_fmt)
    (n,) = struct.unpack(count_fmt, read_at(ifd, count_size))
    directory = read_at(ifd + count_size, entry_size * n)
    tags = {}
    for k in range(n):
        tag, ftype = struct.unpack_from(order + "HH", directory, entry_size * k)
        (count,) = struct.unpack_from(long_fmt, directory, entry_size * k + 4)
        size = _TYPE_SIZE.get(ftype)
        if size is None:
            continue
        value_at = entry_size * k + (12 if big else 8)
        if size * count > inline:
            (where,) = struct.unpack_from(long_fmt, directory, value_at)
            raw = read_at(where, size * count)
        else:
            raw = directory[value_at:value_at + size * count]
        if ftype == ASCII:
            tags[tag] = bytes(raw).rstrip(b"\x00").decode("ascii", "replace")
        else:
            tags[tag] = list(struct.unpack(f"{order}{count}{_TYPE_CHAR[ftype]}", raw))
    return order, tags


def read_layout(read_at) -> dict:
    """Image layout from the header, read through ``read_at(offset, size)``.

    Returns ``width``, ``height``, ``n_bands``, ``strip_rows``,
    ``strip_offsets``, ``strip_byte_counts``, ``west``, ``north``, ``dx``,
    ``dy`` and ``band_names``.
    """
    if read_at(0, 2) != b"II":
        raise ValueError("only little-endian TIFF and BigTIFF are supported")
    _, tags = read_tags(read_at)
    if tags.get(COMPRESSION, [1])[0] != 1 or tags.get(PLANAR_CONFIG, [1])[0] != 1:
        raise ValueError("only uncompressed, pixel-interleaved images are supported")
    if set(tags.get(BITS_PER_SAMPLE, [])) != {16}:
        raise ValueError("only 16-bit samples are supported")
    width, height = tags[IMAGE_WIDTH][0], tags[IMAGE_LENGTH][0]
    scale = tags.get(MODEL_PIXEL_SCALE, [1.0, 1.0, 0.0])
    tie = tags.get(MODEL_TIEPOINT, [0.0] * 6)
    names = []
    for part in tags.get(GDAL_METADATA, "").split("<Item ")[1:]:
        if 'role="description"' in part:
            names.append(part.split(">", 1)[1].split("<", 1)[0])
    return {"width": width, "height": height, "n_bands": tags[SAMPLES_PER_PIXEL][0],
            "strip_rows": tags.get(ROWS_PER_STRIP, [height])[0],
            "strip_offsets": tags[STRIP_OFFSETS], "strip_byte_counts": tags[STRIP_BYTE_COUNTS],
            "west": tie[3] - tie[0] * scale[0], "north": tie[4] + tie[1] * scale[1],
            "dx": scale[0], "dy": scale[1], "band_names": names}


def decode_strip(raw: bytes, width: int, n_bands: int) -> np.ndarray:
    """Samples of one strip as (n_bands, rows, width) uint16."""
    pixels = np.frombuffer(raw, dtype="<u2")
    rows = len(pixels) // (width * n_bands)
    return pixels[:rows * width * n_bands].reshape(rows, width, n_bands).transpose(2, 0, 1).astype(np.uint16)


def decode(data: bytes) -> dict:
    """Parse TIFF bytes written in the subset above: the layout of
    ``read_layout`` plus ``bands`` (n_bands, height, width) uint16."""
    layout = read_layout(lambda offset, size: data[offset:offset + size])
    w, n = layout["width"], layout["n_bands"]
    strips = [decode_strip(data[o:o + c], w, n)
              for o, c in zip(layout["strip_offsets"], layout["strip_byte_counts"])]
    bands = (np.concatenate(strips, axis=1) if strips
             else np.zeros((n, 0, w), dtype=np.uint16))
    return {**layout, "bands": bands[:, :layout["height"]]}
