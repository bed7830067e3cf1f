"""Samples of GeoTIFF images, however they are stored.

An image is a list of blocks (strips or tiles) that are decoded on their own,
a bounded number of rows at a time.  Byte order, bands interleaved or apart,
deflate compression and horizontal differencing are all undone here.  A file
that breaks a rule raises ``ValueError`` with the reason.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np

from fieldpulse.functions import geotiff as tiff

PREDICTOR, TILE_WIDTH, TILE_LENGTH, TILE_OFFSETS, TILE_BYTE_COUNTS = 317, 322, 323, 324, 325
MODEL_TRANSFORMATION = 34264
STORED, DEFLATED = 1, (8, 32946)
RASTER_TYPE_KEY, PIXEL_IS_POINT = 1025, 2
N_BANDS = 4
_PIECE = 1 << 20

ReadAt = Callable[[int, int], bytes]


def within(read_at: ReadAt, size: int) -> ReadAt:
    """``read_at`` for a file of ``size`` bytes; reading past its end tells that
    the file is cut off."""
    def read(offset: int, n: int) -> bytes:
        if offset + n > size:
            raise ValueError("cut off")
        return read_at(offset, n)
    return read


def _georeference(tags: dict) -> dict:
    """West and north edge (``x0``, ``y0``) of the first pixel, and the steps to
    the next column and row."""
    if matrix := tags.get(MODEL_TRANSFORMATION):
        (dx, turn_x, _, x0), (turn_y, dy, _, y0) = matrix[:4], matrix[4:8]
        if turn_x or turn_y:
            raise ValueError("the grid is rotated")
    elif tags.get(tiff.MODEL_PIXEL_SCALE) and tags.get(tiff.MODEL_TIEPOINT):
        dx, dy = tags[tiff.MODEL_PIXEL_SCALE][0], -tags[tiff.MODEL_PIXEL_SCALE][1]
        col, row, _, x, y, _ = tags[tiff.MODEL_TIEPOINT][:6]
        x0, y0 = x - col * dx, y - row * dy
    else:
        raise ValueError("no georeference")
    if not (dx and dy and all(map(math.isfinite, (x0, y0, dx, dy)))):
        raise ValueError("no georeference")
    keys = tags.get(tiff.GEO_KEY_DIRECTORY, [])
    if any(keys[k] == RASTER_TYPE_KEY and keys[k + 3] == PIXEL_IS_POINT for k in range(4, len(keys) - 3, 4)):
        x0, y0 = x0 - dx / 2, y0 - dy / 2
    return {"x0": x0, "y0": y0, "dx": dx, "dy": dy}


def read_blocks(read_at: ReadAt, size: int, max_pixels: int = tiff.STRIP_MAX_PIXELS) -> Iterator[dict]:
    """The blocks of an image; long uncompressed ones are cut between rows.  All
    rules are checked before the first."""
    order, tags = tiff.read_tags(within(read_at, size))
    bands = tags.get(tiff.SAMPLES_PER_PIXEL, [1])[0]
    if bands != N_BANDS or set(tags.get(tiff.BITS_PER_SAMPLE, [1])) != {16} or set(tags.get(tiff.SAMPLE_FORMAT, [1])) != {1}:
        raise ValueError("not four unsigned 16-bit bands")
    compression = tags.get(tiff.COMPRESSION, [STORED])[0]
    predictor = tags.get(PREDICTOR, [1])[0] if compression != STORED else 1
    if compression not in (STORED, *DEFLATED) or predictor not in (1, 2):
        raise ValueError(f"compression {compression} with predictor {predictor} is unknown")
    place = _georeference(tags)
    tiled = TILE_OFFSETS in tags
    names = (TILE_OFFSETS, TILE_BYTE_COUNTS) if tiled else (tiff.STRIP_OFFSETS, tiff.STRIP_BYTE_COUNTS)
    if missing := {tiff.IMAGE_WIDTH, tiff.IMAGE_LENGTH, *names, *((TILE_WIDTH, TILE_LENGTH) if tiled else ())} - tags.keys():
        raise ValueError(f"tags are missing: {sorted(missing)}")
    width, height = tags[tiff.IMAGE_WIDTH][0], tags[tiff.IMAGE_LENGTH][0]
    cols = tags[TILE_WIDTH][0] if tiled else width
    rows = tags[TILE_LENGTH][0] if tiled else min(tags.get(tiff.ROWS_PER_STRIP, [height])[0], height)
    if not (width and height and cols and rows):
        raise ValueError("no pixels")
    offsets, sizes = (tags[name] for name in names)
    across, down = -(-width // cols), -(-height // rows)
    planes = N_BANDS if tags.get(tiff.PLANAR_CONFIG, [1])[0] == 2 else 1
    if not len(offsets) == len(sizes) == planes * across * down:
        raise ValueError("blocks are missing")
    if any(a + n > size for a, n in zip(offsets, sizes)):
        raise ValueError("cut off")
    row_bytes = 2 * cols * (N_BANDS // planes)
    if compression == STORED and any(n < min(rows, height - k % (across * down) // across * rows) * row_bytes for k, n in enumerate(sizes)):
        raise ValueError("blocks are too short")
    at_once = max(1, max_pixels // cols) if compression == STORED else rows
    for k in range(across * down):
        top, left = k // across * rows, k % across * cols
        used = min(rows, height - top)
        own, lengths = offsets[k::across * down], sizes[k::across * down]
        for first in range(0, used, at_once):
            yield {"big_endian": order == ">", "deflated": compression != STORED, "differences": predictor == 2,
                   "offsets": [a + first * row_bytes for a in own], "sizes": [n - first * row_bytes for n in lengths],
                   "first_row": top + first, "first_col": left, "n_rows": min(at_once, used - first), "n_cols": cols,
                   "width": width, "height": height, **place}


def _inflated(read_at: ReadAt, at: int, size: int) -> Iterator[bytes]:
    """Contents of a deflated block in pieces of bounded size, checked to the end."""
    inflate, end = zlib.decompressobj(), at + size
    while not inflate.eof:
        data = inflate.unconsumed_tail
        if not data and at < end:
            data = read_at(at, min(_PIECE, end - at))
            at += len(data)
        try:
            piece = inflate.decompress(data, _PIECE)
        except zlib.error as error:
            raise ValueError("damaged samples") from error
        if not piece and not data:
            raise ValueError("damaged samples")
        yield piece


def _parts(read_at: ReadAt, block: dict, plane: int, lengths: list[int]) -> Iterator[bytes]:
    """The first bytes of a block, in parts of the given lengths."""
    at, size = block["offsets"][plane], block["sizes"][plane]
    if not block["deflated"]:
        for n in lengths:
            yield read_at(at, n)
            at += n
        return
    pieces, held = _inflated(read_at, at, size), bytearray()
    for n in lengths:
        while len(held) < n:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("damaged samples")
            held += piece
        yield bytes(held[:n])
        del held[:n]
    for _ in pieces:  # the checksum stands at the end
        pass


def block_samples(read_at: ReadAt, block: dict, max_pixels: int = tiff.STRIP_MAX_PIXELS) -> Iterator[tuple[int, np.ndarray]]:
    """Image row and samples (rows, columns, bands) of a block, some rows at a
    time, without the columns that only fill up a tile."""
    cols, planes = block["n_cols"], len(block["offsets"])
    most = max(1, max_pixels // cols)
    counts = [min(most, block["n_rows"] - k) for k in range(0, block["n_rows"], most)]
    kind = ">u2" if block["big_endian"] else "<u2"
    streams = [_parts(read_at, block, p, [2 * n * cols * (N_BANDS // planes) for n in counts]) for p in range(planes)]
    row = block["first_row"]
    for parts in zip(*streams, strict=True):
        samples = np.concatenate([np.frombuffer(p, kind).reshape(-1, cols, N_BANDS // planes) for p in parts], axis=2)
        if block["differences"]:
            samples = np.cumsum(samples, axis=1, dtype=np.uint16)
        yield row, samples[:, :block["width"] - block["first_col"]]
        row += len(samples)
