"""Delivered images in every way of storing them, and damaged ones."""

import datetime as dt
import struct
import zlib
from itertools import product

import numpy as np

from fieldpulse.functions import image_blocks
from fieldpulse.sources.images import load_images

PLACE = {33550: ("d", [0.5, 0.25, 0.0]), 33922: ("d", [0.0, 0.0, 0.0, 10.0, 50.0, 0.0])}


def _image(bands, order="<", tile=None, apart=False, deflate=False, differences=False, strip=4, place=PLACE, **changed):
    """A classic TIFF file of ``bands`` (rows, columns, bands)."""
    height, width, n = bands.shape
    rows, cols = tile or (strip, width)
    blocks = []
    for plane in ([bands[:, :, k:k + 1] for k in range(n)] if apart else [bands]):
        for top, left in product(range(0, height, rows), range(0, width, cols)):
            part = plane[top:top + rows, left:left + cols]
            if tile:
                part = np.pad(part, ((0, rows - part.shape[0]), (0, cols - part.shape[1]), (0, 0)))
            if differences:
                part = np.diff(part, axis=1, prepend=np.zeros_like(part[:, :1]))
            raw = part.astype(order + "u2").tobytes()
            blocks.append(zlib.compress(raw) if deflate else raw)
    tags = {256: ("I", [width]), 257: ("I", [height]), 258: ("H", [16] * n), 259: ("H", [8 if deflate else 1]), 277: ("H", [n]),
            284: ("H", [2 if apart else 1]), 317: ("H", [2 if differences else 1]), 339: ("H", [1] * n), **place}
    tags |= {322: ("I", [cols]), 323: ("I", [rows])} if tile else {278: ("I", [rows])}
    at = 8 + sum(map(len, blocks))
    starts = np.cumsum([8, *map(len, blocks)])[:-1].tolist()
    tags |= {324 if tile else 273: ("I", starts), 325 if tile else 279: ("I", [len(b) for b in blocks])}
    tags |= {int(name[1:]): value for name, value in changed.items()}
    directory, more, free = b"", b"", at + 2 + 12 * len(tags) + 4
    for tag, (kind, values) in sorted(tags.items()):
        raw = struct.pack(f"{order}{len(values)}{kind}", *values)
        directory += struct.pack(order + "HHI", tag, {"H": 3, "I": 4, "d": 12}[kind], len(values))
        if len(raw) <= 4:
            directory += raw.ljust(4, b"\0")
        else:
            directory += struct.pack(order + "I", free + len(more))
            more += raw
    head = (b"II*\0" if order == "<" else b"MM\0*") + struct.pack(order + "I", at)
    return head + b"".join(blocks) + struct.pack(order + "H", len(tags)) + directory + bytes(4) + more


def _samples(height=11, width=7, n=4):
    return np.random.default_rng(3).integers(0, 65536, (height, width, n)).astype(np.uint16)


def _decoded(data, max_pixels):
    def read_at(offset, n):
        return data[offset:offset + n]

    found = np.zeros((11, 7, 4), np.uint16)
    for block in image_blocks.read_blocks(read_at, len(data), max_pixels):
        for row, samples in image_blocks.block_samples(read_at, block, max_pixels):
            left = block["first_col"]
            found[row:row + samples.shape[0], left:left + samples.shape[1]] = samples
    return found


def test_every_way_of_storing_gives_the_same_samples():
    bands = _samples()
    for order, tile, apart, (deflate, differences), most in product(
            "<>", (None, (4, 3), (16, 16)), (False, True), ((False, False), (True, False), (True, True)), (5, 1000)):
        assert np.array_equal(_decoded(_image(bands, order, tile, apart, deflate, differences), most), bands)


def test_files_load_whole_or_are_rejected(spark, tmp_path):
    bands = _samples()
    good, packed = _image(bands, strip=11), _image(bands, ">", (4, 3), True, True, True)
    spoilt = bytearray(packed)
    spoilt[60] ^= 0xFF
    turned = {34264: ("d", [0.5, 0.0, 0.0, 10.0, 0.0, 0.25, 0.0, 47.25, *[0.0] * 8])}
    centred = PLACE | {33922: ("d", [0.0, 0.0, 0.0, 10.25, 49.875, 0.0]), 34735: ("H", [1, 1, 0, 1, 1025, 0, 1, 2])}
    files = [good, packed, _image(bands[::-1], place=turned), _image(bands, place=centred),
             good[:200], good[:-40], bytes(spoilt), _image(bands, place={}), _image(bands[:, :, :3]), _image(bands, t339=("H", [2] * 4)),
             _image(bands, t258=("H", [8] * 4)), _image(bands, t256=("I", [])), b"", b"no image, made up for the test"]
    for k, data in enumerate(files):
        folder = tmp_path / "date=2024-06-01" / f"aoi_id={k}"
        folder.mkdir(parents=True)
        (folder / "scene.tif").write_bytes(data)
    (tmp_path / "elsewhere.tif").write_bytes(good)
    pixels, rejected = load_images(spark, str(tmp_path))
    wanted = {(k, dt.date(2024, 6, 1), r, c, 10.25 + c / 2, 49.875 - r / 4, *map(int, bands[r, c]))
              for k in range(4) for r in range(11) for c in range(7)}
    rows = [tuple(r) for r in pixels.collect()]
    assert len(rows) == len(wanted) and set(rows) == wanted
    reasons = {r.path.split("/")[-2]: r.reason for r in rejected.collect()}
    empty = files.index(b"")
    assert reasons.keys() == {f"aoi_id={k}" for k in range(4, len(files)) if k != empty} | {tmp_path.name}
    assert rejected.count() == len(reasons) and all(reasons.values())
    assert reasons["aoi_id=6"] == "damaged samples" and reasons["aoi_id=7"] == "no georeference"
