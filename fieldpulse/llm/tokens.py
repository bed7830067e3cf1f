"""Token ids of texts, from files of the ``tokenizers`` library.

Byte-level BPE never joins characters across a space that stands before a
word, so a text's ids are those of its words, in order.  Words repeat far more
than texts: each worker keeps the ids of words it has seen.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldpulse.llm.words import offsets_of

# Beyond so many words a worker forgets what it has seen (about 100 MB).
CACHED_WORDS = 2_000_000
# A space with white space behind it is not a word's own: such texts, and those
# that hold the separator or the name of a special token, are encoded whole.
NOT_BY_WORD = r" [\s\x0b\x{1c}-\x{1f}\x{85}\p{Z}]|\x01"
_SLICE_BYTES = 12 << 20


class Encoder:
    """Encodes texts with one tokenizer file and adds no special tokens.  Their
    names in a text stand for them, as the library has it."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        names = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.not_by_word = "|".join([NOT_BY_WORD, *names])
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, counts.sum()), counts

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Places of ``words`` (distinct) among the known words."""
        if len(self.words) > CACHED_WORDS:
            self.forget()
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(pc.is_null(at))
        ids, counts = self._encode(new.to_pylist())
        places = at.to_numpy(zero_copy_only=False)
        unknown = np.isnan(places) if places.dtype.kind == "f" else np.zeros(len(places), bool)
        out = np.where(unknown, 0, places).astype(np.int64)
        out[unknown] = np.arange(len(new)) + len(self.words)
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        self.words = pa.concat_arrays([self.words, new])
        return out

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = pc.split_pattern(pc.replace_substring(texts, " ", "\x01 "), "\x01")
        coded = parts.flatten().dictionary_encode()
        places = self._learn(coded.dictionary)[coded.indices.to_numpy()]
        counts = self.starts[places + 1] - self.starts[places]
        ends = offsets_of(counts)
        # The ids of the words, one behind the other.
        ids = self.ids[np.repeat(self.starts[places] - ends[:-1], counts) + np.arange(ends[-1])]
        bounds = parts.offsets.to_numpy()
        return ids, np.diff(ends[bounds - bounds[0]])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one behind the other, and how many each has."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        whole = pc.match_substring_regex(texts, self.not_by_word).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._by_word(texts)
        ids, counts = np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        groups = [(~whole, self._by_word), (whole, lambda t: self._encode(t.to_pylist()))]
        found = {}
        for k, (rows, encode) in enumerate(groups):
            if rows.any():
                found[k], counts[rows] = encode(texts.filter(pa.array(rows)))
        ids = np.empty(counts.sum(), np.uint32)
        of = np.repeat(whole, counts)
        for k, part in found.items():
            ids[of == bool(k)] = part
        return ids, counts


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; it outlives a task."""
    return Encoder(path)


def slices(batch: pa.RecordBatch, column: str):
    """A batch in slices of bounded text, so that a worker's memory does not
    follow the number of rows that Spark puts into a batch."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)
