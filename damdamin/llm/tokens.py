"""Token ids of many texts, encoding each distinct word only once.

The tokenizers supported here (BPE within words, as their pre-tokenizers split
them) treat some places of a text as fixed borders: before a space, around a
line break, and before a full stop or comma that ends a word.  A text's ids are
therefore those of the pieces between these borders, one after the other.  That
does not hold where white space stands in a row; such texts are encoded whole.

Pieces are known by a 64-bit hash, so that millions fit in little memory.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from damdamin.llm.texts import ragged_take, span_hashes, text_bytes

#: Pieces kept between slices of texts; beyond that the table starts anew.
CACHE_PIECES = 1_000_000

#: Two characters in a row that count as white space in Unicode.
_SPACES_IN_A_ROW = (r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                    r"\x{202F}\x{205F}\x{3000}]{2}")
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, once per process.  It uses one thread,
    because Spark runs one task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def _piece_begins(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where pieces begin in the bytes of texts that start at ``at``."""
    space, line = data == ord(" "), data == ord("\n")
    begins = space | line
    begins[1:] |= line[:-1]
    stop = (data == ord(".")) | (data == ord(","))
    last = np.append(space[1:] | line[1:], True)
    last[at[1:][at[1:] > 0] - 1] = True
    begins[1:] |= stop[1:] & last[1:] & _IS_LETTER[data[:-1]]
    begins[at[:-1][at[:-1] < len(data)]] = True
    return np.flatnonzero(begins)


class PieceEncoder:
    """Encodes slices of texts as one array of ids with each text's length."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        # A special token between pieces keeps them apart, so that many are
        # encoded as one text.
        self._between = next(((i, t.content) for i, t in sorted(
            self.tokenizer.get_added_tokens_decoder().items()) if t.special), None)
        normalizer = self.tokenizer.normalizer
        self._fold_case = normalizer is not None and normalizer.normalize_str(
            string.ascii_uppercase) == string.ascii_lowercase
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)  # ascending
        self._starts = self._lengths = np.empty(0, np.int64)  # of their ids
        self._ids, self._used = np.empty(1 << 20, np.uint32), 0

    def _encode_apart(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in order, and the number of ids of each."""
        parts, number = [pieces], None
        if self._between and not any(self._between[1] in p for p in pieces):
            number, text = self._between
            parts = [[text.join(pieces[i:i + 500]) + text] for i in range(0, len(pieces), 500)]
        done = [np.array(e.ids, np.uint32) for part in parts
                for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        ids = np.concatenate(done)
        if number is None:
            return ids, np.array([len(d) for d in done])
        ends = np.flatnonzero(ids == number)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Add pieces with ascending new hashes."""
        ids, lengths = self._encode_apart(pieces)
        while len(self._ids) < self._used + len(ids):
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        self._ids[self._used:self._used + len(ids)] = ids
        at = np.searchsorted(self._hashes, hashes)
        self._starts = np.insert(self._starts, at, self._used + np.cumsum(lengths) - lengths)
        self._lengths = np.insert(self._lengths, at, lengths)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._used += len(ids)

    def _known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each hash in the table, and whether it is there."""
        at = np.searchsorted(self._hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self._hashes)
        known[inside] = self._hashes[at[inside]] == hashes[inside]
        return at, known

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, at = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        begins = _piece_begins(data, at)
        ends = np.append(begins[1:], len(data))
        coded = pa.array(span_hashes(data, begins, ends, self._fold_case)).dictionary_encode()
        codes, distinct = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        order = np.argsort(distinct)
        new = order[~self._known(distinct[order])[1]]
        if len(new):
            example = np.empty(len(distinct), np.int64)
            example[codes] = np.arange(len(codes))
            raw = data.tobytes()
            self._learn(distinct[new], [raw[b:e].decode() for b, e in zip(
                begins[example[new]].tolist(), ends[example[new]].tolist())])
        place = np.empty(len(distinct), np.int64)
        place[order] = self._known(distinct[order])[0]
        lengths = self._lengths[place][codes]
        ids = ragged_take(self._ids, self._starts[place][codes], lengths)
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(begins, at)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids (unsigned 32 bits) of all texts in order, and the number of ids of each."""
        if len(self._hashes) > CACHE_PIECES:
            self._forget()
        whole = pc.match_substring_regex(texts, _SPACES_IN_A_ROW)
        if not pc.any(whole).as_py():
            return self._encode_pieces(texts)
        ids, counts = self._encode_pieces(pc.if_else(whole, "", texts))
        rest = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(
            texts.filter(whole).to_pylist(), add_special_tokens=False)]
        whole = whole.to_numpy(zero_copy_only=False)
        begins = np.cumsum(counts) - counts
        counts[whole] = [len(r) for r in rest]
        begins[whole] = len(ids) + np.cumsum(counts[whole]) - counts[whole]
        return ragged_take(np.concatenate([ids, *rest]), begins, counts), counts


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The process's encoder for a tokenizer file; it keeps its pieces from task to task."""
    return PieceEncoder(path)
