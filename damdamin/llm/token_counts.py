"""Token counts of whole texts, however long.

Long texts are encoded in overlapping chunks.  Two neighbouring chunks are
spliced where both end a word at the same character and white space follows.
What a tokenizer does after such a place depends only on the text that
follows, and what it did before it only on the text before and the next character, so the
spliced counts are those of the whole text.  Chunks that share no such place are joined
into longer ones, with a wider overlap, and tried again.

Null and empty texts have no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from damdamin.llm.texts import text_slices
from damdamin.llm.tokens import load_tokenizer, piece_encoder

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500


def _word_ends(text: str, start: int, encoding, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Where words end before white space in the chunk that begins at ``start``, from
    character ``low`` to ``high`` of the text, and how many of its tokens come before."""
    words = np.array(encoding.word_ids, dtype=float)
    ends = np.array(encoding.offsets, dtype=np.int64).reshape(-1, 2)[:, 1] + start
    last = np.flatnonzero((words[1:] != words[:-1]) & (ends[:-1] >= max(1, low))
                          & (ends[:-1] <= min(high, len(text) - 1)))
    fits = np.array([text[e].isspace() and not text[e - 1].isspace()
                     for e in ends[last].tolist()], dtype=bool)
    return ends[last][fits], last[fits] + 1


def count_long_text(tokenizer, text: str, chunk: int = CHUNK_CHARS,
                    overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``, never encoding more than a few chunks at once."""
    total, start, skipped = 0, 0, 0  # skipped: tokens of this chunk that were counted before
    encoding = tokenizer.encode(text[:chunk + overlap], add_special_tokens=False)
    size, width = chunk, overlap
    while start + size + width < len(text):
        following = start + size
        after = tokenizer.encode(text[following:following + chunk + overlap],
                                 add_special_tokens=False)
        shared = following, following + width
        left, left_tokens = _word_ends(text, start, encoding, *shared)
        right, right_tokens = _word_ends(text, following, after, *shared)
        _, i, j = np.intersect1d(left, right, return_indices=True)
        if len(i):
            total += int(left_tokens[i[0]]) - skipped
            start, encoding, skipped = following, after, int(right_tokens[j[0]])
            size, width = chunk, overlap
        else:
            size, width = size + width, 2 * width + chunk
            encoding = tokenizer.encode(text[start:start + size + width],
                                        add_special_tokens=False)
    return total + len(encoding.ids) - skipped


def with_token_counts(docs: DataFrame, tokenizer: str, chunk: int = CHUNK_CHARS,
                      overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Every row of ``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` in place of
    ``text``; ``tokenizer`` is the path of a tokenizer's ``.json`` file.  No begin
    or end tokens are added; special tokens written in a text count as the
    tokenizer reads them."""
    kept = [c for c in docs.columns if c not in ("text", "n_bytes", "n_tokens")]
    schema = docs.select(*kept).schema.add("n_bytes", "long").add("n_tokens", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, whole = piece_encoder(tokenizer), load_tokenizer(tokenizer)
        for batch in batches:
            n_bytes, n_tokens = np.zeros((2, batch.num_rows), np.int64)
            for first, end, texts in text_slices(batch.column("text")):
                n_bytes[first:end] = pc.binary_length(texts).to_numpy(zero_copy_only=False)
                long = pc.greater(pc.utf8_length(texts), chunk + overlap)
                _, n_tokens[first:end] = encoder.encode(pc.if_else(long, "", texts))
                for i in np.flatnonzero(long.to_numpy(zero_copy_only=False)):
                    n_tokens[first + i] = count_long_text(whole, texts[i].as_py(), chunk, overlap)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(n_bytes), pa.array(n_tokens)],
                names=[*kept, "n_bytes", "n_tokens"])

    return docs.select(*kept, "text").mapInArrow(count, schema)
