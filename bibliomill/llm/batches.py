"""Convert Arrow batches of text to NumPy arrays in small blocks.

Texts are never split across blocks, so task memory scales with the longest text rather than the partition size.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from bibliomill.llm.columns import text_or_empty

BLOCK_BYTES = 1 << 18
SPACE = ord(" ")

_ROW_BYTES = 64


def slice_rows_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_size``. An oversized row gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_size(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` bytes each. ``texts`` must not contain nulls."""
    return slice_rows_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, max_bytes
    )


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks by the size of their ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts_by_size(batch["text"], max_bytes):
            yield batch[row_slice]


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` block by block as a scalar Arrow UDF. Nulls are passed as empty strings."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_texts_by_size(texts)]
        )

    # Mark the UDF nondeterministic so that Spark doesn't evaluate it again for a filter on its result.
    return F.arrow_udf(apply_in_blocks, return_type).asNondeterministic()(
        text_or_empty(text)
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a ``bytes`` object."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode each text to a ``str``, replacing invalid UTF-8 with U+FFFD."""
    return [raw.decode(errors="replace") for raw in to_utf8_bytes(texts)]


def tokenize_ascii(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the non-empty tokens and their row indices."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_non_empty),
        pc.list_parent_indices(token_lists).to_numpy()[is_non_empty],
    )


class Characters(NamedTuple):
    """Concatenated texts as code points. Each text is padded with spaces, and its repeated spaces are collapsed."""

    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def folded(cls, texts: list[str], map_char: Callable[[str], str]) -> "Characters":
        """Normalize each character with ``map_char``, dropping those that map to an empty string."""
        codes = np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), np.uint32)
        starts = lengths_to_offsets([len(text) + 2 for text in texts])
        mapped = cls(codes, starts).translated(map_char)
        filtered = mapped._without(mapped.codes == 0)
        is_space = filtered.codes == SPACE
        is_repeated_space = is_space & np.roll(is_space, 1)
        is_repeated_space[filtered.starts[:-1]] = False
        return filtered._without(is_repeated_space)

    def translated(self, map_char: Callable[[str], str]) -> "Characters":
        """Map characters one-to-one, calling ``map_char`` once per distinct character. Empty results become zero."""
        indices = self.codes.astype(np.intp)
        lookup = np.zeros(indices.max() + 1, np.uint32)
        lookup[indices] = 1
        distinct_codes = np.flatnonzero(lookup)
        lookup[distinct_codes] = [
            ord(map_char(chr(code)) or "\0") for code in distinct_codes.tolist()
        ]
        return self._replace(codes=lookup.take(indices))

    def joined(self) -> str:
        """Return all texts as a single string."""
        return self.codes.tobytes().decode("utf-32-le")

    def _without(self, drop_mask: np.ndarray) -> "Characters":
        if not drop_mask.any():
            return self
        shift = np.searchsorted(np.flatnonzero(drop_mask), self.starts)
        return self._replace(codes=self.codes[~drop_mask], starts=self.starts - shift)
