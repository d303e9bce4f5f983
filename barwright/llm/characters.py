"""Encode batches of texts as NumPy arrays of code points for vectorised scans without per-character Python loops."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np

_CHARACTERS_PER_BLOCK = 200_000


@dataclass(frozen=True)
class TextBlock:
    """A batch of texts concatenated into one string, each padded with a newline on both sides.

    Attributes:
        joined: The concatenated string.
        bounds: The offset of each text's leading newline, followed by the total string length.
        symbols: The integer code that each character was mapped to.
    """

    joined: str
    bounds: np.ndarray
    symbols: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, index: int) -> str:
        """Return the text at ``index``, without padding."""
        return self.joined[self.bounds[index] + 1 : self.bounds[index + 1] - 1]


def iter_text_blocks(
    texts: Iterable[str], encode_char: Callable[[str], int]
) -> Iterator[TextBlock]:
    """Batch whole texts into CPU-cache-sized blocks. ``encode_char`` runs once per distinct character in a block."""
    padded_texts, num_chars = [], 0
    for text in texts:
        padded_texts.append(f"\n{text}\n")
        num_chars += len(padded_texts[-1])
        if num_chars >= _CHARACTERS_PER_BLOCK:
            yield _block(padded_texts, encode_char)
            padded_texts, num_chars = [], 0
    if padded_texts:
        yield _block(padded_texts, encode_char)


def _block(padded_texts: list[str], encode_char: Callable[[str], int]) -> TextBlock:
    joined = "".join(padded_texts)
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(distinct_code_points[-1] + 1, np.uint32)
    lookup_table[distinct_code_points] = [
        encode_char(chr(code_point)) for code_point in distinct_code_points
    ]
    return TextBlock(
        joined, np.cumsum([0, *map(len, padded_texts)]), lookup_table.take(code_points)
    )
