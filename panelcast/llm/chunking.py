"""Content-defined chunking with a normalised gear hash (Xia et al., "FastCDC", 2016).

Whether a position is a candidate boundary depends only on the few preceding bytes. An edit
therefore moves only nearby boundaries; the rest stay fixed relative to the content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from panelcast.llm import arrays

# Hash width in bits. Each byte shifts the hash by one bit, so this is also the window size in bytes.
GEAR_WINDOW = 16

# A fixed pseudo-random number for each byte value.
GEAR = arrays.mix64(np.arange(1, 257)).astype(np.uint16)

# Boundary probability is divided by this factor below the normal length and multiplied by it above.
_NORMALISATION_FACTOR = 4


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``h = (h << 1) + GEAR[byte]`` at each byte by window doubling."""
    hashes, window_size = GEAR.take(data), 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << np.uint16(window_size)
        window_size *= 2
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Splits bytes into chunks of about ``normal`` bytes, from a quarter to four times that length."""

    normal: int = 64

    def __post_init__(self) -> None:
        if not 4 * GEAR_WINDOW <= self.normal <= 8192:
            raise ValueError(
                f"the normal length must be from 64 to 8192, got {self.normal}"
            )

    @property
    def shortest(self) -> int:
        return self.normal // 4

    @property
    def longest(self) -> int:
        return self.normal * 4

    @property
    def thresholds(self) -> tuple[int, int]:
        """Hash thresholds below which a chunk ends: strict before the normal length, then loose."""
        base_threshold = (1 << GEAR_WINDOW) // self.normal
        return (
            base_threshold // _NORMALISATION_FACTOR,
            base_threshold * _NORMALISATION_FACTOR,
        )

    def split(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Iterator[bytes]]:
        """Chunk each text in ``data``, delimited by ``offsets``. A text's last chunk may be short.

        All other chunks are at least as long as the hash window, so a boundary never depends on
        bytes before its own chunk, and all texts can be hashed together.
        """
        hashes = gear_hashes(data)
        content = data.tobytes()
        find_strict, find_loose = (
            (hashes < threshold).tobytes().find for threshold in self.thresholds
        )
        min_size = self.shortest
        normal_size = self.normal
        max_size = self.longest

        def iter_chunks(start: int, stop: int) -> Iterator[bytes]:
            while start < stop:
                end = (
                    find_strict(1, start + min_size - 1, start + normal_size - 1) + 1
                    or find_loose(1, start + normal_size - 1, start + max_size) + 1
                    or start + max_size
                )
                yield content[start : min(end, stop)]
                start = end

        return map(iter_chunks, offsets[:-1].tolist(), offsets[1:].tolist())
