"""Byte-level BPE vocabulary with batch encoding and decoding."""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from panelcast.llm import arrays

# Pieces up to this many bytes use vectorised matrix merges; longer ones use a heap.
_MATRIX_BYTES = 128
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """Token bytes by id, and the merges that build the tokens from single bytes.

    A merge is ``(left id, right id, rank, merged id)``. The lowest rank is applied first, with ties
    broken left to right. With ``whole_pieces``, a piece that is already a token skips merging.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[int, ...]],
        whole_pieces: bool,
    ) -> None:
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._whole_pieces = whole_pieces
        self._byte_ids = np.array(
            [ids[bytes([byte])] for byte in range(256)], dtype=np.int32
        )
        left, right, ranks, merged = np.array(merges, dtype=np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left * len(self.tokens) + right)
        self._ranks = np.append(ranks, _NO_MERGE).astype(np.int32)
        self._merged = np.zeros(ranks.max(initial=0) + 1, dtype=np.int32)
        self._merged[ranks] = merged
        self._byte_ranks = self._rank(
            self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        )

    def encode(
        self, data: np.ndarray, piece_offsets: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Encode the texts delimited by ``offsets``, pre-tokenized at ``piece_offsets``, as ids."""
        pieces = arrays.binary_column(data, piece_offsets).dictionary_encode()
        ids_per_piece = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        token_offsets = ids_per_piece.offsets.to_numpy()[
            np.searchsorted(piece_offsets, offsets)
        ]
        return arrays.list_column(ids_per_piece.values, token_offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids into its concatenated token bytes."""
        ids, counts = arrays.flatten_list(id_lists)
        data, offsets = arrays.flatten_binary(self.tokens.take(ids))
        return arrays.binary_column(data, offsets[arrays.lengths_to_offsets(counts)])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * len(self.tokens) + right
        return self._ranks[self._pairs.get_indexer(pairs)]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_binary(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Each piece's ids are written starting at its byte offset; unused slots hold -1.
        out = np.full(len(data), -1, dtype=np.int32)
        if self._whole_pieces:
            out[starts] = token_ids = arrays.index_in(pieces, self.tokens)
            starts = starts[token_ids < 0]
            lengths = lengths[token_ids < 0]
        is_long = lengths > _MATRIX_BYTES
        self._merge_short(data, starts[~is_long], lengths[~is_long], out)
        for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
            out[start:end] = self._merge_long(data[start:end])
        return arrays.list_column(
            out[out >= 0], arrays.lengths_to_offsets(out >= 0)[offsets]
        )

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, out: np.ndarray
    ) -> None:
        """Repeatedly apply one merge to each of the longest pieces until no merges remain."""
        max_length = lengths.max(initial=0)
        ids = ranks = np.empty((0, max_length), dtype=np.int32)
        out_offsets = starts[:0]
        for width in range(max_length, 0, -1):
            new_starts = starts[lengths == width]
            columns = np.arange(width)
            raw = data[new_starts[:, None] + columns].astype(np.int32)
            out_offsets = np.concatenate([out_offsets, new_starts])
            ids = np.concatenate([ids, self._byte_ids[raw]])
            ranks = np.concatenate(
                [ranks, self._byte_ranks[raw << 8 | np.roll(raw, -1, axis=1)]]
            )
            ranks[:, -1] = _NO_MERGE

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            can_merge = min_ranks != _NO_MERGE
            out[out_offsets[~can_merge, None] + columns] = ids[~can_merge]

            keep_mask = can_merge[:, None] & (columns != pos[:, None] + 1)
            out_offsets, pos = out_offsets[can_merge], pos[can_merge]
            ids, ranks = ids[keep_mask], ranks[keep_mask]
            pos += np.arange(len(pos)) * (width - 1)
            ids[pos] = self._merged[min_ranks[can_merge]]
            # Pairs that cross a row boundary fall in the last column, which is reset above.
            ranks[pos - 1] = self._rank(ids[pos - 1], ids[pos])
            ranks[pos] = self._rank(ids[pos], ids.take(pos + 1, mode="clip"))
            ids, ranks = (flat.reshape(len(pos), width - 1) for flat in (ids, ranks))

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _merge_long(self, piece: np.ndarray) -> list[int]:
        """Return one id per byte of ``piece``, with -1 for bytes merged into a preceding token."""
        ids = self._byte_ids[piece].tolist()
        size = len(piece)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or ids[pos] < 0 or next_pos[pos] == size:
                return None
            return self._rank_by_pair.get(
                ids[pos] * len(self.tokens) + ids[next_pos[pos]]
            )

        heap = sorted(
            (rank, pos) for pos in range(size) if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return ids


def load_ranks(path: str) -> Vocabulary:
    """Load a ``.tiktoken`` file, in which two tokens merge if their concatenation is a token."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ids = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    merges = [
        (ids[token[:split]], ids[token[split:]], rank, rank)
        for token, rank in ids.items()
        for split in range(1, len(token))
        if token[:split] in ids and token[split:] in ids
    ]
    return Vocabulary(ids, merges, whole_pieces=True)


def load_tokenizer(path: str) -> Vocabulary:
    """Load a plain byte-level BPE tokenizer from JSON, treating special tokens as ordinary text."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if pre_tokenizer.get("type") != "ByteLevel" or not is_plain or config["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The format stores visible Latin-1 bytes as is and maps the rest to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 0x100))
    vocab = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return Vocabulary(
        {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        },
        [(vocab[a], vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)],
        whole_pieces=bool(model.get("ignore_merges")),
    )
