"""Simple-8b encoding of unsigned 32-bit ids. See Anh and Moffat, "Index compression using 64-bit words" (2010).

The top four bits of a word are a selector, which determines how many equal-width slots share the other
sixty. Each slot stores an id plus one. Zero is an escape code: the id is read from a separate list, so
that a rare large id doesn't widen its neighbours' slots. Words never cross block boundaries, and each
block's word and escape offsets are recorded, so any block can be decoded independently.
"""

from dataclasses import dataclass

import numpy as np

BLOCK_IDS = 1024

# Slots per word and bits per slot for each of the sixteen selectors. Zero-width slots implicitly hold 1.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)
SELECTOR_SHIFT = 60

# An escape costs half a word, so it is only worthwhile for a few ids per block.
MAX_ESCAPES_PER_BLOCK = BLOCK_IDS // 64


@dataclass(frozen=True)
class PackedIds:
    """Simple-8b encoded ids.

    ``word_offsets`` and ``escape_offsets`` hold the start offset of each block, followed by the end offset.
    """

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        start_block = start // BLOCK_IDS
        end_block = -(-stop // BLOCK_IDS)
        words = self.words[
            self.word_offsets[start_block] : self.word_offsets[end_block]
        ]
        selectors = (words >> SELECTOR_SHIFT).astype(np.uint8)
        starts = np.append(0, np.cumsum(SLOTS[selectors]))

        values = np.ones(starts[-1], np.uint64)
        for selector in _nonzero_width_selectors(selectors):
            mask = selectors == selector
            selected_words = words[mask]
            positions = starts[:-1][mask]
            width = int(WIDTHS[selector])
            for slot in range(SLOTS[selector]):
                values[slot:][positions] = (selected_words >> slot * width) & (
                    2**width - 1
                )
        ids = (values - 1).astype(np.uint32)
        ids[values == 0] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[end_block]
        ]
        return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def encode(ids: np.ndarray, ids_per_step: int = 1024 * BLOCK_IDS) -> PackedIds:
    """Encode the ids, greedily packing as many as fit into each word.

    ``ids_per_step`` only limits memory use and must be a multiple of ``BLOCK_IDS``.
    """
    chunks = [
        _encode_blocks(ids[start : start + ids_per_step])
        for start in range(0, len(ids) or 1, ids_per_step)
    ]
    words, escapes, word_counts, escape_counts = map(np.concatenate, zip(*chunks))
    return PackedIds(
        words,
        escapes,
        np.append(0, np.cumsum(word_counts)),
        np.append(0, np.cumsum(escape_counts)),
    )


def _encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the packed words, the escaped ids, and the per-block counts of each."""
    block_bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    values = ids.astype(np.uint64) + 1
    bit_widths = np.frexp(values)[1].astype(np.uint8) * (ids > 0)
    escaped = np.flatnonzero(
        bit_widths > np.repeat(_choose_block_widths(bit_widths), np.diff(block_bounds))
    )
    values[escaped], bit_widths[escaped] = 0, 1

    best_selectors = _best_selectors(bit_widths)
    starts = _find_word_starts(best_selectors, block_bounds)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << SELECTOR_SHIFT
    for selector in _nonzero_width_selectors(selectors):
        mask = selectors == selector
        positions, width = starts[mask], int(WIDTHS[selector])
        words[mask] |= sum(
            values[slot:][positions] << slot * width for slot in range(SLOTS[selector])
        )
    return (
        words,
        ids[escaped],
        np.diff(np.searchsorted(starts, block_bounds)),
        np.diff(np.searchsorted(escaped, block_bounds)),
    )


def _pad_to_blocks(bit_widths: np.ndarray, fill_value: int) -> np.ndarray:
    return np.pad(
        bit_widths, (0, -len(bit_widths) % BLOCK_IDS), constant_values=fill_value
    ).reshape(-1, BLOCK_IDS)


def _choose_block_widths(bit_widths: np.ndarray) -> np.ndarray:
    """Return the narrowest slot width per block that needs at most ``MAX_ESCAPES_PER_BLOCK`` escapes.

    A partial last block is padded with the maximum width, so it usually has no escapes.
    """
    # NumPy uses radix sort for a stable sort of bytes.
    cutoff_widths = np.sort(
        _pad_to_blocks(bit_widths, WIDTHS[-1]), axis=1, kind="stable"
    )[:, -1 - MAX_ESCAPES_PER_BLOCK]
    return WIDTHS[np.searchsorted(WIDTHS, cutoff_widths)]


def _best_selectors(bit_widths: np.ndarray) -> np.ndarray:
    """For each position, return the selector that packs the most values into a word starting there."""
    sentinel_width = WIDTHS[-1] + 1
    max_widths = _pad_to_blocks(bit_widths, sentinel_width)
    selectors = np.full(max_widths.shape, len(SLOTS) - 1, np.uint8)
    for selector in reversed(range(len(SLOTS) - 1)):
        extra_slots = SLOTS[selector] - SLOTS[selector + 1]
        max_widths = np.maximum(
            max_widths,
            np.pad(
                max_widths[:, extra_slots:],
                ((0, 0), (0, extra_slots)),
                constant_values=sentinel_width,
            ),
        )
        selectors -= max_widths <= WIDTHS[selector]
    return selectors.ravel()[: len(bit_widths)]


def _find_word_starts(
    best_selectors: np.ndarray, block_bounds: np.ndarray
) -> np.ndarray:
    """Return the position of each word's first id, advancing through all blocks in one vectorized loop."""
    is_start = np.zeros(len(best_selectors), bool)
    position = block_bounds[:-1]
    end = block_bounds[1:]
    while len(position):
        is_start[position] = True
        position = position + SLOTS[best_selectors[position]]
        in_bounds = position < end
        position = position[in_bounds]
        end = end[in_bounds]
    return np.flatnonzero(is_start)


def _nonzero_width_selectors(selectors: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        (np.bincount(selectors, minlength=len(SLOTS)) > 0) & (WIDTHS > 0)
    )
