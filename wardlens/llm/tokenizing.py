"""Tokenize texts using a ``tokenizers`` file, caching the ids of each distinct word per worker.

The library encodes about 1 MB per second and spends most of that time on words it has already seen.
Texts are therefore split at the tokenizer's own boundaries, and the ids of each fragment are cached.
The output matches ``encode(text, add_special_tokens=False)``, with special token strings in the
input treated as ordinary text, so that a document cannot inject an end-of-document token.
"""

import os
import string
from collections.abc import Sequence
from itertools import chain, islice, product, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wardlens.llm.tasks import step_cache

# Larger batches contain more repeated words, which reduces the number of cache lookups.
TEXT_BYTES_PER_BATCH = 2 * 2**20

# Per-worker cache limits, about 100 MB in total.
MAX_FRAGMENTS = 640_000
MAX_FRAGMENT_BYTES = 12 * 2**20

# One character from each class that pre-tokenizers distinguish.
_PROBE_CHARACTERS = "asT7'._ \n\t\u00a0é漢\N{COMBINING ACUTE ACCENT}"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: $TOKENIZER_DIR). It must exist on every node."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(
    texts: pa.Array, tokenizer_path: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the text boundaries.

    Nulls are treated as empty texts, and invalid UTF-8 is decoded as the replacement character.
    """
    ids, offsets = _get_cached_encoder(tokenizer_path).encode(
        texts.cast(pa.large_binary()).fill_null(b"")
    )
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between consecutive offsets into binary values of little-endian unsigned 32-bit integers."""
    return _binary_array(np.ascontiguousarray(ids, "<u4"), offsets * 4)


class _Encoder:
    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cuts_agree = self._agrees_with_cuts()
        self._plain_spelling = self._spelling_of_plain_words()
        self._known: dict[bytes, int] = {}
        self._known_bytes = 0
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        fragments, text_offsets = (
            _split_into_fragments(texts)
            if self._cuts_agree
            else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = fragments.dictionary_encode()
        cache_indices = self._entries(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        token_lists = (
            pa.LargeListArray.from_arrays(self._offsets, self._ids)
            .take(cache_indices)
            .take(dict_encoded.indices)
        )
        return (
            token_lists.values.to_numpy(),
            token_lists.offsets.to_numpy()[text_offsets],
        )

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache. Frequent words appear early, so most are in the older half."""
        self._known = dict(islice(self._known.items(), len(self._known) // 2))
        self._known_bytes = sum(map(len, self._known))
        self._offsets = self._offsets[: len(self._known) + 1]
        self._ids = self._ids[: self._offsets[-1]]

    def _entries(self, fragments: np.ndarray) -> np.ndarray:
        """Return each fragment's cache index, encoding and caching any misses. Fragments must be distinct."""
        while (
            len(self._known) > MAX_FRAGMENTS or self._known_bytes > MAX_FRAGMENT_BYTES
        ):
            self._forget_newer_half()
        cache_indices = np.fromiter(
            map(self._known.get, fragments, repeat(-1)), np.int64, len(fragments)
        )
        is_miss = cache_indices < 0
        new_fragments = fragments[is_miss].tolist()
        new_indices = range(len(self._known), len(self._known) + len(new_fragments))
        cache_indices[is_miss] = new_indices

        encoded = self._encode_each(new_fragments)
        lengths = np.fromiter(map(len, encoded), np.int64, len(new_fragments))
        self._offsets = np.append(self._offsets, len(self._ids) + np.cumsum(lengths))
        self._ids = np.append(
            self._ids, np.fromiter(chain.from_iterable(encoded), np.uint32)
        )
        self._known.update(zip(new_fragments, new_indices))
        self._known_bytes += sum(map(len, new_fragments))
        return cache_indices

    def _encode_each(self, fragments: Sequence[bytes]) -> list[list[int]]:
        """Return the token ids of each fragment.

        Plain words (ASCII letters with an optional leading space) go directly to the model, which is much faster.
        """
        char_map = self._plain_spelling
        tokenize = self._tokenizer.model.tokenize
        plain_mask = [
            bool(char_map) and fragment.removeprefix(b" ").isalpha()
            for fragment in fragments
        ]
        fallback_texts = [
            fragment.decode(errors="replace")
            for fragment, is_plain in zip(fragments, plain_mask)
            if not is_plain
        ]
        encodings = iter(
            self._tokenizer.encode_batch_fast(fallback_texts, add_special_tokens=False)
        )
        return [
            (
                [token.id for token in tokenize(fragment.decode().translate(char_map))]
                if is_plain
                else next(encodings).ids
            )
            for fragment, is_plain in zip(fragments, plain_mask)
        ]

    def _model_inputs(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _agrees_with_cuts(self) -> bool:
        """Check whether fragments pre-tokenize to the same words as whole texts. If not, texts are not split."""
        if not all(
            token.special
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ):
            return False
        probe = "".join(map("".join, product(_PROBE_CHARACTERS, repeat=3)))
        fragments = (
            _split_into_fragments(pa.array([probe], pa.large_binary()))[0]
            .cast(pa.string())
            .to_pylist()
        )
        return self._model_inputs(probe) == list(
            chain.from_iterable(map(self._model_inputs, fragments))
        )

    def _spelling_of_plain_words(self) -> dict[int, str]:
        """Build a ``str.translate`` table from plain words to model input. Empty if no per-character mapping works."""
        letter_map = {
            ord(letter): "".join(self._model_inputs(letter))
            for letter in string.ascii_letters
        }
        char_map = letter_map | {
            ord(" "): "".join(self._model_inputs(" a")).removesuffix(
                letter_map[ord("a")]
            )
        }
        probes = (string.ascii_letters, f" {string.ascii_letters.swapcase()}")
        is_valid = self._cuts_agree and all(
            self._model_inputs(probe) == [probe.translate(char_map)] for probe in probes
        )
        return char_map if is_valid else {}


def _get_cached_encoder(path: str) -> _Encoder:
    # Disable tokenizer parallelism by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in step_cache:
        step_cache[path] = _Encoder(path)
    return step_cache[path]


def _split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the fragments of all texts as a flat array, and the offsets of the text boundaries.

    Texts are split between an ASCII letter and a following ASCII non-letter, between a visible ASCII
    character and a following newline, and before a space adjacent to a visible ASCII character.
    """
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_letter = (data | 32) - ord("a") < 26
    is_visible = data - ord("!") < 94
    is_space = data == ord(" ")

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128) | is_visible[
        :-1
    ] & (is_space[1:] | (data[1:] == ord("\n")))
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return _binary_array(data, starts), np.searchsorted(starts, offsets)


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
