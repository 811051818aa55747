"""Pre-tokenization: split texts into the pieces that BPE encodes independently.

A splitter takes UTF-8 byte strings and returns a flat array of pieces, plus the offset of each text's first piece.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex

from gustline.llm.batches import lengths_to_offsets

# The split pattern for the public 50k rank files, and the contraction suffixes it keeps with their apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Code point ranges of letters and numbers assigned after Unicode 16.0.
NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)

Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def get_splitter(pattern: str) -> Splitter:
    """Return a splitter whose pieces are the matches of `pattern`."""
    return StandardSplitter() if pattern == SPLIT_PATTERN else RegexSplitter(pattern)


class RegexSplitter:
    """Splitter for arbitrary patterns. Allocates one Python string per match."""

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        matches = [
            [match[0] for match in self._pattern.finditer(text)]
            for text in _decode_texts(texts)
        ]
        pieces = pa.array(matches, pa.list_(pa.binary()))
        return pieces.values, pieces.offsets.to_numpy()


class StandardSplitter:
    """Vectorized splitter for `SPLIT_PATTERN`. Compares adjacent character classes, using a few bytes per character.

    Character classes follow Unicode 16.0, the version that tiktoken uses.
    """

    def __init__(self) -> None:
        characters = (
            np.arange(0x110000, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._classes = np.full(len(characters), _OTHER, np.uint8)
        for char_class, class_pattern in {
            _LETTER: r"\p{L}+",
            _NUMBER: r"\p{N}+",
            _WHITE: r"\s+",
        }.items():
            for match in regex.finditer(class_pattern, characters):
                self._classes[match.start() : match.end()] = char_class
        for first, _, last in (
            code_range.partition("-") for code_range in NEWER_UNICODE_RANGES.split()
        ):
            self._classes[int(first, 16) : int(last or first, 16) + 1] = _OTHER

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        decoded = _decode_texts(texts)
        joined = "".join(decoded)
        text_offsets = lengths_to_offsets(list(map(len, decoded)))
        is_start = self._piece_starts(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_offsets
        )
        data = joined.encode()
        # Every byte starts a character except UTF-8 continuation bytes (10xxxxxx).
        is_boundary = np.append(np.frombuffer(data, np.uint8) >> 6 != 0b10, True)
        is_boundary[is_boundary.copy()] = is_start
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        pieces = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        return pieces, np.searchsorted(np.flatnonzero(is_start), text_offsets)

    def _piece_starts(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the characters that start a piece, plus an end-of-input sentinel."""
        char_classes = self._classes[code_points]
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word, and attach it to the word if it is a space.
        precedes_word = (
            (char_classes[:-1] == _WHITE)
            & (char_classes[1:] != _WHITE)
            & ~is_text_boundary[1:-1]
        )
        is_start[:-2] |= precedes_word
        is_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]
