"""Tokenize texts and extract word-shape features, such as "Xxx" for "Ann" and "ddd-dd" for "123-45".

A batch of texts has few distinct shapes, so words are dictionary-encoded and features are computed per shape.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Cue words that precede or appear within PII, mapped to their category.
CUES = {
    **dict.fromkeys(
        ["mr", "mrs", "ms", "dr", "prof", "herr", "frau", "mme", "sr", "sra"], "title"
    ),
    **dict.fromkeys(
        ["street", "road", "avenue", "lane", "boulevard", "drive", "ave", "rd"],
        "street",
    ),
    **dict.fromkeys(
        ["token", "password", "passwd", "secret", "api_key", "apikey", "bearer"],
        "secret",
    ),
    **dict.fromkeys(["at", "dot"], "spelled"),
}
CUE_SIGNS = ["", *CUES.values()]
# A word's core excludes surrounding punctuation, except for a "+" or "(" that starts a number.
CORE_PATTERN = re.compile(r"(?:[+(](?=d))?[Xxd](?:.*[Xxd])?")
REPEATED_CHAR_PATTERN = re.compile(r"(.)\1+")


def _get_char_shape(character: str) -> str:
    if character.isspace():
        return "\n" if character == "\n" else " "
    if character.isalpha():
        return "X" if character.isupper() else "x"
    if character.isdecimal():
        return "d"
    return character if character in string.punctuation else "~"


# Shape lookup table for the Basic Multilingual Plane. Higher code points are clipped to the last entry.
CHAR_SHAPES = np.frombuffer(
    "".join(_get_char_shape(chr(code_point)) for code_point in range(0x10000)).encode(),
    np.uint8,
)


class WordType(NamedTuple):
    """The tagger's representation of a word: its features and the offsets of its core within the word."""

    features: tuple[str, ...]
    core_start: int
    core_end: int


EDGE = WordType(("edge",), 0, 0)


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts. Offsets are in code points over the concatenated, newline-terminated texts."""

    types: list[WordType]
    type_of: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    line_lengths: np.ndarray
    text_starts: np.ndarray

    def neighbours(self, offset: int) -> np.ndarray:
        """Return the type id at `offset` words from each word, or the id of `EDGE` if that falls outside the line."""
        shifted = np.roll(self.type_of, -offset)
        line_ends = self.line_lengths.cumsum()
        for distance in range(abs(offset)):
            boundary_indices = (
                line_ends - 1 - distance
                if offset > 0
                else line_ends - self.line_lengths + distance
            )
            shifted[boundary_indices[self.line_lengths > distance]] = (
                len(self.types) - 1
            )
        return shifted


def split_words(texts: Sequence[str]) -> TokenizedTexts:
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    shapes = CHAR_SHAPES.take(code_points, mode="clip")
    starts = np.flatnonzero(
        np.diff((shapes > ord(" ")).view(np.int8), prepend=np.int8(0)) == 1
    )
    offsets = pa.py_buffer(np.append(starts, len(code_points)))

    def slice_words(characters: np.ndarray) -> pa.Array:
        return pa.LargeStringArray.from_buffers(
            len(starts), offsets, pa.py_buffer(characters)
        )

    encoded_shapes = slice_words(shapes).dictionary_encode()
    trimmed_words = pc.ascii_trim(
        slice_words(code_points.clip(max=127).astype(np.uint8)),
        string.punctuation + string.whitespace,
    )
    cue_ids = (
        pc.index_in(pc.ascii_lower(trimmed_words), pa.array(CUES, pa.large_string()))
        .fill_null(-1)
        .to_numpy()
        + 1
    )
    encoded_types = pa.array(
        encoded_shapes.indices.to_numpy().astype(np.int64) * len(CUE_SIGNS) + cue_ids
    ).dictionary_encode()

    unique_shapes = encoded_shapes.dictionary.to_pylist()
    shape_cue_pairs = (
        divmod(code, len(CUE_SIGNS)) for code in encoded_types.dictionary.to_pylist()
    )
    types = [
        *(
            _build_word_type(unique_shapes[shape_id].rstrip(), CUE_SIGNS[cue_id])
            for shape_id, cue_id in shape_cue_pairs
        ),
        EDGE,
    ]
    type_ids = encoded_types.indices.to_numpy()
    core_starts, core_ends = np.array([word_type[1:] for word_type in types]).T
    line_lengths = np.diff(
        starts.searchsorted(np.flatnonzero(shapes == ord("\n"))), prepend=0
    )
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return TokenizedTexts(
        types,
        type_ids,
        starts + core_starts[type_ids],
        starts + core_ends[type_ids],
        line_lengths[line_lengths > 0],
        text_starts,
    )


def _build_word_type(shape: str, cue: str) -> WordType:
    core_match = CORE_PATTERN.search(shape)
    if not core_match:
        return WordType(("no_core", f"mark={shape[0]}"), 0, len(shape))
    core = core_match[0]
    prefix = shape[: core_match.start()]
    suffix = shape[core_match.end() :]
    short_shape = REPEATED_CHAR_PATTERN.sub(r"\1", core)
    numeric_shape = re.sub(r"[Xx]+", "a", core)
    features = [
        "word",
        f"brief={short_shape}",
        f"numeric={numeric_shape}",
        f"length={len(core).bit_length()}",
        f"digits={min(core.count('d'), 20)}",
        f"alternations={(numeric_shape.count('ad') + numeric_shape.count('da')).bit_length()}",
        f"head={prefix[-1:]}",
        f"tail={suffix[:1]}",
        *(f"has={character}" for character in sorted(set(short_shape))),
        *([f"cue={cue}", f"cue={cue},{prefix[-1:]}{short_shape}"] if cue else []),
    ]
    return WordType(tuple(features), *core_match.span())
