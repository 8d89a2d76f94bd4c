"""Byte-level BPE with separate pre-tokenization and merge steps, so merges run once per distinct pre-token."""

import codecs
import json
import os
import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tagscope.llm.merges import MergeTable

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Unicode White_Space characters, and the emoji blocks, which contain no letters or numbers.
_WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_EMOJI_RANGE = "\U0001f300-\U0001faff"
# A pre-token never spans a transition from non-whitespace to whitespace, so it is safe to split there.
_BLOCK_BOUNDARY_PATTERN = re.compile(f"[^{_WHITESPACE_CHARS}](?=[{_WHITESPACE_CHARS}])")
_BLOCK_CHARS = 16_384
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


def _build_byte_alphabet() -> str:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    fallback_code_points = iter(range(256, 512))
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        )
        for byte in range(256)
    )


def _build_character_class(category: str) -> str:
    """Return regex ranges for the characters below U+10000 whose Unicode category starts with ``category``."""
    runs = groupby(
        map(chr, range(0x10000)),
        lambda character: unicodedata.category(character).startswith(category),
    )
    return "".join(
        f"{run[0]}-{run[-1]}"
        for run in (list(run) for in_category, run in runs if in_category)
    )


def split_text_blocks(text: str) -> Iterator[str]:
    """Split a text into short blocks at pre-token boundaries."""
    start = 0
    while start < len(text):
        boundary = _BLOCK_BOUNDARY_PATTERN.search(text, start + _BLOCK_CHARS)
        end = boundary.end() if boundary else len(text)
        yield text[start:end]
        start = end


class BytePairTokenizer:
    """A tokenizer loaded from a ``tokenizers`` JSON file. It embeds the content, so executors don't need the file.

    The path defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. Only plain
    byte-level BPE is accepted, because its pre-tokens can be encoded independently.
    """

    def __init__(self, path: str | None = None):
        file = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        self._definition = file.read_text(encoding="utf-8")
        config = json.loads(self._definition)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.size: int = 1 + max(
            [*config["model"]["vocab"].values(), *self.special_ids.values()]
        )
        special_pattern = "|".join(
            map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        self._special = re.compile(f"({special_pattern or '(?!)'})")
        letters = _build_character_class("L")
        numbers = _build_character_class("N")
        self._pre_token = re.compile(
            f" ?[{letters}]+|'(?:{'|'.join(_CONTRACTIONS)})| ?[{numbers}]+| ?[^{_WHITESPACE_CHARS}{letters}{numbers}]+"
            f"|[{_WHITESPACE_CHARS}]+(?![^{_WHITESPACE_CHARS}])|[{_WHITESPACE_CHARS}]+"
        )
        self._unfamiliar = re.compile(
            f"[{_build_character_class('Cn')}\U00010000-\U0010ffff](?<![{_EMOJI_RANGE}])"
        )
        self._alphabet = _build_byte_alphabet()
        # The last entry covers all code points from U+10000 upward.
        self._kinds = np.full(0x10001, _OTHER, np.uint8)
        characters = "".join(map(chr, range(0x10000)))
        for char_type, char_ranges in (
            (_LETTER, letters),
            (_NUMBER, numbers),
            (_WHITE, _WHITESPACE_CHARS),
        ):
            for run in re.finditer(f"[{char_ranges}]+", characters):
                self._kinds[run.start() : run.end()] = char_type

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def pre_tokens(self, text: str, match_special: bool) -> Iterator[list[str]]:
        """Yield a text's pre-tokens block by block. With ``match_special``, each special token is one pre-token."""
        for index, part in enumerate(
            self._special.split(text) if match_special else [text]
        ):
            if index % 2:
                yield [part]
            else:
                yield from map(self._split, split_text_blocks(part))

    def split_blocks(self, blocks: Sequence[str]) -> pa.LargeListArray:
        """Pre-tokenize a batch of ordinary text blocks without creating a Python object per pre-token."""
        text = "".join(blocks)
        block_offsets = np.cumsum([0, *map(len, blocks)])
        is_start = self._beginnings(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), block_offsets
        )
        for block, block_start in zip(blocks, block_offsets.tolist()):
            if not block.isascii() and self._unfamiliar.search(block):
                is_start[block_start : block_start + len(block)] = False
                is_start[
                    [
                        block_start + start
                        for _, (
                            start,
                            _,
                        ) in self._library.pre_tokenizer.pre_tokenize_str(block)
                    ]
                ] = True
        encoded = text.encode()
        starts = np.flatnonzero(is_start)
        is_char_start = np.append(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80, True)
        byte_offsets = np.flatnonzero(is_char_start)[starts]
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(encoded)
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(starts, block_offsets), pre_tokens
        )

    def _beginnings(
        self, code_points: np.ndarray, block_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the code points that start a pre-token, plus a final True entry for the end of the text."""
        char_types = self._kinds.take(code_points, mode="clip")
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[block_offsets] = True
        # The last whitespace character before a word is split from its run. A plain space becomes the word's prefix.
        is_last_whitespace = (
            (char_types[:-1] == _WHITE)
            & (char_types[1:] != _WHITE)
            & ~is_boundary[1:-1]
        )
        is_start = is_boundary.copy()
        is_start[1:-1] |= (char_types[:-1] != char_types[1:]) & (
            code_points[:-1] != ord(" ")
        )
        is_start[:-2] |= is_last_whitespace
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                positions = positions[~is_boundary[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            is_start[positions + 1], is_start[positions + len(suffix) + 1] = False, True
        return is_start

    def _split(self, block: str) -> list[str]:
        """Pre-tokenize a block with Python's regex engine, which is several times faster than the library.

        Blocks with rare characters fall back to the library, which may classify them differently.
        """
        if block.isascii() or not self._unfamiliar.search(block):
            return self._pre_token.findall(block)
        return [
            block[start:end]
            for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(block)
        ]

    @cached_property
    def _merge(self):
        return self._library.model.tokenize

    def _pieces(self, pre_token: str) -> list:
        return self._merge(
            codecs.charmap_decode(pre_token.encode(), "strict", self._alphabet)[0]
        )

    def count_pieces(self, pre_token: str) -> int:
        return 1 if pre_token in self.special_ids else len(self._pieces(pre_token))

    def ids(self, pre_token: str) -> list[int]:
        """Return the token ids of a pre-token, treating it as ordinary text."""
        return [piece.id for piece in self._pieces(pre_token)]

    def merge_table(self) -> MergeTable:
        """Build a ``MergeTable``, the batch equivalent of ``ids``, from the model as parsed by the library."""
        model = json.loads(Tokenizer.from_str(self._definition).to_str())["model"]
        return MergeTable(model, self._alphabet, self.ids)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or model.get("dropout")
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
