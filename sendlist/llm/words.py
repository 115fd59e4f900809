"""Byte-level pre-tokenisation with a store of encoded pieces.

Byte-level BPE vocabularies encode each match of a split pattern on its own,
so texts are cut where every such pattern cuts, and each distinct piece is
encoded once per Python worker. The store keeps the ids of all pieces in one
array; known pieces are found by hash, without a Python object each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from sendlist.llm.byte_words import TextBytes

# The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A store that grows past this many pieces is emptied; that costs time, never results.
STORE_PIECES = 500_000
# Marks that often follow a word; the split pattern cuts between a letter or digit and them.
MARKS = ".,;:!?"
# Texts are encoded in groups of about this many bytes to bound memory.
GROUP_BYTES = 4_000_000
# White space before a space: RE2 has no Unicode \s, so the classes are named.
SPACE_RUN = r"[\s\p{Z}\x0b\x1c-\x1f\x{85}] "

Encoded = tuple[np.ndarray, np.ndarray]


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches ``flat[start : start + size]`` in a row."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


class PieceStore:
    """The ids of every piece met so far; ``encode`` gets new pieces and returns their ids in a row and their sizes.

    Pieces are looked up by hash and then compared.
    """

    def __init__(self, encode: Callable[[list[str]], Encoded]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        # Hashes in ascending order and the number of the piece of each.
        self._hashes, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def trim(self) -> None:
        if len(self._pieces) > STORE_PIECES:
            self._clear()

    def find(self, pieces: pa.Array) -> np.ndarray:
        """The number of each piece; new ones are encoded first. ``pieces`` may repeat."""
        coded = pieces.cast(pa.large_string()).dictionary_encode()
        return self._find(coded.dictionary)[coded.indices.to_numpy()]

    def _find(self, distinct: pa.Array) -> np.ndarray:
        hashes = TextBytes(distinct).hashes()
        numbers = np.full(len(distinct), -1)
        if len(self._pieces):
            at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
            hit = np.flatnonzero(self._hashes[at] == hashes)
            same = pc.equal(distinct.take(pa.array(hit)), self._pieces.take(pa.array(self._numbers[at[hit]])))
            hit = hit[same.to_numpy(zero_copy_only=False)]
            numbers[hit] = self._numbers[at[hit]]
        new = np.flatnonzero(numbers < 0)
        if len(new):
            numbers[new] = self._learn(distinct.take(pa.array(new)), hashes[new])
        return numbers

    def _learn(self, new: pa.Array, hashes: np.ndarray) -> np.ndarray:
        # A word and the marks after it are encoded apart, so the word is looked up without them.
        words = pc.utf8_rtrim(new, characters=MARKS)
        marked = np.flatnonzero(pc.and_(pc.not_equal(words, new), pc.match_substring_regex(words, r"[\p{L}\p{N}]$")).to_numpy(zero_copy_only=False))
        plain = np.delete(np.arange(len(new)), marked)
        ids, sizes = np.zeros(0, np.int32), np.zeros(len(new), np.int64)
        if len(marked):
            words = words.take(pa.array(marked))
            marks = pc.replace_substring_regex(new.take(pa.array(marked)), rf"(?s)^.*[^{MARKS}]", "")
            pair = np.stack([self.find(words), self.find(marks)], axis=1).ravel()
            ids = gather(self.ids, self.starts[pair], self.sizes[pair])
            sizes[marked] = self.sizes[pair].reshape(-1, 2).sum(axis=1)
        more, sizes[plain] = self._encode(new.take(pa.array(plain)).to_pylist())
        order = np.concatenate([marked, plain])
        starts = np.empty(len(new), dtype=np.int64)
        starts[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
        numbers = len(self._pieces) + np.arange(len(new))
        self._pieces = pa.concat_arrays([self._pieces, new])
        self.ids = np.concatenate([self.ids, ids, more])
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])
        by_hash = np.argsort(hashes)
        at = np.searchsorted(self._hashes, hashes[by_hash])
        self._hashes, self._numbers = np.insert(self._hashes, at, hashes[by_hash]), np.insert(self._numbers, at, numbers[by_hash])
        return numbers


class WordEncoder:
    """Encodes texts through ``encode``, which gets each new distinct piece once."""

    def __init__(self, encode: Callable[[list[str]], Encoded]):
        self._store = PieceStore(encode)
        self._split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, texts: pa.StringArray) -> Iterator[Encoded]:
        """Groups of consecutive texts: all their ids in a row, and each text's number of ids.

        Null texts have no ids.
        """
        return map(self._encode_group, self._groups(texts))

    def _groups(self, texts: pa.StringArray) -> Iterator[pa.StringArray]:
        groups = pc.cumulative_sum(pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())).to_numpy() // GROUP_BYTES
        for group in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(groups)) + 1):
            if len(group):
                yield pc.fill_null(texts.slice(group[0], len(group)), "")

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Each text's number of ids, without putting the ids together."""
        return np.concatenate([np.zeros(0, np.int64), *(self._count_group(group) for group in self._groups(texts))])

    def _count_group(self, texts: pa.StringArray) -> np.ndarray:
        pieces, firsts = self._number_pieces(texts)
        return np.add.reduceat(self._store.sizes[pieces], firsts)

    def _encode_group(self, texts: pa.StringArray) -> Encoded:
        pieces, firsts = self._number_pieces(texts)
        sizes = self._store.sizes[pieces]
        return gather(self._store.ids, self._store.starts[pieces], sizes), np.add.reduceat(sizes, firsts)

    def _number_pieces(self, texts: pa.StringArray) -> Encoded:
        """The numbers of the pieces of all texts in a row, and where each text starts; every text has a piece at least."""
        # No match of the pattern spans a single space that follows another
        # character than white space, so texts are split there first: the
        # stretches between spaces repeat and are looked up whole. Texts with
        # longer runs of white space are split by the pattern alone.
        self._store.trim()
        runs = pc.match_substring_regex(texts, SPACE_RUN)
        parts = pc.split_pattern(pc.if_else(runs, "", texts), " ")
        firsts = parts.offsets.to_numpy()[:-1] - parts.offsets[0].as_py()
        stretches = parts.flatten().dictionary_encode()
        after_space = self._store.find(pc.binary_join_element_wise(" ", stretches.dictionary, ""))
        pieces = after_space[stretches.indices.to_numpy()]
        pieces[firsts] = self._store.find(parts.flatten().take(pa.array(firsts)))
        split = np.flatnonzero(runs.to_numpy(zero_copy_only=False))
        if not len(split):
            return pieces, firsts
        words = [self._split(text) for text in texts.take(pa.array(split)).to_pylist()]
        more = np.array([len(w) for w in words])
        found = self._store.find(pa.array([w for own in words for w in own], pa.string()))
        # A text with runs stands as one empty piece so far; its words take that place.
        pieces = np.insert(np.delete(pieces, firsts[split]), np.repeat(firsts[split] - np.arange(len(split)), more), found)
        added = np.zeros(len(texts), dtype=np.int64)
        added[split] = more - 1
        return pieces, firsts + np.cumsum(added) - added
