"""White-space separated pieces of texts, and a bounded cache of the words in them.

Word-end tokenizers drop white space and never join text across it, so a document's
tokens are the tokens of its pieces in order. Many texts are cut at once; each distinct
piece among them is looked at once, and each distinct word is encoded once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Words kept before older ones make room; 200 to 350 bytes each. Every task makes its own
# cache, so that the memory is free again for later stages.
MAX_CACHED_WORDS = 250_000
# Longer words hardly ever come again.
CACHED_WORD_CHARS = 100
# Characters handled at once, and the slices that a huge text is cut into. Larger groups
# repeat fewer pieces and take more memory.
GROUP_CHARS = 1 << 24
SLICE_CHARS = 1 << 20
# Below this code point no text composes with its neighbours or lowers by context.
PLAIN_BELOW = "̀"


def word_pattern() -> regex.Pattern:
    """What the tokenizer file takes as one word of normalised text."""
    return regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


class PieceEncoder:
    """Encodes texts word by word into one or more columns of bytes.

    ``of_words`` gives the columns of each of several lower-case words, ``of_text`` those
    of a piece that only the tokenizer's own rules can divide: one with ``special`` in it,
    which starts every special token, or with characters that may combine. The columns of
    a text are those of its words, one after the other.
    """

    def __init__(
        self,
        of_words: Callable[[list[str]], Iterable[tuple[bytes, ...]]],
        of_text: Callable[[str], tuple[bytes, ...]],
        special: str,
        limit: int = MAX_CACHED_WORDS,
        group_chars: int = GROUP_CHARS,
    ):
        self.of_words, self.of_text, self.special = of_words, of_text, special
        self.limit, self.group_chars = limit, group_chars
        self.find_words = word_pattern().findall
        self.recent: dict[str, tuple[bytes, ...]] = {}
        self.older: dict[str, tuple[bytes, ...]] = {}

    def _learn(self, words: set[str]) -> None:
        """Have all of ``words`` in ``recent``; words not met for long are forgotten."""
        if len(self.recent) > self.limit:
            self.older = {w: found for w, found in self.recent.items() if len(w) <= CACHED_WORD_CHARS}
            self.recent = {}
        missing = words.difference(self.recent)
        self.recent.update({w: self.older[w] for w in missing if w in self.older})
        new = list(missing.difference(self.recent))
        self.recent.update(zip(new, self.of_words(new)))

    def _of_pieces(self, pieces: list[str]) -> list[tuple[bytes, ...]]:
        whole: dict[int, str] = {}  # most pieces are one word
        parts: dict[int, list[str]] = {}
        found: list[tuple[bytes, ...]] = [()] * len(pieces)
        for i, piece in enumerate(pieces):
            if self.special in piece or not (piece.isascii() or max(piece) < PLAIN_BELOW):
                found[i] = self.of_text(piece)
            elif (word := piece.lower()).isalpha():
                whole[i] = word
            else:
                parts[i] = self.find_words(word)
        self._learn({*whole.values(), *chain.from_iterable(parts.values())})
        known, nothing = self.recent, self.of_text("")
        for i, word in whole.items():
            found[i] = known[word]
        for i, words in parts.items():
            found[i] = tuple(map(b"".join, zip(*[known[w] for w in words]))) or nothing
        return found

    def _of_slices(self, slices: list[str]) -> Iterator[tuple[bytes, ...]]:
        split = pc.split_pattern(pa.array([s.replace("\n", " ") for s in slices], pa.string()), " ")
        coded = split.values.dictionary_encode()
        ends = split.offsets.to_numpy()
        columns = []
        for column in zip(*self._of_pieces(coded.dictionary.to_pylist())):
            # The results of all pieces in order lie side by side in one buffer.
            found = pa.array(column, pa.large_binary()).take(coded.indices)
            _, offsets, data = found.buffers()
            bounds = np.frombuffer(offsets, np.int64, len(found) + 1)[ends].tolist()
            view = memoryview(data or b"")
            columns.append([bytes(view[a:b]) for a, b in zip(bounds, bounds[1:])])
        return zip(*columns)

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """The place of each text with its columns, once for each slice of a huge text."""
        places, slices, size = [], [], 0
        for place, text in enumerate(texts):
            for part in text_slices(text):
                places.append(place)
                slices.append(part)
                size += len(part)
                if size >= self.group_chars:
                    yield from zip(places, self._of_slices(slices))
                    places, slices, size = [], [], 0
        if slices:
            yield from zip(places, self._of_slices(slices))


def text_slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """Cut a text at spaces into slices of about ``size`` characters."""
    begin = 0
    while len(text) - begin > size:
        end = text.find(" ", begin + size)
        if end < 0:
            break
        yield text[begin:end]
        begin = end + 1
    yield text[begin:] if begin else text
