"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

Merges are applied by rank. How far text to the right can still change a token is
bounded by the merge list itself: a merge is undone only by an earlier merge that takes
its right edge away, that one only by a still earlier merge, and so on. The longest such
chain is the *sufficient lookahead*. A long word is therefore encoded in windows: every
token that ends further than the lookahead from the window's end is final and can be
emitted, and encoding goes on behind it in constant memory.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, worker_object
from .word_pieces import PLAIN_BELOW, PieceEncoder, word_pattern

WORD_END = "</w>"
NEVER = 1 << 60
# Ids and text of a group take several times its size, so groups are small.
GROUP_CHARS = 1 << 20
# Each worker process keeps as many words, up to twice this number for a short time, at 250 to 300 bytes.
CACHED_WORDS = 120_000


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the others take the code
    points from 256 on, in order.
    """
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    table = {byte: chr(byte) for byte in visible}
    hidden = (byte for byte in range(256) if byte not in table)
    return table | {byte: chr(256 + place) for place, byte in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Characters behind a token that can still change it, at most.

    ``reach[t]`` is how far right the merges seen so far, which take ``t`` as their
    left part, depend on the text. A merge can lose its right part's edge only to an
    earlier merge that starts with a token on that edge.
    """
    parts: dict[str, tuple[str, str]] = {}
    reach: dict[str, int] = {}

    def edge(token: str) -> Iterator[str]:
        yield token
        while token in parts:
            token = parts[token][1]
            yield token

    def width(token: str) -> int:
        return len(token.removesuffix(WORD_END))

    for left, right in merges:
        depends = max((reach.get(token, 0) for token in edge(right)), default=0)
        reach[left] = max(reach.get(left, 0), width(right) + depends)
        parts.setdefault(left + right, (left, right))
    # One more character tells whether the word ends here.
    return 1 + max((max(reach.get(t, 0) for t in edge(token)) for token in [*parts, *reach]), default=0)


# From this length on a heap finds the next merge faster than a scan.
SHORT_WORD = 50
# Characters of a long word whose tokens are settled at once, besides the lookahead.
WINDOW_CHARS = 4096


class BytePairEncoder:
    """Encodes text with the vocabulary, merges and text rules of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END:
            raise ValueError(f"a byte-pair vocabulary with the word end {WORD_END} is needed")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.ranks = {pair: rank for rank, pair in reversed(list(enumerate(merges)))}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {number: token for token, number in (self.ids | self.special).items()}
        self.lookahead = sufficient_lookahead(merges)
        self.longest = max(map(len, self.ids))
        # Only the text rules (normalising, splitting into words) of the library are used,
        # so it need not hold the vocabulary a second time.
        no_tokens = {"added_tokens": [], "post_processor": None, "model": {"type": "BPE", "vocab": {}, "merges": []}}
        self.rules = Tokenizer.from_str(json.dumps(spec | no_tokens))
        self.alphabet = byte_alphabet()
        self.bytes_of = {char: byte for byte, char in self.alphabet.items()}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.words = word_pattern()

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply all merges to ``symbols``, lowest rank first and leftmost among equals."""
        if len(symbols) > SHORT_WORD:
            return self._merged_long(symbols)
        rank_of = self.ranks.get
        found = [rank_of(pair, NEVER) for pair in zip(symbols, symbols[1:])]
        while found:
            best = min(found)
            if best == NEVER:
                break
            i = found.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del found[i]
            if i:
                found[i - 1] = rank_of((symbols[i - 1], symbols[i]), NEVER)
            if i < len(found):
                found[i] = rank_of((symbols[i], symbols[i + 1]), NEVER)
        return symbols

    def _merged_long(self, symbols: list[str]) -> list[str]:
        """``merged`` with a heap of the possible merges, for words that are long to scan."""
        rank_of = self.ranks.get
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        waiting = [(rank, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of((a, b))) is not None]
        heapify(waiting)
        while waiting:
            _, i, left, right = heappop(waiting)
            j = after[i]
            # An earlier merge may have changed either side.
            if symbols[i] != left or j == len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j] = left + right, ""
            after[i] = after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            for at in (before[i], i):
                if at >= 0 and after[at] < len(symbols):
                    a, b = symbols[at], symbols[after[at]]
                    if (rank := rank_of((a, b))) is not None:
                        heappush(waiting, (rank, at, a, b))
        return [s for s in symbols if s]

    def stream_word(self, word: str, window: int = 0) -> Iterator[int]:
        """Ids of one word in byte characters, emitted as soon as they are final."""
        window = max(window or self.lookahead + WINDOW_CHARS, self.lookahead + self.longest + 1)
        begin = 0
        while len(word) - begin > window:
            end = 0
            for token in self.merged(list(word[begin : begin + window])):
                if end + len(token) > window - self.lookahead:
                    break
                end += len(token)
                if token in self.ids:
                    yield self.ids[token]
            begin += end
        rest = list(word[begin:])
        rest[-1] += WORD_END
        for token in self.merged(rest):
            if token in self.ids:
                yield self.ids[token]

    def in_bytes(self, word: str) -> str:
        """A word with each of its bytes as the character that stands for it."""
        return word if word.isascii() and word.isalnum() else "".join(map(self.alphabet.__getitem__, word.encode()))

    def words_of(self, text: str) -> Iterator[str]:
        """Words in byte characters, split and normalised by the tokenizer file's rules."""
        if not text or max(text) < PLAIN_BELOW:
            for word in self.words.findall(text.lower()):
                yield self.in_bytes(word)
        else:
            for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text)):
                yield word

    def stream(self, text: str) -> Iterator[int]:
        """Ids of a text; strings of special tokens give their own id."""
        begin = 0
        for match in self.special_pattern.finditer(text):
            for word in self.words_of(text[begin : match.start()]):
                yield from self.stream_word(word)
            yield self.special[match[0]]
            begin = match.end()
        for word in self.words_of(text[begin:] if begin else text):
            yield from self.stream_word(word)


class TokenText:
    """Decoder state machine: takes ids one by one and returns the text they add.

    ``readable`` turns the bytes back into text: bytes of an unfinished character wait
    for the next token, word ends become spaces, and bytes that are no text become the
    replacement character. Otherwise the tokens themselves are set apart by spaces, which
    is what a tokenizer file without a decoder section prescribes.
    """

    def __init__(self, encoder: BytePairEncoder, readable: bool = False):
        self.names = encoder.names
        self.special = encoder.special
        self.readable = readable
        self.started = False
        self.bytes_of = encoder.bytes_of
        self.pending = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, number: int) -> str:
        name = self.names.get(number)
        if name is None:
            return ""
        if not self.readable:
            text = f" {name}" if self.started else name
            self.started = True
            return text
        if name in self.special:
            return self.pending.decode(b"", True) + name
        ends = name.endswith(WORD_END)
        data = bytes(self.bytes_of[c] for c in name.removesuffix(WORD_END))
        return self.pending.decode(data) + (" " if ends and not self.pending.getstate()[0] else "")

    def finish(self) -> str:
        return self.pending.decode(b"", True) if self.readable else ""


def decode(encoder: BytePairEncoder, ids: Iterable[int], readable: bool = False) -> str:
    """The text of all ``ids``."""
    state = TokenText(encoder, readable)
    return "".join([state.feed(number) for number in ids]) + state.finish()


def _piece_encoder(encoder: BytePairEncoder) -> PieceEncoder:
    """Words as their decimal ids and the text these decode to, a space behind each token."""

    def written(ids: list[int]) -> tuple[bytes, bytes]:
        # The decoder works from the ids alone.
        return ("".join([f"{number} " for number in ids]).encode(), f"{decode(encoder, ids)} ".encode()) if ids else (b"", b"")

    def of_words(words: list[str]) -> Iterator[tuple[bytes, bytes]]:
        return (written(list(encoder.stream_word(encoder.in_bytes(word)))) for word in words)

    def of_text(text: str) -> tuple[bytes, bytes]:
        return written(list(encoder.stream(text)))

    return PieceEncoder(of_words, of_text, os.path.commonprefix(list(encoder.special)), CACHED_WORDS, GROUP_CHARS)


def encode_and_decode(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text and decode its ids again; one row per row of ``docs``.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one
    space) and ``decoded_sha256`` (of the decoded text in UTF-8). A null text counts as
    empty and has no tokens. Texts of any length are handled slice by slice.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kept_as = "byte_pairs_" + hashlib.sha256(tokenizer_json.encode()).hexdigest()
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _piece_encoder(worker_object(kept_as, lambda: BytePairEncoder(shared.value)))
        for batch in batches:
            counts, id_digests, text_digests = [], [], []
            for _, parts in groupby(pieces.encode(v.as_py() for v in batch.column("text")), itemgetter(0)):
                ids, text, count = hashlib.sha256(), hashlib.sha256(), 0
                for _, (numbers, words) in parts:
                    if numbers:
                        glue = b" " if count else b""
                        ids.update(glue + numbers[:-1])
                        text.update(glue + words[:-1])
                        count += numbers.count(b" ")
                counts.append(count)
                id_digests.append(ids.hexdigest())
                text_digests.append(text.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file ``name`` of ``folder``, by default the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as handle:
        return handle.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return encode_and_decode(read_table(spark, folder, "documents"), read_tokenizer())
