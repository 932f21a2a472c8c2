"""Align the tokens of two tokenizers over the bytes of each text.

Wherever tokens of both end at the same byte, a group of tokens closes. A stretch of
bytes yields a fragment: the open tokens before its first such place, the closed groups,
and the open tokens after its last one. Fragments of neighbouring stretches compose, and
the order in which neighbours are composed does not matter. So a very long text is cut
into byte ranges that separate tasks tokenize, and its fragments are composed in a tree.

Neither tokenizer joins text across a single space between two words. A stretch of text
between two such spaces therefore always gives the same tokens, and is looked at once.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sizing import materialize
from ..session import new_work_dir
from .common import read_table

# A place that no token reaches over: a space between two characters that are not white space.
BREAK = re.compile(r"(?<=\S) (?=\S)")
RANGE_BYTES = 1 << 16
FRAGMENTS_AT_ONCE = 8
# Texts whose results are held as columns at once.
ROWS_AT_ONCE = 500
# Some 50 bytes of memory for each; then the cache starts anew.
MAX_CACHED_CHARS = 1_500_000
# The tokenizers' own results take some kilobytes for each stretch.
STRETCHES_AT_ONCE = 4096
TOKENS = "n_a bigint, n_b bigint, n_groups bigint, pairs array<bigint>, pair_links array<int>, groups_sha256 string"


class Tokens(NamedTuple):
    """Token ids of some bytes and the byte that each token ends before."""

    ids: tuple[int, ...]
    ends: tuple[int, ...]


@dataclass(frozen=True)
class Fragment:
    """What a stretch of bytes adds to the alignment of a text.

    ``head`` and ``tail`` hold the ids of both tokenizers before the first and after the
    last place where both end; without such a place all ids are in ``head``.
    """

    closes: bool = False
    head: tuple[tuple[int, ...], tuple[int, ...]] = ((), ())
    groups: tuple[str, ...] = ()
    pairs: bytes = b""
    tail: tuple[tuple[int, ...], tuple[int, ...]] = ((), ())
    n_a: int = 0
    n_b: int = 0
    valid: bool = True

    def __add__(self, other: "Fragment") -> "Fragment":
        sizes = {"n_a": self.n_a + other.n_a, "n_b": self.n_b + other.n_b, "valid": self.valid and other.valid}
        if not self.closes:
            return Fragment(other.closes, _joined(self.head, other.head), other.groups, other.pairs, other.tail, **sizes)
        middle = _joined(self.tail, other.head)
        if not other.closes:
            return Fragment(True, self.head, self.groups, self.pairs, middle, **sizes)
        groups, pairs = ((), b"") if middle == ((), ()) else ((group_text(*middle),), pair_code(*middle))
        return Fragment(
            True, self.head, self.groups + groups + other.groups, self.pairs + pairs + other.pairs, other.tail, **sizes
        )


# A text begins at a place where both tokenizers stand.
START = Fragment(closes=True)


def _joined(left: tuple, right: tuple) -> tuple:
    return (left[0] + right[0], left[1] + right[1])


def group_text(a: Sequence[int], b: Sequence[int]) -> str:
    return f"{','.join(map(str, a))}|{','.join(map(str, b))}"


def pair_code(a: Sequence[int], b: Sequence[int]) -> bytes:
    """The two tokens of a group that end together, as one number of eight bytes."""
    return (a[-1] << 32 | b[-1]).to_bytes(8, "little")


def fragment(a: Tokens, b: Tokens, begin: int, end: int) -> Fragment:
    """The fragment of the tokens that end after byte ``begin`` and up to byte ``end``."""
    ids = ([i for i, e in zip(a.ids, a.ends) if begin < e <= end], [i for i, e in zip(b.ids, b.ends) if begin < e <= end])
    ends = ([e for e in a.ends if begin < e <= end], [e for e in b.ends if begin < e <= end])
    sizes = {"n_a": len(ids[0]), "n_b": len(ids[1])}
    closing = sorted(set(ends[0]) & set(ends[1]))
    if not closing:
        return Fragment(head=(tuple(ids[0]), tuple(ids[1])), **sizes)
    parts, i, j = [], 0, 0
    for at in closing:
        last_a, last_b = ends[0].index(at, i) + 1, ends[1].index(at, j) + 1
        parts.append((tuple(ids[0][i:last_a]), tuple(ids[1][j:last_b])))
        i, j = last_a, last_b
    return Fragment(
        True,
        parts[0],
        tuple(group_text(*p) for p in parts[1:]),
        b"".join(pair_code(*p) for p in parts[1:]),
        (tuple(ids[0][i:]), tuple(ids[1][j:])),
        **sizes,
    )


class Aligner:
    """Tokenizes stretches of text with both tokenizers and aligns the tokens."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.a = Tokenizer.from_str(byte_level_json)
        self.a.encode_special_tokens = True
        # Byte-level tokens write every byte as one character.
        plain = {c: ord(c) for c in ByteLevel.alphabet() if ord(c) < 256}
        others = sorted(set(ByteLevel.alphabet()).difference(plain))
        to_byte = plain | dict(zip(others, sorted(set(range(256)).difference(plain.values()))))
        self.a_bytes = {
            i: bytes(map(to_byte.__getitem__, t)) if set(t) <= to_byte.keys() else t.encode()
            for t, i in self.a.get_vocab().items()
        }
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the piece model joins text across spaces")
        self.b_bytes = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_sizes = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_sizes[list(self.a_bytes)] = list(map(len, self.a_bytes.values()))
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.known: dict[str, tuple] = {}
        self.cached_chars = 0

    def _tokens(self, stretches: list[str]) -> Iterator[tuple[int, Tokens, Tokens, bool]]:
        """Tokens of each stretch with a space before it; false where they do not give its bytes."""
        of_a = self.a.encode_batch_fast([f" {s}" for s in stretches], add_special_tokens=False)
        of_b = self.b.encode(stretches, num_threads=1)
        for text, a, b in zip(stretches, of_a, of_b):
            data, found = f" {text}".encode(), []
            right = True
            for ids, names in ((a.ids, self.a_bytes), (b, self.b_bytes)):
                parts = [names[i] for i in ids]
                right = right and b"".join(parts) == data
                found.append(Tokens(tuple(ids), tuple(np.cumsum([*map(len, parts)]).tolist())))
            yield len(data), found[0], found[1], right

    def of_range(self, text: str, begin: int, end: int) -> Fragment:
        """The fragment of bytes ``begin`` to ``end`` of ``text``, a space before it counted."""
        stretches = BREAK.split(text)
        sizes = [len(s.encode()) + 1 for s in stretches]
        # Only the first and the last stretch can reach over the range.
        edges = {0: 0, len(stretches) - 1: sum(sizes[:-1])}
        parts = []
        for (i, at), (_, a, b, right) in zip(edges.items(), self._tokens([stretches[i] for i in edges])):
            parts.append(fragment(a, b, begin - at, end - at) if right else Fragment(valid=False))
        if len(stretches) > 2:
            self.learn(set(stretches[1:-1]))
            groups, pairs, n_a, n_b = self.of_whole(stretches[1:-1])
            parts.insert(1, Fragment(True, groups=(groups,), pairs=pairs, n_a=n_a, n_b=n_b, valid=n_b > 0))
        return composed(parts)

    def learn(self, stretches: set[str]) -> None:
        """Have groups, links and token counts of all ``stretches`` in ``known``."""
        if self.cached_chars > MAX_CACHED_CHARS:
            self.known, self.cached_chars = {}, 0
        # Stretches with white space at an end come last, so that few of them are looked at with others.
        new = sorted(stretches.difference(self.known), key=lambda s: s != s.strip())
        self.cached_chars += sum(map(len, new))
        for begin in range(0, len(new), STRETCHES_AT_ONCE):
            part = new[begin : begin + STRETCHES_AT_ONCE]
            self.known.update(zip(part, self._whole(part)))

    def _byte_level_ids(self, stretches: list[str], data: list[bytes]) -> list[list[int]]:
        """Ids of the byte-level tokenizer for each stretch, of all stretches as one text where it parts them alike.

        White space at an end of a stretch could join that of the next.
        """
        if all(s and not s[0].isspace() and not s[-1].isspace() for s in stretches):
            ids = [i for e in self.a.encode_batch_fast([b"".join(data).decode()], add_special_tokens=False) for i in e.ids]
            ends, last = np.cumsum(self.a_sizes[ids]), np.cumsum(list(map(len, data)))
            if len(ends) and ends[-1] == last[-1]:
                until = np.searchsorted(ends, last)
                if np.array_equal(ends[until], last):
                    bounds = [0, *(until + 1).tolist()]
                    return [ids[i:j] for i, j in zip(bounds, bounds[1:])]
        return [e.ids for e in self.a.encode_batch_fast([f" {s}" for s in stretches], add_special_tokens=False)]

    def _whole(self, stretches: list[str]) -> list[tuple[str, bytes, int, int]]:
        """Groups, links and token counts of each stretch, of all stretches at once."""
        data = [f" {s}".encode() for s in stretches]
        of_a = self._byte_level_ids(stretches, data)
        of_b = self.b.encode(stretches, num_threads=1)
        right = [
            b"".join([self.a_bytes[i] for i in a]) == d == b"".join([self.b_bytes[i] for i in b])
            for a, b, d in zip(of_a, of_b, data)
        ]
        if not all(right):
            found = iter(self._whole([s for s, r in zip(stretches, right) if r]))
            return [next(found) if r else ("", b"", 0, -1) for r in right]
        if not stretches:
            return []
        # The stretches stand one behind the other, and both tokenizers end at the end of each.
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (of_a, of_b))
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        closing = np.intersect1d(ends_a, ends_b, assume_unique=True)
        until_a, until_b = np.searchsorted(ends_a, closing) + 1, np.searchsorted(ends_b, closing) + 1
        pairs = (a[until_a - 1] << 32 | b[until_b - 1]).tobytes()
        # Tokens as they are written: those of a group's first tokenizer, then those of its second.
        before_b = np.concatenate([[0], until_b[:-1]])
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.repeat(before_b, np.diff(until_a, prepend=0))] = a
        written[np.arange(len(b)) + np.repeat(until_a, np.diff(until_b, prepend=0))] = b
        behind = np.full(len(written), ",", object)
        behind[until_a + before_b - 1] = "|"
        behind[until_a + until_b - 1] = ";"
        tokens = list(map(str.__add__, map(str, written.tolist()), behind.tolist()))
        groups = np.searchsorted(closing, np.cumsum(list(map(len, data)))) + 1
        places = np.concatenate([[0], (until_a + until_b)[groups - 1]]).tolist()
        found, first = [], 0
        for i, last in enumerate(groups.tolist()):
            text = "".join(tokens[places[i] : places[i + 1]])[:-1]
            found.append((text, pairs[8 * first : 8 * last], len(of_a[i]), len(of_b[i])))
            first = last
        return found

    def of_whole(self, stretches: list[str]) -> tuple[str, bytes, int, int]:
        """Groups, links and token counts of neighbouring known stretches; no tokens if one's do not give its bytes.

        Every stretch starts and ends where both tokenizers do, so its groups stay as they are.
        """
        groups, pairs, n_a, n_b = zip(*map(self.known.__getitem__, stretches))
        return (";".join(groups), b"".join(pairs), sum(n_a), sum(n_b)) if min(n_b) > 0 else ("", b"", 0, 0)

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """The columns ``TOKENS`` of whole texts."""
        split = [BREAK.split(t) if t else [] for t in texts]
        self.learn({s for stretches in split for s in stretches})
        for stretches in split:
            found = self.of_whole(stretches) if stretches else None
            yield digest(*found) if found and found[3] else no_tokens()


def composed(fragments: Sequence[Fragment]) -> Fragment:
    """Neighbouring fragments as one, composed in a tree."""
    parts = list(fragments)
    while len(parts) > 1:
        parts = [reduce(Fragment.__add__, parts[i : i + 2]) for i in range(0, len(parts), 2)]
    return parts[0] if parts else Fragment()


def digest(groups: str, pairs: bytes, n_a: int, n_b: int) -> tuple:
    codes, links = np.unique(np.frombuffer(pairs, np.int64), return_counts=True)
    return n_a, n_b, len(pairs) // 8, codes, links.astype(np.int32), hashlib.sha256(groups.encode()).hexdigest()


def no_tokens() -> tuple:
    return 0, 0, 0, np.empty(0, np.int64), np.empty(0, np.int32), ""


def byte_ranges(text: str, size: int = RANGE_BYTES) -> Iterator[tuple[str, int, int]]:
    """Cut a text with a space before it into byte ranges, each with the stretches it touches.

    Range ends fall anywhere in a stretch, but a stretch longer than a range is not cut.
    """
    stretches = BREAK.split(text)
    ends = np.cumsum([len(s.encode()) + 1 for s in stretches])
    starts = np.concatenate([[0], ends[:-1]])
    begin = 0
    while begin < ends[-1]:
        end = min(begin + size, int(ends[-1]))
        last = int(np.searchsorted(ends, end))
        if ends[last] - starts[last] > size:
            end = int(ends[last])
        first = int(np.searchsorted(ends, begin, side="right"))
        yield " ".join(stretches[first : last + 1]), begin - int(starts[first]), end - int(starts[first])
        begin = end


def _columns(rows: list[tuple]) -> list[pa.Array]:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.string()]
    return [pa.array(column, t) for column, t in zip(zip(*rows) if rows else [[]] * 6, types)]


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level and the piece tokenizer file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def _aligned_short(docs: DataFrame, make: Callable[[], Aligner]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = make()
        for batch in batches:
            for begin in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(begin, ROWS_AT_ONCE)
                found = list(aligner.align(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column("id"), *_columns(found)], names=["id", *[c.split()[0] for c in TOKENS.split(", ")]])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, {TOKENS}")


def _aligned_long(docs: DataFrame, make: Callable[[], Aligner], range_bytes: int) -> DataFrame:
    """Align texts range by range in separate tasks and compose their fragments level by level."""
    spark = docs.sparkSession
    id_type = docs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for place, (text, begin, end) in enumerate(byte_ranges(row["text"], range_bytes)):
                    yield pa.RecordBatch.from_pylist(
                        [{"document": row["document"], "place": place, "text": text, "begin": begin, "until": end}],
                        pa.schema([("document", pa.int64()), ("place", pa.int64()), ("text", pa.string()), ("begin", pa.int64()), ("until", pa.int64())]),
                    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = make()
        for batch in batches:
            for row in batch.to_pylist():
                found = aligner.of_range(row["text"], row["begin"], row["until"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["document"]], pa.int64()), pa.array([row["place"]], pa.int64()), pa.array([pickle_fields(found)], pa.binary())],
                    names=["document", "place", "fragment"],
                )

    def compose(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [read_fields(f) for f in rows.sort_values("place")["fragment"]]
        return pd.DataFrame(
            {"document": rows["document"].iloc[:1], "place": rows["place"].iloc[:1] // FRAGMENTS_AT_ONCE, "fragment": [pickle_fields(composed(parts))]}
        )

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        whole = START + composed([read_fields(f) for f in rows.sort_values("place")["fragment"]])
        found = digest(";".join(whole.groups), whole.pairs, whole.n_a, whole.n_b) if whole.valid else no_tokens()
        return pd.DataFrame([(rows["document"].iloc[0], *found)], columns=["document", *[c.split()[0] for c in TOKENS.split(", ")]])

    # Rows are numbered and stored once, so that a repeated task finds the same numbers.
    numbered = materialize(docs.withColumn("document", F.monotonically_increasing_id()))
    ranges = materialize(
        numbered.select("document", "text").mapInArrow(cut, "document bigint, place bigint, text string, begin bigint, until bigint")
    )
    longest = ranges.agg(F.max("place")).first()[0]
    if longest is None:
        return spark.createDataFrame([], f"id {id_type}, {TOKENS}")
    schema = "document bigint, place bigint, fragment binary"
    parts = materialize(ranges.repartition("document", "place").mapInArrow(align, schema))
    while longest >= FRAGMENTS_AT_ONCE:
        parts = (
            parts.withColumn("part", F.floor(F.col("place") / FRAGMENTS_AT_ONCE)).groupBy("document", "part").applyInPandas(compose, schema)
        )
        longest //= FRAGMENTS_AT_ONCE
    whole = parts.groupBy("document").applyInPandas(finish, f"document bigint, {TOKENS}")
    return whole.join(numbered.select("document", "id"), "document").select("id", *[c.split()[0] for c in TOKENS.split(", ")])


def pickle_fields(f: Fragment) -> bytes:
    return pickle.dumps((f.closes, f.head, f.groups, f.pairs, f.tail, f.n_a, f.n_b, f.valid))


def read_fields(data: bytes) -> Fragment:
    return Fragment(*pickle.loads(data))


def align_tokens(
    docs: DataFrame, byte_level_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text", range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Align both tokenizers' tokens of every text; one row per row of ``docs``.

    Returns ``id``, token counts ``n_a`` and ``n_b``, ``n_groups``, the distinct ``pairs``
    of tokens that end together (first id times 2**32 plus second) with their number in
    ``pair_links``, and ``groups_sha256`` over all groups, written ``a1,a2|b1;a3|b2``.
    A text that is null or empty, or whose tokens do not give its bytes, has no tokens.
    The result is stored in the shared checkpoint folder.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((byte_level_json, piece_model))

    def make() -> Aligner:
        return Aligner(*shared.value)

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    long = F.octet_length("text") > range_bytes
    path = new_work_dir(spark, "token-alignment")
    found = _aligned_short(source.where(~long), make).unionByName(_aligned_long(source.where(long), make, range_bytes))
    found.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all texts hold each ``pair``, and whether no other pair of its second id has more.

    Of two tokens that end together, one's bytes end with the other's. So there are never
    more pairs than twice the bytes of both vocabularies, however many texts there are.
    """
    links = aligned.select(F.explode(F.arrays_zip("pairs", "pair_links")).alias("p"))
    counts = links.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.pair_links").alias("links"))
    second = Window.partitionBy(F.col("pair").bitwiseAND(2**32 - 1))
    return counts.withColumn("is_best", F.col("links") == F.max("links").over(second))


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of every document align, and how usual its linked tokens are in the corpus."""
    aligned = align_tokens(read_table(spark, folder, "documents"), *read_tokenizers())
    counts = pair_counts(aligned).orderBy("pair").toPandas()
    table = spark.sparkContext.broadcast(tuple(counts[c].to_numpy() for c in ("pair", "links", "is_best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, is_best = table.value
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, len(b), ROWS_AT_ONCE)):
            own = batch.column("pairs")
            at = np.searchsorted(pairs, own.flatten().to_numpy())
            times = batch.column("pair_links").flatten().to_numpy().astype(np.int64)
            offsets = own.offsets.to_numpy() - own.offsets[0].as_py()
            sums = [np.concatenate([[0], np.cumsum(times * v)]) for v in (links[at], is_best[at].astype(np.int64))]
            totals = [s[offsets[1:]] - s[offsets[:-1]] for s in sums]
            kept = [batch.column(c) for c in ("id", "n_a", "n_b", "n_groups", "groups_sha256")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(totals[1]), pa.array(totals[0])], names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_best", "count_sum"]
            )

    schema = f"doc_id {aligned.schema['id'].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, n_best bigint, count_sum bigint"
    return aligned.mapInArrow(look_up, schema).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
