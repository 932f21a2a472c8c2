import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from visitstar.llm import token_alignment as alignment

from .samples import documents

TEXTS = [
    "An ordinary sentence, isn't it?  Two spaces and 'quotes 's here.",
    " starts and ends with a space ",
    "\n\n tabs\tand\r\nlines \n x 　y   z　 q",
    "unspaced" * 300,
    "漢字かな交じり文。" * 20 + " mixed 漢字 text",
    "👩‍👩‍👧 é é \x00 \x85 ﬁ",
    "<|endoftext|> <s> </s> <0x41> <unk> ▁ a▁b",
    None,
    "",
    " ",
    "word " * 2000 + "é" * 900 + " tail" * 3000,
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def byte_tokens(text, tokenizers):
    """Ids and bytes of both tokenizers over the whole text, or none where they do not give its bytes."""
    a, b = tokenizers
    alphabet = {}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    for byte in range(256):
        alphabet[chr(byte) if byte in printable else chr(256 + len([x for x in range(byte) if x not in printable]))] = byte
    of_a = a.encode(" " + text, add_special_tokens=False)
    tokens_a = [(i, bytes(alphabet[c] for c in t)) for i, t in zip(of_a.ids, of_a.tokens)]
    tokens_b = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        tokens_b.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    data = (" " + text).encode()
    right = all(b"".join(t for _, t in tokens) == data for tokens in (tokens_a, tokens_b))
    return (tokens_a, tokens_b) if right and text else ([], [])


def ends(tokens):
    at = 0
    for i, data in tokens:
        at += len(data)
        yield i, at


def expected(texts, tokenizers):
    rows, counts = [], Counter()
    for text in texts:
        a, b = (list(ends(t)) for t in byte_tokens(text or "", tokenizers))
        common = sorted({e for _, e in a} & {e for _, e in b})
        groups, begin = [], 0
        for end in common:
            groups.append("|".join(",".join(str(i) for i, e in t if begin < e <= end) for t in (a, b)))
            begin = end
        last_a, last_b = {e: i for i, e in a}, {e: i for i, e in b}
        links = [(last_a[e], last_b[e]) for e in common]
        counts.update(links)
        rows.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (
            n_a, n_b, len(groups), len(links),
            sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for n_a, n_b, groups, links in rows
    ]


def found(spark, docs, path):
    docs.write.parquet(f"{path}/documents.parquet")
    return [tuple(r)[1:] for r in alignment.align_documents(spark, str(path)).orderBy("doc_id").collect()]


def test_alignment_matches_brute_force(spark, tokenizers, tmp_path):
    assert found(spark, documents(spark, TEXTS), tmp_path) == expected(TEXTS, tokenizers)


def test_byte_ranges_of_long_texts_give_the_same_alignment(spark, tokenizers):
    texts = [t for t in TEXTS if t] * 2
    docs = documents(spark, texts, ids=[i // 2 for i in range(len(texts))])
    made = [alignment.align_tokens(docs, *alignment.read_tokenizers(), range_bytes=n) for n in (37, 1 << 20)]
    whole, cut = (sorted(map(str, m.collect())) for m in made)
    assert whole == cut
    assert sorted(r.groups_sha256 for r in made[0].collect()) == sorted(e[-1] for e in expected(texts, tokenizers))


def test_composition_does_not_depend_on_order():
    chance = random.Random(3)
    for _ in range(50):
        a, b = (
            alignment.Tokens(tuple(range(len(cuts))), tuple(cuts))
            for cuts in ([*sorted(chance.sample(range(1, 60), 15)), 60] for _ in range(2))
        )
        left = [alignment.fragment(a, b, at, at + 3) for at in range(0, 60, 3)]
        assert any(not p.closes for p in left)
        while len(left) > 1:
            i = chance.randrange(len(left) - 1)
            left[i : i + 2] = [left[i] + left[i + 1]]
        assert left[0] == alignment.fragment(a, b, 0, 60)


def test_odd_tables_match_brute_force(spark, data_root, tokenizers, tmp_path):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").orderBy("doc_id").limit(200)
    texts = [r.text for r in docs.collect()]
    assert sorted(found(spark, docs, tmp_path)) == sorted(expected(texts, tokenizers))


def test_empty_table(spark, tmp_path):
    assert found(spark, documents(spark, []), tmp_path) == []
