"""Token alignment against loops over all tokens.  All texts are made up."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tallyspark.llm import alignment
from tallyspark.llm.vocabularies import byte_letters
from tests.llm.test_operators import DOCS, ODD, docs, prose

TEXTS = [*ODD, "holds <|endoftext|> as text", "▁ is no space", "naïve café́ — 数据 一览表 🎉", "a\x00b", *map(prose, range(30))]


@pytest.fixture(scope="module")
def spans():
    """Both tokenizers' ids with the bytes' range of each, from the libraries themselves."""
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, alignment.BYTE_LEVEL))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))
    letters = byte_letters()

    def ranges(ids, token):
        at, found = 0, []
        for i in ids:
            found.append((i, at, at + len(token(i))))
            at = found[-1][2]
        return found, b"".join(map(token, ids))

    def of(text):
        piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        left, left_bytes = ranges(a.encode(f" {text}", add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in a.id_to_token(i)))
        right, right_bytes = ranges(b.encode(text or ""), piece)
        return (left, right) if text and left_bytes == right_bytes == f" {text}".encode() else ([], [])
    return of


def test_links_and_groups_equal_plain_loops(spark, spans, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 100)  # many small blocks
    found = alignment.align_texts(docs(spark, TEXTS)).cache()
    pairs, both = {}, {}
    for i, text in enumerate(TEXTS):
        a, b = both[i] = spans(text)
        first = 0
        pairs[i] = []
        for m, (_, x, y) in enumerate(a):
            while b[first][2] <= x:
                first += 1
            k = first
            while k < len(b) and b[k][1] < y:
                pairs[i].append((m, k, min(y, b[k][2]) - max(x, b[k][1])))
                k += 1
    count = Counter(p for i, held in pairs.items() for p in {(both[i][0][m][0], both[i][1][k][0]) for m, k, _ in held})
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)

    linked = defaultdict(list)
    short = [i for i, t in enumerate(TEXTS) if len(t or "") < 5000]
    for r in alignment.token_links(found.where(F.col("doc_id").isin(short))).collect():
        linked[r.doc_id].append((r.a, r.b, r.weight))
    rows = {r.doc_id: r for r in found.collect()}
    for r in alignment.count_links(found).collect():
        a, b = both[r.doc_id]
        ids = [(a[m][0], b[k][0]) for m, k, _ in pairs[r.doc_id]]
        assert (r.n_a, r.n_b, r.n_links) == (len(a), len(b), len(ids))
        assert r.count_sum == sum(count[p] for p in ids)
        assert r.n_best == sum(count[p] == highest[p[0]] for p in ids)
        if r.doc_id in short:
            assert sorted(linked[r.doc_id]) == pairs[r.doc_id]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        want, at = [], 0
        for cut in cuts if r.doc_id in short else ():
            want.append("|".join(",".join(str(i) for i, x, y in side if at <= x < cut) for side in (a, b)))
            at = cut
        if r.doc_id in short:
            assert (rows[r.doc_id].groups, rows[r.doc_id].n_groups) == (";".join(want), len(cuts))


def test_links_of_a_shared_group(spark):
    found = alignment.align_texts(docs(spark, [prose(3) + " ökonomisch 数据"]))
    r = found.first()
    want = set()
    a_at = b_at = 0
    for group in r.groups.split(";"):
        a, b = (len(side.split(",")) for side in group.split("|"))
        want |= {(i, j) for i in range(a_at, a_at + a) for j in range(b_at, b_at + b)}
        a_at, b_at = a_at + a, b_at + b
    assert {(x.a, x.b) for x in alignment.token_links(found, same="groups").collect()} == want


def test_product_of_sparse_matrices():
    pick = np.random.default_rng(1)
    a, b = pick.random((17, 9)) < 0.3, pick.random((9, 13)) < 0.3
    sparse = lambda m: alignment.Incidence(np.r_[0, np.cumsum(m.sum(axis=1))], np.nonzero(m)[1], m.shape[1])
    rows, columns, values = alignment.product(sparse(a), sparse(b))
    want = a.astype(int) @ b.astype(int)
    assert [(r, c, v) for r, c, v in zip(rows, columns, values)] == [(r, c, want[r, c]) for r, c in zip(*np.nonzero(want))]
    assert (alignment.product(sparse(a), sparse(a).transposed())[2].sum() == (a.astype(int) @ a.T.astype(int)).sum())


def test_odd_tables(spark):
    rows = [(None, "a b", "en", "s", 3), (7, "x y", "en", "s", 3), (7, "x y", "en", "s", 3)]
    named = spark.createDataFrame(rows, DOCS).withColumnRenamed("lang", "groups").withColumnRenamed("source", "block")
    found = alignment.count_links(alignment.align_texts(named)).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in found) == [(0, 2, 2), (7, 2, 4), (7, 2, 4)]
    assert alignment.count_links(alignment.align_texts(docs(spark, []))).count() == 0


def test_tokens_spell_only_their_own_bytes():
    tokens = alignment.TokenBytes([b"a", b"", b" bc", b"\xc3", b"\xa9"])
    spells = lambda ids, text: tokens.spell(np.array(ids, np.int32), np.frombuffer(text, np.uint8))
    assert spells([0, 2, 1, 3, 4], "a bcé".encode()) and spells([], b"") and spells([1], b"")
    assert not any((spells([0, 2], b"a bd"), spells([0, 2], b"a b"), spells([0], b"aa"), spells([], b"a"), spells([1], b"a")))
