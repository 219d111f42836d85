"""Packed sequences against queues that are served one packet at a time.  All texts are made up."""

import os
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
import tokenizers

from tallyspark.llm import packing
from tests.llm.test_operators import DOCS, ODD, docs, prose


def served(rows, length, weights):
    """Packets in the order in which a plain deficit round-robin sends them; ``rows``: packet, source number, tokens."""
    waiting = defaultdict(list)
    for packet, source, n in rows:
        waiting[source].append((packet, n))
    deficit, sent = defaultdict(Fraction), []
    while any(waiting.values()):
        for source in sorted(waiting):
            deficit[source] += Fraction(length * weights[source], sum(weights.values()))
            while waiting[source] and waiting[source][0][1] <= deficit[source]:
                packet, n = waiting[source].pop(0)
                deficit[source] -= n
                sent.append(packet)
    return sent


@pytest.mark.parametrize("weights", [None, {"s0": 3, "s1": 1, None: 2}])
def test_packets_leave_as_from_served_queues(spark, weights):
    rows = [(i, "s0 s0 s0 s1 s2".split()[i % 5] if i % 11 else None, i, 1 + i * i % 100) for i in range(300)]
    sent = spark.createDataFrame(rows, "doc_id long, source string, packet long, n long")
    found = packing.rounds(sent, 100, weights).orderBy("round", "queue", "queue_end").collect()
    queue = {r.packet: r.queue for r in found}
    in_queue = sorted(found, key=lambda r: (r.queue, r.queue_end))
    totals = defaultdict(int)
    for r in found:
        totals[r.queue] += r.n
    given = totals if weights is None else {1: 3, 2: 1, 3: 1, 4: 2}  # queues: s0, s1, s2, none
    assert {queue[i]: s for i, s, *_ in rows} == {1: "s0", 2: "s1", 3: "s2", 4: None}
    assert [r.packet for r in found] == served([(r.packet, r.queue, r.n) for r in in_queue], 100, given)


def test_every_id_lies_in_one_piece(spark):
    texts = [*ODD, "special <|endoftext|> name", "x" * 60_000, *map(prose, range(80))]
    length = 256
    pieces = packing.pack(docs(spark, texts), length=length).cache()
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    ids, places = defaultdict(list), defaultdict(list)
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id]) and len(r.ids) == 4 * r.length
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        places[r.sequence_id].append((r.offset, r.length))
        assert r.doc_tokens > r.start
    for i, text in enumerate(texts):
        assert ids[i] == [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
    for sequence, held in places.items():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) == length or sequence == max(places)
    whole = packing.sequences(pieces, length, padding=9).collect()
    assert len(whole) == len(places) == max(places) + 1 and {len(r.ids) for r in whole} == {4 * length}
    last = next(r for r in whole if r.sequence_id == max(places))
    assert set(np.frombuffer(last.ids, "<u4")[last.n_tokens:].tolist()) <= {9}


def test_sources_keep_their_proportions_in_every_stretch(spark):
    texts, sources = list(map(prose, range(300))), ["big" if i % 3 else f"small{i % 2}" for i in range(300)]
    rows = packing.pack(docs(spark, texts, sources=sources), length=128).collect()
    total = sum(r.length for r in rows)
    for source in set(sources):
        share = sum(r.length for r in rows if sources[r.doc_id] == source) / total
        for end in range(10, total // 128, 10):
            got = sum(r.length for r in rows if sources[r.doc_id] == source and r.sequence_id < end)
            assert abs(got - share * end * 128) <= 3 * 128


def test_odd_tables(spark):
    rows = [(None, "a b", "en", None, 3), (7, None, "en", None, 0), (7, "x y", "en", "s", 3), (7, "x y", "en", "s", 3)]
    named = spark.createDataFrame(rows, DOCS).withColumnRenamed("lang", "packet").withColumnRenamed("n_chars", "ids")
    assert packing.pack(named).count() == 4
    assert packing.pack(docs(spark, [])).count() == 0
    with pytest.raises(ValueError):
        packing.pack(named, length=0)
