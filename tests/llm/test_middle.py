"""Fill-in-the-middle texts against a plain restatement of their rules.  All texts are made up."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import middle
from tests.llm.test_operators import DOCS, ODD, docs, prose

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(doc_id, text, rate=50, suffix_first=80):
    text = text or ""
    ends = [0, *(m.end() for m in UNIT.finditer(text))]
    n = len(ends) - 1
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= rate:
        return n, "plain", None, None, text
    a, b = sorted((ends[h1 % (n + 1)], ends[h2 % (n + 1)]))
    if h4 % 100 < suffix_first:
        return n, "spm", a, b - a, "<S>" + text[b:] + "<P>" + text[:a] + "<M>" + text[a:b]
    return n, "psm", a, b - a, "<P>" + text[:a] + "<S>" + text[b:] + "<M>" + text[a:b]


def test_rearranged_texts(spark):
    texts = [*ODD, *map(prose, range(60)), "holds <M> already", "ends in a half mark <S", " \n lead and trail \t\n"] * 3
    made = middle.fill_in_middle(docs(spark, texts)).withColumn("restored", middle.restored(F.col("output"), F.col("form")))
    rows = {r.doc_id: r for r in made.collect()}
    assert len(rows) == len(texts)
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain(i, text)
        assert r.restored == (text or "")


def test_odd_tables(spark):
    rows = [(None, "a b c", "en", "s", 5), (7, "x y", "en", "s", 3), (7, "x y", "en", "s", 3)]
    made = middle.fill_in_middle(spark.createDataFrame(rows, DOCS).withColumnRenamed("lang", "form"), rate=100).collect()
    assert sorted((r.doc_id is None, r.form, r.output) for r in made) == sorted(
        (i is None, *plain(i, t, 100)[1::3]) for i, t, *_ in rows)
    assert middle.fill_in_middle(docs(spark, [])).count() == 0


@pytest.mark.parametrize("stretch", [1, 3, 50])
def test_long_texts_are_matched_in_stretches(monkeypatch, stretch):
    text = " one  two\n\nthree " + prose(1) + "   "
    want = middle.unit_ends(text)
    monkeypatch.setattr(middle, "STRETCH", stretch)
    monkeypatch.setattr(middle, "STRETCHES", re.compile(middle.STRETCHES.pattern.replace("2000000", str(stretch))))
    assert middle.unit_ends(text) == want == [m.end() for m in UNIT.finditer(text)]
