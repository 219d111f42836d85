"""The corpus operators on small tables against plain restatements of their rules.

All texts here are made up for the tests, the deliberately damaged ones too.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyspark.llm import (bpe, common, components, fingerprints, language, line_dedup, mixing, perplexity, quality, simhash,
                            toxicity, warc)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PLAIN = "the river runs past the old mill and the road turns north towards the hills where sheep graze".split()


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(PLAIN) + pick.choice(["", "", "s", "er"]) for _ in range(words)) + "."


def docs(spark, texts, langs=None, sources=None):
    rows = [(i, t, langs[i] if langs else "en", sources[i] if sources else f"s{i % 3}", None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\t ", "word", "word", "a" * 50_000, "x y " * 20_000, "日本語 テキスト 🎉", "\x85\xa0  ", "no\nno\nno"]


def test_tasks_hold_texts_in_bounded_parts(spark):
    texts = [None, "", *("é" * 1_000_000 for _ in range(12)), "end"]
    given = lambda: lambda part: [[sum(len(t or "") for t in part)] * len(part), [len(t or "") for t in part]]
    one = docs(spark, texts).coalesce(1)
    rows = common.map_texts(one, "text", ["doc_id"], given, "held long, own long").orderBy("doc_id").collect()
    assert [r.own for r in rows] == [len(t or "") for t in texts]
    assert max(r.held for r in rows) <= 5_000_000


# SimHash ---------------------------------------------------------------------

def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [*ODD, prose(1), "ÉCOLE École a B c"])
def test_simhash_fingerprint(text):
    assert simhash.fingerprint(text) % 2**64 == plain_simhash(text)


def test_simhash_components_equal_brute_force(spark):
    pick = random.Random(5)
    base = [pick.getrandbits(64) for _ in range(40)]
    values = sorted({b ^ sum(1 << pick.randrange(64) for _ in range(pick.randrange(4))) & (2**64 - 1)
                     for b in base for _ in range(6)})
    signed = [v - 2**64 if v >> 63 else v for v in values]
    found = components.connected_components(simhash.fingerprint_links(
        spark.createDataFrame([(v,) for v in signed], "p long"), "p", 2), "a", "b").collect()
    got = {v: v for v in signed} | {r.node: r.component for r in found}
    near = [(a, b) for a in signed for b in signed if ((a ^ b) % 2**64).bit_count() <= 2]
    want, before = {v: v for v in signed}, None
    while want != before:
        before = dict(want)
        for a, b in near:
            want[a] = want[b] = min(want[a], want[b])
    assert got == want


def test_simhash_groups_odd_rows(spark):
    rows = {r.doc_id: r for r in simhash.simhash_components(docs(spark, ODD)).collect()}
    assert len(rows) == len(ODD)
    assert {rows[i].component_id for i in (0, 1, 2)} == {0} and rows[4].component_id == 3
    assert simhash.simhash_components(docs(spark, [])).count() == 0
    with pytest.raises(ValueError):
        simhash.fingerprint_links(docs(spark, []), "doc_id", 3)


# Byte-level BPE ----------------------------------------------------------------

def test_bpe_equals_reference_encoder_and_round_trips(spark):
    import tiktoken
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY), "rb") as f:
        tokens = bpe.read_ranks(f.read())
    encoding = tiktoken.Encoding("own", pat_str=bpe.PATTERN, special_tokens={},
                                 mergeable_ranks={t: i for i, t in enumerate(tokens)})
    pick = random.Random(3)
    texts = [*ODD, prose(2), "it's 12345 !!?", *("".join(pick.choices("abcdeinrt ", k=3000)) for _ in range(20))]
    rows = bpe.decode_ids(bpe.encode_texts(docs(spark, texts), keep=["doc_id"])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == encoding.encode_ordinary(text) and bytes(r.decoded) == text.encode()


# Perplexity rules ----------------------------------------------------------------

def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered), len(text))


@pytest.mark.parametrize("text", [t or "" for t in ODD[:5] + ODD[7:]] + [prose(3) + "\n" + prose(3), "a b c d e f " * 4 + "#<>"])
def test_base_counts(text):
    assert perplexity.base_counts(text) == plain_counts(text)


def test_model_is_a_distribution_over_characters(spark):
    grams = perplexity.count_grams(docs(spark, [prose(i) for i in range(20)]))
    model = [{r.gram: r for r in level.collect()} for level in perplexity.kneser_ney(grams)]
    every = np.full(1 << 16, 1 / (1 << 16))
    for k, context in enumerate((0, ord("e"), ord("h") << 16 | ord("e"), ord("t") << 32 | ord("h") << 16 | ord("e"))):
        seen = {g & 0xFFFF: r for g, r in model[k].items() if g >> 16 == context}
        every = every * next(iter(seen.values())).rest
        for unit, r in seen.items():
            every[unit] = r.p
        assert len(seen) > 1 and every.sum() == pytest.approx(1, abs=1e-6)


def test_different_characters_are_different_n_grams(spark):
    # texts made up for the test
    texts = ["αβγδ" * 30, "ωψχφ" * 30, "ABCD" * 30, "GHIJ" * 30, "🎉🎊🎋" * 30]
    counted = {r.gram: r.n for r in perplexity.count_grams(docs(spark, texts)).collect()}
    want = Counter()
    for t in texts:
        units = np.frombuffer(("   " + t).encode("utf-16-le"), np.uint16).tolist()
        want.update(tuple(units[i:i + 4]) for i in range(len(units) - 3))
    assert {tuple(g >> s & 0xFFFF for s in (48, 32, 16, 0)): n for g, n in counted.items()} == want


def test_perplexity_does_not_depend_on_how_many_n_grams_are_sent(spark):
    some = docs(spark, [prose(i, 120) for i in range(30)] + ODD)
    some = some.union(some.limit(3))  # ids may repeat
    whole, parted, joined = (sorted(map(str, perplexity.quality_rules(some, sent_grams=n).collect())) for n in (10**6, 50, 0))
    assert whole == parted == joined


def test_perplexity_band_rejects_noise_and_keeps_prose(spark):
    pick = random.Random(9)
    noise = " ".join("".join(pick.choices("qxzjkvw%7", k=6)) for _ in range(80))
    texts = [prose(i, 120) for i in range(60)] + [noise, *ODD]
    rows = {r.doc_id: r for r in perplexity.quality_rules(docs(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i].kept for i in range(60) if not rows[i].base_failed) and not rows[60].kept
    assert rows[61].base_failed and rows[61].perplexity is None
    assert perplexity.quality_rules(docs(spark, [])).count() == 0


# Language ---------------------------------------------------------------------------

def test_language_by_compression(spark):
    words = {"aa": "kelo mitu sarva pono", "bb": "strig blunk gralt thrum"}
    def text(lang, seed):
        pick = random.Random(seed)
        return " ".join(pick.choice(words[lang].split()) + pick.choice("aeiou") for _ in range(80))
    langs = ["aa", "bb"] * 40
    known = docs(spark, [text(g, i) for i, g in enumerate(langs)], langs)
    asked = docs(spark, [text("aa", 900), text("bb", 901), None, "", "123 !!"])
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(asked, known).collect()}
    assert got == {0: "aa", 1: "bb", 2: "und", 3: "und", 4: "und"}
    none = language.identify_languages(asked, known.limit(0)).collect()
    assert {r.lang_pred for r in none} == {"und"}


# Toxicity -----------------------------------------------------------------------------

def test_nearest_examples_equal_brute_force():
    pick = random.Random(4)
    names = [f"t{i}" for i in range(30)]
    examples = toxicity.Examples({t: pick.uniform(1, 5) for t in names})
    vectors = [examples.vector(" ".join(pick.choices(names, k=pick.randrange(1, 9)))) for _ in range(700)]
    examples.index(vectors, [i % 2 for i in range(700)])
    stored = examples.vectors
    for _ in range(50):
        query = examples.vector(" ".join(pick.choices(names, k=5)))
        every = sorted((-sum(w * v.get(t, 0) for t, w in query.items()) for v in stored))[:examples.neighbours]
        assert [s for s, _ in examples.nearest(query)] == pytest.approx([-s for s in every])


def test_toxic_texts_are_found_and_left_out(spark):
    # "grumblewort" stands in for an insult
    texts = [prose(i) + (" you grumblewort" if i % 4 == 0 else "") for i in range(80)] + [None, "", "grumblewort"]
    table = docs(spark, texts).withColumn("score", F.lit("kept"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)] + [(60, None)], "doc_id long, toxic int")
    examples = toxicity.learn(table, labels)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(table, examples).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(80)) and got[82] >= 0.5 > got[80]
    left = toxicity.without_toxic(table, examples)
    assert left.columns == table.columns and left.count() == 62
    nothing = toxicity.learn(table, labels.limit(0))
    assert toxicity.without_toxic(table, nothing).count() == len(texts)


# Quality --------------------------------------------------------------------------------

def test_quality_learned_from_good_and_unlabelled_texts(spark):
    junk = ["%%% ".join(prose(i).split()) for i in range(200)]
    texts = [prose(i) for i in range(800)] + junk + [None, ""]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 800, 2)], "doc_id long, quality int")
    learned = quality.learn(docs(spark, texts), labels)
    assert 0.7 < learned[1] < 0.9
    got = {r.doc_id: r.score for r in quality.score_quality(docs(spark, texts), learned).collect()}
    assert np.mean([got[i] >= 0.7 for i in range(800)]) > 0.9 and np.mean([got[i] < 0.7 for i in range(800, 1000)]) > 0.9
    assert len(got) == len(texts)
    assert quality.learn(docs(spark, texts), labels.limit(0)) is None
    assert {r.score for r in quality.score_quality(docs(spark, texts), None).collect()} == {0.5}


# WARC -----------------------------------------------------------------------------------

def test_archives_round_trip_and_store_equal_payloads_once(spark, tmp_path):
    long = "<p>" + "same text " * 20
    pages = [(5, "http://a/ b\r\nX: y", long), (2, None, long), (9, "u", "short"), (10, "u", "short"), (11, "u", None),
             (12, "u", "日本\r\n\r\nWARC/1.1\r\nx")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    rows = warc.read_archives(spark, str(tmp_path / "w")).collect()
    got = {int(re.search(r"\d+", r.record_id)[0]): r for r in rows}
    assert len(rows) == len(pages)
    assert got[5].record_type == "revisit" and got[5].refers_to == "<urn:page:2>"
    assert got[5].http_length == len(long) and got[5].payload_digest == got[2].payload_digest
    for page_id, _, html in pages:
        if page_id != 5:
            assert bytes(got[page_id].payload) == (html or "").encode() and got[page_id].record_type == "response"


def plain_record(i: int) -> bytes:
    body = (f"payload {i} " * 30).encode()
    digest = hashlib.sha256(body).hexdigest()
    return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:{i}>\r\nWARC-Block-Digest: sha256:{digest}\r\n"
            f"Content-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_salvage_recovers_all_records_but_the_damaged_one(packed):
    parts = []
    for i in range(9):
        gz = zlib.compressobj(6, zlib.DEFLATED, 31)
        parts.append(gz.compress(plain_record(i)) + gz.flush() if packed else plain_record(i))
    start = sum(map(len, parts[:4]))
    data = bytearray(b"".join(parts))
    data[start + len(parts[4]) // 2] ^= 0xFF  # one damaged byte
    found = list(warc.salvage(bytes(data[:-3])))  # and a cut end
    assert [h["warc-record-id"] for _, _, h, _, _ in found if h] == [f"<urn:{i}>" for i in (0, 1, 2, 3, 5, 6, 7)]
    gaps = [(at, n) for at, n, h, _, _ in found if h is None]
    assert gaps == [(start, len(parts[4])), (sum(map(len, parts[:8])), len(parts[8]) - 3)]
    assert list(warc.salvage(b"")) == []


def test_records_with_long_headers_are_read():
    url = "http://a.example/?q=" + "x" * 200_000
    record = f"WARC/1.1\r\nWARC-Target-URI: {url}\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n".encode()
    for data in (record * 2, zlib.compress(record, wbits=31) * 2):
        assert [(h and h["warc-target-uri"], block) for _, _, h, block, _ in warc.salvage(data)] == [(url, b"body")] * 2


# Mixing ---------------------------------------------------------------------------------

def test_mix_meets_targets(spark):
    texts = [prose(i, 20 + i % 50) for i in range(300)] + [None, ""]
    sources = ["big" if i % 3 else f"s{i % 5}" for i in range(300)] + [None, "void"]
    rows = mixing.mix(docs(spark, texts, sources=sources), block_words=64).collect()
    again = mixing.mix(docs(spark, texts, sources=sources), block_words=64).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.doc_id] += r.words or 0
        target[sources[r.doc_id]] = r.target
    assert set(taken) == set(range(302))
    size = [len((t or "").split()) for t in texts]
    assert all(taken[i] <= 2 * size[i] for i in taken)
    for s, t in target.items():
        assert sum(taken[i] for i in taken if sources[i] == s) == pytest.approx(t, abs=1)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size))


def test_mixed_documents_are_whole_but_for_the_last_of_a_source(spark):
    table = docs(spark, [prose(i, 40) for i in range(90)])
    rows = mixing.mixed_documents(table).collect()
    texts = {r.doc_id: r.text for r in table.collect()}
    assert all(texts[r.doc_id].startswith(r.text) and r.n_chars == len(r.text) for r in rows)
    assert sum(texts[r.doc_id] != r.text for r in rows) <= 3
    assert mixing.mixed_documents(docs(spark, [])).count() == 0


# Lines ------------------------------------------------------------------------------------

def test_near_duplicate_lines(spark):
    line = "one two three four five six seven eight nine ten"
    texts = [line + "\nshort line", "fresh start here with other words\n" + line.replace("five", "FIVE"),
             "\n" + line + " eleven", "short line", line.replace("one", "1").replace("ten", "10"), None, "", line + "\n" + line]
    found = {(r.doc_id, r.line): (r.first_doc_id, r.first_line) for r in line_dedup.near_duplicate_lines(docs(spark, texts)).collect()}
    assert found == {(1, 1): (0, 0), (2, 1): (0, 0), (3, 0): (0, 1), (4, 0): (0, 0), (7, 0): (0, 0), (7, 1): (0, 0)}
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs(spark, texts)).collect()}
    assert left[0] == texts[0] and left[1] == "fresh start here with other words" and left[2] == ""
    assert left[3] == left[4] == "" and left[5] is None and left[7] == "" and len(left) == len(texts)


def plain_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_near_duplicate_lines_equal_brute_force(spark):
    pick = random.Random(6)
    lines = []
    for n in (5, 8, 9, 10, 11, 14, 23, 40):
        base = [f"word{pick.randrange(30)}" for _ in range(n)]
        for _ in range(14):
            words = list(base)
            for _ in range(pick.randrange(5)):
                at = pick.randrange(len(words))
                words[at:at + pick.randrange(2)] = [f"other{pick.randrange(9)}"] * pick.randrange(2)
            lines.append(words)
    pick.shuffle(lines)

    def near(a, b):
        shorter = min(len(a), len(b))
        long = min(len(" ".join(a)), len(" ".join(b))) >= 40
        return a == b or long and plain_edits(a, b) <= min(2, shorter // 5)

    found = {r.doc_id: r for r in line_dedup.near_duplicate_lines(docs(spark, [" ".join(x) for x in lines])).collect()}
    assert set(found) == {i for i, x in enumerate(lines) if any(near(x, y) for y in lines[:i])}
    for i, r in found.items():
        assert r.first_doc_id < i and r.edits == plain_edits(lines[i], lines[r.first_doc_id]) <= 2


def test_only_lines_that_share_a_third_with_many_are_dealt_by_gaps(spark, monkeypatch):
    pick, dealt = random.Random(9), []
    bases = [[f"word{pick.randrange(900)}" for _ in range(24)] for _ in range(2)]
    lines = [base[:at] + [f"other{at}"] + base[at + 1:] for base, n in zip(bases, (3, 20)) for at in range(n)]
    texts, by_gaps = docs(spark, [" ".join(x) for x in lines]), line_dedup.near_by_gaps

    def noted(lines, late, gaps):
        dealt.append(lines.count())
        return by_gaps(lines, late, gaps)

    monkeypatch.setattr(line_dedup, "near_by_gaps", noted)
    expected = {(i, 0 if i < 3 else 3, 2) for i in range(len(lines)) if i not in (0, 3)}
    for compared, crowd in ((16, 20), (1, 23), (100, 0)):
        monkeypatch.setattr(line_dedup, "COMPARED", compared, raising=False)
        found = line_dedup.near_duplicate_lines(texts).collect()
        assert {(r.doc_id, r.first_doc_id, r.edits) for r in found} == expected
        assert dealt == [crowd, crowd]
        dealt.clear()


def test_gaps_are_not_tried_where_all_lines_agree(spark, monkeypatch):
    """Lines with passages of their own in one place are told apart there, not once for each other place of a gap."""
    base = [f"word{i}" for i in range(40)]
    lines = [base[:18] + [f"own{n}_{i}" for i in range(3)] + base[21:] for n in range(60)]
    crowd = spark.createDataFrame([(n, words) for n, words in enumerate(lines + [base[:5] + ["x"] + base[6:30] + ["y"] + base[31:], base])],
                                  "id long, words array<string>")
    kept, checkpointed = [], line_dedup.checkpointed

    def noted(df):
        df = checkpointed(df)
        if "key" in df.columns:
            kept.append(df.count())
        return df

    monkeypatch.setattr(line_dedup, "checkpointed", noted)
    assert [tuple(r) for r in line_dedup.near_by_gaps(crowd, crowd.select("id"), 2).collect()] == [(61, 60)]
    assert sum(kept) < 12 * len(lines)


def test_lines_with_a_new_passage_or_another_name_stay(spark):
    words = [f"word{i}" for i in range(55)]
    texts = [" ".join(words), " ".join(words[:22] + [f"w{i}" for i in range(11)] + words[33:]),
             "the winner is called Anna", "the winner is called Bert"]
    assert line_dedup.near_duplicate_lines(docs(spark, texts)).count() == 0


def test_keys_of_lines_are_compiled_and_measure_a_line_once(spark):
    lines = spark.createDataFrame([("one two three four five six seven eight nine ten".split(),), (None,)], "words array<string>")
    keyed = line_dedup.with_third_keys(lines, 2)
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("LOG2(") <= 4 and "filter(" not in plan
    assert [sum(k is not None for k in r["keys"]) for r in keyed.collect()] == [6, 0]


def test_lines_with_other_white_space_are_equal(spark):
    line = "one two three four five six seven eight nine ten"
    texts = [f"first\n{line}", f" \t\r\n\v{line.replace(' ', chr(9) + ' ')}\f\r\n  \n{line}  ", f"{line}\r"]
    found = {(r.doc_id, r.line, r.first_doc_id, r.first_line, r.edits) for r in line_dedup.near_duplicate_lines(docs(spark, texts)).collect()}
    assert found == {(1, 1, 0, 1, 0), (1, 3, 0, 1, 0), (2, 0, 0, 1, 0)}


def test_equal_lines_match_however_few_their_words(spark):
    texts = ["一段没有空格的文字。", "menu", "一段没有空格的文字。", "menu", " ", " "]
    found = {(r.doc_id, r.first_doc_id) for r in line_dedup.near_duplicate_lines(docs(spark, texts)).collect()}
    assert found == {(2, 0), (3, 1)}


# Fingerprints -------------------------------------------------------------------------------

def test_fingerprints_recover_the_differing_paragraphs(spark):
    pick = random.Random(8)
    pairs = []
    for i in range(40):
        a = [f"p{pick.randrange(400)}" for _ in range(pick.choice([0, 1, 5, 40, 300]))]
        b = pick.sample(a, len(a) * 2 // 3) + [f"q{k}" for k in range(pick.choice([0, 1, 9, 60]))]
        pairs.append((i, "\n".join(a), "\n".join(b)))
    c = F.col
    df = spark.createDataFrame(pairs, "i int, a string, b string").select(
        "i", fingerprints.digests(c("a")).alias("x"), fingerprints.digests(c("b")).alias("y"))
    w = fingerprints.WIDTH
    rows = df.select("x", "y", fingerprints.differences(
        c("x"), c("y"), fingerprints.cells(c("x"), w), fingerprints.cells(c("y"), w)).alias("d")).collect()
    for r in rows:
        assert set(r.d.first) == set(r.x) - set(r.y) and set(r.d.second) == set(r.y) - set(r.x)


@pytest.mark.parametrize("ids", [range(300), [7, -900, 10**15, 300, 5], [3]])
def test_next_text_follows_the_ids(spark, ids):
    ids = list(ids)
    rows = fingerprints.with_next_text(spark.createDataFrame([(i, f"t{i}") for i in ids], "k long, t string"), "k", "t").collect()
    order = sorted(ids)
    assert {r.id: r.next_text for r in rows} == {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1])}
