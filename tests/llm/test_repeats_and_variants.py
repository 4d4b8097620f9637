"""Repeated passages, periodic runs and spelling variants on small made-up texts, against plain Python versions."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import periodic_runs, repeated_passages
from ledgerline.llm.spelling_variants import follow_forms, spelling_variants


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with shared parts, copies, loops, nulls, empty ones and bytes of value 0."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdé\0", k=rng.randint(1, 5))) for _ in range(300)]
    made = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 120))) for _ in range(120)]
    for _ in range(50):
        other = rng.choice(made)
        made.append(other[rng.randint(0, 20):] + " ".join(rng.choices(vocabulary, k=5)) + other[:rng.randint(0, 90)])
    made += ["ab" * 300, "a" * 500, None, "", "abc" * 200 + "x" + "abc" * 99, *made[:20]]
    rng.shuffle(made)
    return made


def without_repeats(rows, length):
    """For each (id, text): the counts and the digest, from a table of every string's first place."""
    data, first = [(i, (t or "").encode()) for i, t in rows], {}
    for i, text in data:
        for at in range(len(text) - length + 1):
            key = text[at:at + length]
            first[key] = min(first.get(key, (i, at)), (i, at))
    for i, text in data:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < (i, at):
                gone[at:at + length] = b"\1" * length
        runs = sum(b and not a for a, b in zip(b"\0" + gone, gone, strict=False))
        yield i, len(text), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(text, gone, strict=True) if not g)).hexdigest()


@pytest.mark.parametrize(("length", "crowd", "array_rows"), [(12, 10_000, 10_000), (20, 3, 5), (9, 2, 50)])
def test_repeats_match_a_table_of_all_strings(spark, texts, monkeypatch, length, crowd, array_rows):
    find = repeated_passages.find_repeats
    monkeypatch.setattr(repeated_passages, "find_repeats", lambda t, n: find(t, n, crowd, array_rows))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({c: F.lit("clash") for c in ("doc", "start", "spans")})
    got = repeated_passages.remove_repeats(docs.repartition(4), length).drop("spans")
    assert {tuple(r) for r in got.collect()} == set(without_repeats(enumerate(texts), length))


def test_long_texts_are_cut_into_chunks_without_loss(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", 512)
    rng = random.Random(2)
    part = "".join(rng.choices("abcdefgh", k=3000))
    rows = [(1, part[:2000]), (2, "x" + part), (3, part[1500:] + part[:700])]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).toArrow()
    found = list(repeated_passages.cut_stretches((b for b in table.append_column("doc", table["doc_id"]).append_column(
        "twin", table["doc_id"].cast("int32")).to_batches()), 100, 33))
    covered = defaultdict(set)
    for batch in found:
        for r in batch.to_pylist():
            if r["stretch"] is None:
                covered[r["doc"]] |= set(range(r["start"], r["end"]))
    assert len(covered[3]) > 1900 and len(covered[2]) > 1700 and not covered[1]


def test_repeats_with_unusual_ids(spark):
    passage = "a made-up passage that is long enough to count as a repeat, " * 3
    rows = [(None, passage), (5, passage), (5, passage), (7, passage + "one"), (7, passage + "two"), (None, None)]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = Counter((r.doc_id, r.n_bytes - r.n_removed) for r in got)
    # The passage itself repeats after 60 bytes; a text of its own that stays is equal in both rows of document 5.
    assert kept[(5, 60)] == 2 and kept[(None, 0)] == 2 and len(got) == 6
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def runs_by_definition(found):
    for period in range(1, len(found) // 4 + 1):
        at = 0
        while at + period < len(found):
            start = at
            while at + period < len(found) and found[at] == found[at + period]:
                at += 1
            length, run = at + period - start, found[start:at + period]
            smaller = any(all(run[j] == run[j + p] for j in range(length - p)) for p in range(1, period))
            if at > start and length >= max(6, 4 * period) and not smaller:
                yield start, length, period
            at += at == start


def test_runs_match_their_definition():
    rng = random.Random(5)
    for _ in range(500):
        found = []
        while len(found) < rng.randint(0, 120):
            unit = rng.choices("abcdefgh"[:rng.choice([1, 2, 3, 8])], k=rng.randint(1, 12))
            found += (unit * rng.randint(1, 9))[:rng.randint(1, 100)]
        assert periodic_runs.find_runs([w.encode() for w in found]) == sorted(runs_by_definition(found), key=lambda r: (r[0], r[2]))


def test_collapsed_texts(spark):
    rows = [(1, "so very very very very very very  good"), (2, "go on " * 9 + "end"), (3, None), (4, ""), (4, ""), (None, "one\ttwo\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    got = periodic_runs.periodic_runs(docs).collect()
    assert [r.collapsed for r in got] == ["so very good", "go on end", "", "", "", "one two"]
    assert [tuple(r.runs[0]) for r in got[:2]] == [(1, 6, 1), (0, 18, 2)]
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
    long_text = spark.createDataFrame([(1, "tick tock tack " * 50_000)], "doc_id long, text string")
    assert periodic_runs.periodic_runs(long_text).first().collapsed == "tick tock tack"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_by_comparison(counts):
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))


def test_variants_match_a_comparison_of_all_words(spark):
    rng = random.Random(4)
    counts = Counter()
    for _ in range(120):
        word = "".join(rng.choices("abcé", k=rng.randint(4, 9)))
        counts[word] += rng.randint(1, 200)
        for _ in range(4):
            at = rng.randrange(len(word))
            counts[word[:at] + rng.choice(["", "a", "z", word[at] * 2]) + word[at + 1:]] += rng.randint(1, 40)
    rows = [(w, n - 1) for w, n in counts.items()] + [(w, 1) for w in counts] + [(None, 9)]
    words = spark.createDataFrame(rows, "word string, n long").withColumn("near", F.lit("clash"))
    assert sorted(map(tuple, spelling_variants(words).collect())) == sorted(variants_by_comparison(counts))
    assert spelling_variants(words.limit(0)).count() == 0


def test_long_chains_end_at_their_root(spark):
    chain = spark.range(37).selectExpr("concat('w', id) AS word", "concat('w', id + 1) AS form")
    assert {r.root for r in follow_forms(chain).collect()} == {"w37"}
