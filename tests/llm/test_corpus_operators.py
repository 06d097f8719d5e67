"""Corpus operators against brute-force versions, on small invented documents."""

from __future__ import annotations

import collections
import gzip
import hashlib
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from wager_risk.llm import decontamination, jaccard_join, language, mixing, pseudonyms, quality, repeats, sharding, warc
from wager_risk.sources.store import TableStore

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, shard string, size string"


@pytest.fixture(scope="module")
def rows():
    """Texts made up of shared pieces, with odd ones: NULL, empty, one character, long runs, repeated rows."""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choices("abcdeé", k=rnd.randint(1, 7))) for _ in range(400)]
    pieces = [" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 40))) for _ in range(25)]
    texts = ["\n".join(rnd.choices(pieces, k=rnd.randint(1, 4))) for _ in range(120)]
    texts += [t.replace(" ", "  ", 1) + " end" for t in texts[:30]] + [None, "", " \n", "é", "a" * 400, "a" * 500, "1 2 3"]
    out = [(i, t, "x" if i % 3 else "y", f"s{i % 3}" if i % 7 else None, "clash", "clash") for i, t in enumerate(texts)]
    return out + [out[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_repeated_strings(docs, rows, store):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    first: dict[bytes, int] = {}
    for doc, text in sorted(texts.items()):
        for i in range(len(text) - 49):
            first.setdefault(text[i : i + 50], doc)
    for r in repeats.remove_repeats(docs, store).collect():
        text = texts[r.doc_id]
        gone = {j for i in range(len(text) - 49) if first[text[i : i + 50]] < r.doc_id for j in range(i, i + 50)}
        kept = bytes(c for j, c in enumerate(text) if j not in gone)
        spans = sum(j - 1 not in gone for j in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(text), len(gone), spans, hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_near_copies(docs, rows, store, words, percent):
    sets = {}
    for r in rows:
        found = WORD.findall((r[1] or "").lower())
        grams = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}
        sets[r[0]] = grams or ({tuple(found)} if found else set())
    component = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {d: new if c == old else c for d, c in component.items()}
    got = jaccard_join.near_copies(docs, store, jaccard_join.Similarity(words, percent)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(sets[d]), component[d]) for d in sets}


def test_one_of_each_group_stays(docs, store):
    kept = jaccard_join.keep_one_of_each(docs, store)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and {120 + 30, 121 + 30} <= set(ids)


def test_statistics(docs, rows):
    texts = {r[0]: r[1] or "" for r in rows}
    model = quality.QualityModel(quality.np.zeros(2 * quality.QualityRules().buckets), 0.0, 1.0)
    for r in quality.apply_rules(docs, model).collect():
        text, found = texts[r.doc_id], WORD.findall(texts[r.doc_id])
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        count = collections.Counter(windows)
        covered = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 5)}
        assert tuple(r[1:6]) == (len(found), sum(map(len, found)), 0, len(lines) - len(set(lines)), len(covered))
        assert r.kept == (len(found) >= 10 and 5 * len(covered) <= len(found))


def test_benchmark_items_inside_long_texts(spark):
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choices("abcdefgh", k=5))
    items = {i: [word() for _ in range(n)] for i, n in enumerate((3, 5, 14, 40, 40))}
    filler = " ".join(word() for _ in range(5000))
    broken = items[4][:20] + ["x"] + items[4][20:]  # 31 of 36 shingles are left
    texts = [f"{filler} {' '.join(w).upper()}, {filler}" for w in (*list(items.values())[:4], broken)]
    texts += [filler, "", None, " ".join(items[3][:20])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(9, None), (8, "...")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, table).collect()) == [(i, i) for i in range(5)]
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, table, short_items=True).collect()) == [5, 6, 7, 8]
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, table).collect()) == [0, 5, 6, 7, 8]  # item 0 has three words
    assert decontamination.find_leaks(docs, table.limit(0)).count() == 0


def test_sources_stay_within_a_block_of_their_share():
    parts = {"a": 61, "b": 22, None: 16, "c": 1}
    sent = dict.fromkeys(parts, 0)
    for source, block, turn, release, deadline in mixing.plan_period(parts):
        assert release <= turn < deadline and block == sent[source]
        sent[source] += 1
        assert all(abs(sent[s] - n * (turn + 1) / 100) < 1 for s, n in parts.items())


def test_mixing_keeps_all_rows(docs, rows):
    mixed = mixing.mix(docs, {"s0": 2}, block_bytes=500)
    assert mixed.columns == docs.columns and sorted(map(repr, mixed.collect())) == sorted(map(repr, docs.collect()))


def test_shards(docs, rows):
    sizes = sharding.measure_slots(docs, 64)
    shard_of = sharding.edit_map(sizes, 4)
    placed = sharding.place_records(docs, sizes, shard_of).collect()
    by_shard = collections.defaultdict(list)
    for r in placed:
        by_shard[r.shard].append(r.position)
    assert len(placed) == len(rows) and all(sorted(p) == list(range(len(p))) for p in by_shard.values())
    grown = sharding.edit_map(sizes, 5, shard_of)
    load = [sum(b for b, s in zip(sizes.bytes, grown) if s == shard) for shard in range(5)]
    assert max(load) < 1.2 * min(load)
    assert sum(a == b for a, b in zip(shard_of, grown)) > 0.7 * 64
    assert "shard" in sharding.assign_shards(docs, 4).columns


def test_pseudonyms_keep_format_and_links(spark):
    # invented personal values
    values = ["4111 1111 1111 1111", "+1 (212) 555-0199", "10.0.0.255", "123-45-6789", "1999-12-31", "zoe.x1@mail.example.org"]
    values += ["+1 743 555 3824", "743 555 3824", "Tel.743-555-3824", "+44 20 7946 0958", "-john@example.com", "_john@example.com"]
    values += ["...john@example.com", "12/31/1999", "31.12.1999", "31/12/1999", "1999/12/31"]
    same = ["4111111111111112", "2023-02-30", "000-12-3456", "no number", ""]
    texts = [f"a {v}, b {v}." for v in values] + same + [None]
    df = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    got = [r.text for r in pseudonyms.replace_personal_values(df, "k").orderBy("doc_id").collect()]
    assert got[len(values) :] == [*same, None]
    for value, text in zip(values, got):
        new = re.fullmatch(r"a (.*), b \1\.", text)[1]
        assert new != value and re.sub("[a-z]", "a", re.sub(r"\d+", "1", new)) == re.sub("[a-z]", "a", re.sub(r"\d+", "1", value))
    digits = [int(c) for c in re.sub(r"\D", "", got[0][:22])][::-1]
    assert sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10
    days = spark.range(0, 73049, 7).select(pseudonyms.permute_number(F.col("id"), pseudonyms.DAY_HALVES, "k", "date").alias("n"))
    assert days.distinct().count() == days.count() and days.agg(F.max("n")).first()[0] < 73049


def test_language(spark):
    rnd = random.Random(1)
    letters = {"x": "abcde", "y": "vwxyzé"}
    rows = [(i, " ".join("".join(rnd.choices(letters[k], k=5)) for _ in range(9)), k) for i in range(60) for k in letters]
    docs = spark.createDataFrame(rows + [(99, None, None), (98, "12 %", None)], "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 30"))
    got = language.identify(docs, model).join(docs, "doc_id").where("doc_id > 40").collect()
    assert {r.lang_pred for r in got if r.doc_id > 90} == {"und"}
    assert language.keep_identified(docs, model).count() == 120
    assert language.keep_identified(docs, language.train(docs.limit(0))).count() == docs.count()


def test_archives_round_trip(spark, tmp_path):
    # invented responses: a page, an image, an empty record
    page = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T</title><p>a &amp; b<br>é</p><script>x</script>".encode()
    image = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"
    rows = [("<urn:1>", "http://a.example", "2026-01-01T00:00:00Z", "sha1:X", page), ("<urn:2>", None, None, None, image), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "record_id string, target_uri string, record_date string, payload_digest string, block binary")
    records = warc.derive_records(df)
    got = {(r.source_id, r.record_type): r for r in records.collect()}
    text = got["<urn:1>", "conversion"]
    assert text.block == "T\na & b\né" and text.refers_to == "<urn:1>" and text.source_payload_digest == "sha1:X"
    assert text.concurrent_to == got["<urn:1>", "metadata"].record_id and ("<urn:2>", "conversion") not in got
    warc.write_archives(records, f"{tmp_path}/out")
    data = b"".join(gzip.open(p).read() for p in sorted((tmp_path / "out").glob("*.gz")))
    count = 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1\r\n") and rest[length : length + 4] == b"\r\n\r\n"
        data, count = rest[length + 4 :], count + 1
    assert count == len(got)
