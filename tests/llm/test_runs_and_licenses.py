"""Periodic runs, licence notices and resampling on small texts, against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lineflow.llm.license_notices import NOTICES, PHRASES, scan_licenses
from lineflow.llm.periodic_runs import collapse_runs, run_digests
from lineflow.llm.target_resampling import crc_all, resample

DOCS = "doc_id long, text string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_texts() -> list[str | None]:
    rnd = random.Random(7)
    texts: list[str | None] = [None, "", "  \t", "a", "a a a a a", "a a a a a a", " a  b a\nb a b a b ", "x" * 5000, "é é é é é é é ü",
                               " ".join("ab" * 400), "a a a b " * 60, "A a " * 9]
    for _ in range(150):
        words: list[str] = []
        while len(words) < rnd.choice((10, 60, 300, 2500)):
            block = rnd.choices("abc" if rnd.random() < 0.5 else [str(i) for i in range(50)], k=rnd.choice((1, 2, 3, 7, 20, 90, 300)))
            words += (block * 8)[:rnd.randint(len(block), 8 * len(block))]
        texts.append(" ".join(words))
    return texts


def test_periodic_runs_match_a_plain_search(spark):
    texts = periodic_texts()
    docs = spark.createDataFrame([*enumerate(texts), (5, texts[9]), (None, texts[10])], DOCS).withColumn("runs", F.lit("clash"))
    found = collapse_runs(docs).collect()
    assert len(found) == len(texts) + 2
    expected = Counter()
    for doc_id, text in [*enumerate(texts), (5, texts[9]), (None, texts[10])]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected[doc_id, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert Counter((r["doc_id"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in found) == expected
    assert collapse_runs(docs.limit(0)).collect() == []


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "b b b b b b x a a a a a a a"), (2, "y z"), (3, "b b b b b b x a a a a a a")], DOCS)
    got = {r["doc_id"]: r for r in run_digests(collapse_runs(docs)).collect()}
    assert tuple(got[1])[1:6] == (2, 7, 7, 1, 7000) and tuple(got[3])[1:6] == (2, 0, 6, 1, 6000)
    assert got[1]["runs_sha256"] == hashlib.sha256(b"0,6,1\n7,7,1\n").hexdigest()
    assert got[1]["collapsed_sha256"] == hashlib.sha256(b"b x a").hexdigest()
    assert tuple(got[2])[1:7] == (0, None, None, None, None, hashlib.sha256(b"").hexdigest())


def test_licences_match_a_plain_search(spark):
    rnd = random.Random(8)
    parts = ["MIT", "License", "apache", "license,", "General Public-License", "général", "mit license", "of", "1", "\x01", "GNU"]
    texts = [None, "", "!?", "MIT\nLicense MIT license", "mitlicense mit licenses"] + [
        " ".join(rnd.choices(parts, k=rnd.randint(1, 40))) for _ in range(80)]
    docs = spark.createDataFrame([*enumerate(texts), (3, "none")], DOCS).withColumn("label", F.lit("clash"))
    rows = scan_licenses(docs).collect()
    assert len(rows) == len(texts) + 1 and scan_licenses(docs.limit(0)).collect() == []
    for row in rows[:len(texts)]:
        words = lower_words(texts[row["doc_id"]])
        places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        assert (row["n_words"], [tuple(p) for p in row["named"]]) == (len(words), places)
        assert row["score"] == 1.0 if places else 0 <= row["score"] < 1


def test_notices_are_found_with_few_errors(spark):
    rnd = random.Random(9)
    rows, expected = [], {}
    for number, (notice, label) in enumerate(NOTICES.items()):
        for errors in range(len(notice) // 12 + 1):
            text = list(notice)
            for at in rnd.sample(range(2, len(text) - 2), errors):  # made-up typing errors
                text[at] = rnd.choice(("", "q", text[at] + "q"))
            rows.append((len(rows), f"Ka lo mi. {''.join(text).capitalize()}; tu re."))
            expected[len(rows) - 1] = label
    rows += [(1000 + i, " ".join(rnd.choices("this software under the terms of any purpose with permission".split(), k=60))) for i in range(20)]
    found = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(label in {q["label"] for q in found[i]["quoted"]} for i, label in expected.items())
    assert all(found[i]["quoted"] == [] and found[i]["score"] == 0 for i in range(1000, 1020))
    exact = next(q for q in found[0]["quoted"] if q["label"] == "mit")
    assert (exact["first"], exact["last"], exact["errors"]) == (3, 3 + len(next(iter(NOTICES)).split()) - 1, 0)


def test_checksums_of_any_length():
    rnd = random.Random(10)
    features = [rnd.randbytes(rnd.choice((0, 1, 2, 9, 300, 70_000))) for _ in range(60)] * 2
    assert crc_all(features).tolist() == [zlib.crc32(f) for f in features] and crc_all([]).tolist() == []


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_a_plain_version(spark, longest):
    rnd = random.Random(11)
    texts = [None, "", "Ünder é! 12"] + [" ".join(rnd.choices("ka Lo mi tu re sa no pi, du".split(), k=rnd.randint(1, 60))) for _ in range(120)]
    docs = [*enumerate(texts), (7, texts[9])]
    target = ["ka Lo ka Lo mi"] * 5 + [None]

    def buckets(text: str | None) -> list[int]:
        words = lower_words(text)
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    source, wanted = (Counter(b for text in part for b in buckets(text)) for part in ([text for _, text in docs], target))
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + 50) / ((source[b] + 1) * (wanted.total() + 50))))
            for b in range(50)]
    expected = []
    for doc_id, text in docs:
        weight = sum(gain[b] for b in buckets(text))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append((doc_id, len(lower_words(text)), len(buckets(text)), weight, score))
    order = sorted((row for row in expected if row[1] >= 20), key=lambda row: (-row[4], row[0]))
    ranks = {row: i + 1 for i, row in enumerate(order[:len(order) * 10 // 100])}
    frame = spark.createDataFrame(docs, DOCS).withColumn("rank", F.lit("clash"))
    got = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=50).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((*row, ranks.get(row)) for row in expected), key=repr)
    assert resample(frame.limit(0), frame.limit(0)).collect() == []
