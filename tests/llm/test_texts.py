"""Language, secrets, leaks, duplicates and repeats on small texts, against plain versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lineflow.llm.decontamination import find_leaks
from lineflow.llm.language import identify_documents
from lineflow.llm.near_duplicates import FINE_MULTIPLIERS, FINE_SKETCHES, min_hashes, near_duplicates, odd_sketch
from lineflow.llm.repeated_passages import _comparer, remove_repeats
from lineflow.llm.secrets import learn_randomness, redact_secrets, scan_secrets
from lineflow.llm.suffix_order import repeats
from tests.conftest import has_python_nodes

DOCS = "doc_id long, text string"


def made_up_words(rnd: random.Random, syllables: str, n: int) -> str:
    parts = syllables.split()
    return " ".join("".join(rnd.choices(parts, k=rnd.randint(1, 3))) for _ in range(n))


def test_language_of_held_out_texts(spark):
    rnd = random.Random(1)
    kinds = {"aa": "ka lo mi tu re", "bb": "sch ei ung ver ich", "cc": "oux ette eau que ais"}
    rows = [(i, made_up_words(rnd, kinds[lang], 60), lang, "x") for i, lang in enumerate(list(kinds) * 60)]
    odd = [(1000, None, "aa", "x"), (1001, "", None, "x"), (1002, "123 !?", "bb", "x"), (None, "ung ich", None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    found = {r["doc_id"]: r for r in identify_documents(docs).collect()}
    held = [r for r in rows if found[r[0]]["held_out"]]
    assert len(held) > 20 and all(found[i]["lang_pred"] == lang for i, _, lang, _ in held)
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und"] * 3 and found[None]["lang_pred"] == "bb"
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert identify_documents(docs.limit(0)).collect() == []


def test_more_languages_than_bits_in_a_word(spark):
    rnd = random.Random(6)
    letters = {f"l{i:02}": " ".join(chr(0x4E00 + 8 * i + k) for k in range(8)) for i in range(70)}
    rows = [(i, made_up_words(rnd, letters[lang], 40), lang) for i, lang in enumerate(list(letters) * 8)]
    found = identify_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: lang for i, _, lang in rows}


# Credentials made up for the tests below.
KEY = "AKIA" + "Q7X2M9ZL4KD8WPT3"
HEX = "9f3ac01b7de24c5f8a6b0d1e"


def samples(spark):
    rnd = random.Random(2)
    noise = ["".join(rnd.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz23456789", k=30)) for _ in range(200)]
    plain = ["customer_account_number", "internationalization", "response_status_handler", "configuration-manager"]
    return spark.createDataFrame([(s, True) for s in noise] + [(s, False) for s in plain * 50] + [(None, True)],
                                 "token string, is_random boolean")


def test_secret_spans_match_a_plain_scan(spark):
    ratios = learn_randomness(samples(spark))
    texts = ["nothing here", None, "", f"é🙂 password = 'hunter22' and {KEY}x", f"token=abc secret:token:{HEX} {HEX.upper()}",
             f"API_KEY:\"{HEX}\" passwd=12345 apikey=======", "pw xK9fQ2vLr8TzW4nBd7YhJ3mPs6 response_status_handler_customer"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    result = scan_secrets(docs, ratios)
    assert not has_python_nodes(result)
    got = {r["doc_id"]: r for r in result.collect()}
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, text in enumerate(texts):
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text or "") if len(m[1]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
        assert got[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert got[i]["n_assign"] == sum(k == 0 for _, k, _ in spans)
    assert got[6]["spans"] == "random:3:29"
    clean = {r["doc_id"]: r["t"] for r in docs.select("doc_id", redact_secrets(F.col("text"), ratios).alias("t")).collect()}
    assert clean[0] == "nothing here" and clean[1] is None
    assert clean[3] == "é🙂 password = '<secret>' and <secret>x"
    assert clean[6] == "pw <secret> response_status_handler_customer"


def test_leaks_with_other_numbers_and_names(spark):
    item = "a baker sells 12 loaves and then sells 12 rolls so how many did Anna buy from him today"
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"Before. {item} After."), (2, item.replace("12", "95").replace("Anna", "Boris").upper().lower().replace("boris", "Boris")),
        (3, item.replace("12 loaves", "7 loaves").replace("12 rolls", "8 rolls")), (4, "a baker sells bread and so on " * 20),
        (5, None), (6, "")], DOCS)
    found = find_leaks(docs, items)
    assert not has_python_nodes(found)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 1), (2, 1)]
    assert find_leaks(docs.limit(0), items).collect() == []


def test_leaks_after_words_of_punctuation_alone(spark):
    item = "then Anna gave Boris 12 plums and so Boris gave Anna 7 pears while Anna kept 12 nuts and Boris ate 7 figs"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"some words - {item}"), (2, f" this & that # {item} \n"), (3, item)], DOCS)
    found = find_leaks(docs, items).collect()
    assert sorted((r["doc_id"], r["consistency"]) for r in found) == [(1, 1.0), (2, 1.0), (3, 1.0)]
    assert all(r["matched_windows"] == r["item_windows"] for r in found)


def test_leaks_with_a_name_at_the_start_of_sentences(spark):
    item = ("Janet has 3 ducks and each one lays eggs. Janet sells 12 eggs at the market every day. "
            "How many coins does Janet take home after a week of sales?")
    other = item.replace("Janet", "Boris").replace("3", "7").replace("12", "40")
    mixed = other.replace("Boris has", "Clara has").replace("does Boris", "does Dora")
    long_item = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))
    items = spark.createDataFrame([(1, item), (2, long_item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, other), (2, f"Some text before it. {other}"), (3, mixed),
                                  (4, " ".join(long_item.split()[100:130])), (5, " ".join(long_item.split()[100:120]))], DOCS)
    assert sorted((r["doc_id"], r["item_id"]) for r in find_leaks(docs, items).collect()) == [(1, 1), (2, 1), (4, 2)]


def jaccard_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(3)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "two words", 3: "Two  words", 4: "É two"}
    for group in range(6):
        words = made_up_words(rnd, "ka lo mi tu re sa no pi", 80).split()
        for _ in range(8):
            copy = [w if rnd.random() > 0.02 * group else w + "x" for w in words]
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), DOCS).withColumn("n_shingles", F.lit("clash"))
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == jaccard_groups(texts)
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())
    assert near_duplicates(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="percent"):
        near_duplicates(docs, percent=50)


@pytest.mark.parametrize("name,unlike", [("fine", 0.5), ("finer", 0.65)])
def test_fine_sketches_keep_links_and_drop_unlike_sets(name, unlike):
    values, words, most = FINE_SKETCHES[name]
    rnd = np.random.default_rng(5)

    def differing(similarity: float) -> int:
        size = 600
        shared = round(2 * size * similarity / (1 + similarity))
        hashes = rnd.integers(0, 2**64, 2 * size - shared, dtype=np.uint64)
        a, b = (odd_sketch(min_hashes(part, FINE_MULTIPLIERS)[:values], words)
                for part in (hashes[:size], hashes[size - shared:]))
        return int(np.bitwise_count((a ^ b).view(np.uint64)).sum())

    assert max(differing(0.75) for _ in range(200)) <= most
    assert min(differing(unlike) for _ in range(200)) > most


@pytest.mark.parametrize("alphabet", [b"a", b"ab", bytes(range(256))])
def test_repeats_of_earlier_strings(alphabet):
    rnd = random.Random(4)
    parts = [bytes(rnd.choices(alphabet, k=k)) for k in (30, 90, 150)]
    text = b"".join(rnd.choices(parts, k=15))
    starts, seen, expected = np.arange(len(text) - 99), set(), []
    for start in starts:
        expected.append(text[start:start + 100] in seen)
        seen.add(text[start:start + 100])
    assert repeats(text, starts, 100).tolist() == expected


@pytest.mark.parametrize("max_together", [3, 1000])
def test_repeated_passages_match_a_plain_scan(spark, max_together):
    rnd = random.Random(5)
    parts = [made_up_words(rnd, "ka lé mi tu re", n) for n in (10, 25, 40, 60)] + ["ab" * 90, "é" * 120]
    texts = {i: " ".join(rnd.choices(parts, k=rnd.randint(1, 5))) for i in range(30)} | {30: None, 31: "", 32: "short"}
    phrase = made_up_words(rnd, "sa no pi", 40)[:90]  # too short to be a repeat itself
    texts |= {i: f"{made_up_words(rnd, 'du be fo', 20)} {phrase} {made_up_words(rnd, 'du be fo', 20)}" for i in range(33, 45)}
    docs = spark.createDataFrame(list(texts.items()), DOCS)
    got = {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in remove_repeats(docs, max_together).collect()}
    seen: set[bytes] = set()
    for i, text in texts.items():
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = [True] * 100
            seen.add(data[at:at + 100])
        assert got[i] == (sum(gone), bytes(b for b, g in zip(data, gone) if not g)), i


def test_segments_of_common_hashes_are_not_held():
    read = []

    def batches():
        for doc in range(3):
            read.append(doc)
            yield pd.DataFrame({"key": [7], "common": [True], "doc": [doc], "start": [5], "data": [bytes(range(102))]})

    found = next(_comparer(None)(batches()))
    assert read == [0] and found["start"].tolist() == [5, 6, 7] and found["window"].nunique() == 3
    found = next(_comparer(96)(batches()))
    assert found["windows"].sum() == 3 and [len(data) for data in found["data"]] == (found["windows"] + 99).tolist()
