"""Byte-level BPE: texts to token ids and back, with the merges done in DuckDB.

Each task has a small in-memory DuckDB with the vocabulary.  A recursive
query joins the token positions of all new words with the merge table and
contracts each word's leftmost pair of least rank until no pair merges; an
ordered aggregation turns ids back into bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Bounds of what a task holds besides one text: remembered words, words merged by one query, characters encoded at once.
REMEMBERED_WORDS = 150_000
WORDS_PER_QUERY = 5_000
CHARS_PER_BLOCK = 1 << 19
# The query keeps a word's state of every step, so much longer words are merged with a heap instead.
LONG_WORD = 256

ENCODE_SQL = """
WITH RECURSIVE state(step, word, ids) AS (
    SELECT 0, word, ids FROM words
  UNION ALL (
    WITH positions AS (
        SELECT word, unnest(ids[:-2]) AS first, unnest(ids[2:]) AS second, unnest(range(1, len(ids))) AS place
        FROM state),
    best AS (  -- the least rank, then the leftmost position
        SELECT word, min(merges.id::BIGINT * 1000 + place) AS pair
        FROM positions JOIN merges USING (first, second) GROUP BY word)
    SELECT step + 1, word, ids[:pair % 1000 - 1] || [(pair // 1000)::INTEGER] || ids[pair % 1000 + 2:]
    FROM best JOIN state USING (word)))
SELECT word, arg_max(ids, step) AS ids FROM state GROUP BY word ORDER BY word
"""

DECODE_SQL = """
SELECT doc, string_agg(piece, '' ORDER BY place) AS text
FROM tokens JOIN pieces USING (id) GROUP BY doc
"""


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """The ids of a vocabulary file with a base64 token and its rank per line."""
    lines = (line.split() for line in Path(rank_file).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word by the same merges, with a heap of pairs: for words of any length."""
    ends = list(range(1, len(word) + 1))  # where the token that starts here ends; 0 once it is merged away
    before = list(range(-1, len(word) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(at: int) -> None:
        if at >= 0 and ends[at] < len(word):
            end = ends[ends[at]]
            rank = ranks.get(word[at:end])
            if rank is not None:
                heapq.heappush(heap, (rank, at, end))

    for at in range(len(word) - 1):
        offer(at)
    while heap:
        _, at, end = heapq.heappop(heap)
        middle = ends[at]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two tokens has changed since
        ends[at], ends[middle] = end, 0
        if end < len(word):
            before[end] = at
        offer(at)
        offer(before[at])
    found, at = [], 0
    while at < len(word):
        found.append(ranks[word[at:ends[at]]])
        at = ends[at]
    return found


class ByteBpe:
    """Encoder and decoder for one task; remembers the ids of frequent words."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb
        import regex

        self.ranks = ranks
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        # The ids of chunks, see _split; the older ones go once there are many newer ones.
        self.chunks: dict[str | tuple[str], bytes] = {}
        self.older: dict[str | tuple[str], bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "512MB"})
        merges = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        first, second, merged = (pa.array(column, pa.int32()) for column in zip(*merges))
        self._table("merges", first=first, second=second, id=merged)
        # One character per byte, since texts can be aggregated and bytes can't.
        self._table("pieces", id=pa.array(ranks.values(), pa.int32()),
                    piece=pa.array([token.decode("latin-1") for token in ranks]))

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _merge_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words; those in the vocabulary and very long ones need no query."""
        found, rest = {}, []
        for word in words:
            data = word.encode()
            if data in self.ranks:
                found[word] = np.array([self.ranks[data]], "<u4").tobytes()
            elif len(data) > LONG_WORD:
                found[word] = np.array(merge_long(data, self.ranks), "<u4").tobytes()
            else:
                rest.append((word, data))
        for at in range(0, len(rest), WORDS_PER_QUERY):
            part = rest[at:at + WORDS_PER_QUERY]
            ends = np.cumsum([0, *(len(data) for _, data in part)])
            letters = self.single[np.frombuffer(b"".join(data for _, data in part), np.uint8)]
            self._table("words", word=pa.array(np.arange(len(part), dtype=np.int32)),
                        ids=pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(letters)))
            ids = self.db.sql(ENCODE_SQL).to_arrow_table()["ids"].combine_chunks()
            values, offsets = ids.values.to_numpy().astype("<u4").tobytes(), ids.offsets.to_numpy() * 4
            for (word, _), start, end in zip(part, offsets, offsets[1:]):
                found[word] = values[start:end]
        return found

    @staticmethod
    def _split(text: str) -> list[str | tuple[str]]:
        """Cut at every single space that a word follows: no match of the pattern crosses such a place.

        The first chunk is a tuple, all others stand for themselves with a space before them.
        """
        first, *parts = text.split(" ")
        if not re.search(r" (?=\s|$)", text):
            return [(first,), *parts]
        chunks = [first]
        for part in parts:
            if not part or part[0].isspace():
                chunks.append(f"{chunks.pop()} {part}")
            else:
                chunks.append(part)
        return [(chunks[0],), *chunks[1:]]

    def _learn_chunks(self, chunks: set[str | tuple[str]]) -> None:
        for chunk in chunks & self.older.keys():
            self.chunks[chunk] = self.older[chunk]
        new = {chunk: self.pattern.findall(chunk[0] if isinstance(chunk, tuple) else f" {chunk}")
               for chunk in chunks - self.older.keys()}
        # A word is a chunk too.
        words = {word: word[1:] if word[0] == " " else (word,) for found in new.values() for word in found}
        known = {word: ids for word, chunk in words.items() if (ids := self.chunks.get(chunk) or self.older.get(chunk))}
        merged = self._merge_words([word for word in words if word not in known])
        self.chunks.update((words[word], ids) for word, ids in merged.items())
        known |= merged
        for chunk, found in new.items():
            self.chunks[chunk] = b"".join([known[word] for word in found])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian uint32."""
        if len(self.chunks) > REMEMBERED_WORDS:
            self.chunks, self.older = {}, self.chunks
        split, new = [], set()
        for text in texts:
            chunks = self._split(text)
            ids = [*map(self.chunks.get, chunks)]
            if None in ids:
                new.update(chunk for chunk, known in zip(chunks, ids) if known is None)
                split.append(chunks)
            else:
                split.append(b"".join(ids))
        self._learn_chunks(new)
        return [x if isinstance(x, bytes) else b"".join(map(self.chunks.__getitem__, x)) for x in split]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes behind each list of ids."""
        flat = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
        doc = np.repeat(np.arange(len(ids), dtype=np.int32), [len(x) // 4 for x in ids])
        self._table("tokens", doc=pa.array(doc), place=pa.array(np.arange(len(flat), dtype=np.int32)), id=pa.array(flat))
        texts = dict(self.db.execute(DECODE_SQL).fetchall())
        return [texts.get(i, "").encode("latin-1") for i in range(len(ids))]


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token ids of every text of ``docs`` (``doc_id``, ``text``) and the bytes that they decode to.

    A null text is empty.  There are no special tokens.  Returns doc_id, ids
    (little-endian uint32) and decoded; one row per row of ``docs``.
    """
    ranks = read_ranks(rank_file)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = ByteBpe(ranks)
        for batch in batches:
            texts = batch["text"].fillna("")
            block = texts.str.len().cumsum() // CHARS_PER_BLOCK
            for _, part in batch.assign(text=texts).groupby(block, sort=False):
                ids = bpe.encode(part["text"].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").array, "ids": ids,
                                    "decoded": bpe.decode(ids)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, ids binary, decoded binary")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size and digests of every document's token ids and of the text that they decode to."""
    rank_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    found = encode_and_decode(spark.read.parquet(f"{sf_dir}/documents.parquet"), rank_file)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
