"""Licence notices in texts: named licences, and well-known notices with a few wrong characters.

A notice with at most k errors, cut into k + 1 pieces, has at least one piece
unchanged.  All pieces are searched for at once; around each hit the
``regex`` library matches the whole notice with bounded errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.llm.words import WORD_BYTES, pieces

# Words that name a licence, and its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Sentences that open or close well-known licences, as lower-case words, and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "licensed under the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "released under the mit license": "mit",
    "licensed under the creative commons attribution": "cc",
    "licensed under cc by": "cc",
}
# One error for so many characters of a notice.
CHARS_PER_ERROR = 12


def seeds(notice: str, errors: int) -> list[tuple[int, str]]:
    """The notice in ``errors`` + 1 pieces of about equal length, with their places."""
    cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


class NoticeFinder:
    """Finds all ``notices``, each with at most one error per ``CHARS_PER_ERROR`` characters."""

    def __init__(self, notices: dict[str, str]):
        import ahocorasick
        import regex

        self.notices = []
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (notice, label) in enumerate(notices.items()):
            errors = len(notice) // CHARS_PER_ERROR
            pattern = regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={errors}}}")
            self.notices.append((len(notice), label, errors, pattern))
            for place, seed in seeds(notice, errors):
                places.setdefault(seed, []).append((number, place + len(seed)))
        self.seeds = ahocorasick.Automaton()
        for seed, known in places.items():
            self.seeds.add_word(seed, known)
        self.seeds.make_automaton()
        self.match = lru_cache(100_000)(self._match)  # notices are copied with what stands around them

    def _match(self, number: int, window: str) -> tuple[int, int, int] | None:
        """Start, end and errors of the best match in a window."""
        hit = self.notices[number][3].search(window)
        return hit and (hit.start(), hit.end(), sum(hit.fuzzy_counts))

    def find(self, text: str) -> list[tuple[int, int, str, int]]:
        """Start, end, label and errors of every notice in ``text``, which has one space between words."""
        found, tried, settled = [], set(), [0] * len(self.notices)
        for last, places in self.seeds.iter(text):
            for number, end in places:
                length, label, errors, _ = self.notices[number]
                start = last + 1 - end  # of the notice, but for characters added or missing before the seed
                if start < settled[number] or (number, start) in tried:
                    continue
                tried.add((number, start))
                first = max(0, start - errors)
                hit = self.match(number, text[first:start + length + errors])
                if hit:
                    found.append((first + hit[0], first + hit[1], label, hit[2]))
                    settled[number] = first + hit[0] + length // 2  # its other seeds lead to the same place
        return sorted(found)


def plain_words(text: bytes) -> str:
    """The lower-case words of a text, joined by single spaces."""
    return b" ".join(b" ".join(piece.split()) for piece in pieces(text.translate(WORD_BYTES))).decode("utf-8", "replace").strip()


def phrase_places(words: str, phrase: str) -> list[int]:
    """The number of the first word of every place where the phrase's words stand in a row."""
    padded, found, number, seen = f" {words} ", [], 0, 0
    at = padded.find(f" {phrase} ")
    while at >= 0:
        number, seen = number + padded.count(" ", seen, at), at
        found.append(number)
        at = padded.find(f" {phrase} ", at + 1)
    return found


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """Licences named or quoted in every text of ``docs`` (``doc_id``, ``text``; null is empty).

    Returns doc_id, n_words, named (the places of ``phrases``: word, label),
    quoted (the places of ``notices``: first and last word, label, errors) and
    score: 1 for a text that names a licence or quotes a notice exactly, less
    for notices with errors, 0 for none.  Every row is scanned for itself,
    those that repeat a doc_id too.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    size = {label: max(len(n) for n in notices if notices[n] == label) for label in notices.values()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(notices)
        for batch in batches:
            rows = []
            for doc_id, data in zip(batch["doc_id"], batch["data"]):
                words = plain_words(data or b"")
                named = sorted((word, label) for phrase, label in phrases.items() for word in phrase_places(words, phrase))
                quoted = [(words.count(" ", 0, start + (words[start] == " ")), words.count(" ", 0, end), label, errors)
                          for start, end, label, errors in finder.find(words)]
                score = 1.0 if named else max((1 - errors / size[label] for *_, label, errors in quoted), default=0.0)
                rows.append((doc_id, words.count(" ") + 1 if words else 0, named, quoted, score))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "named", "quoted", "score"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", F.col("text").cast("binary").alias("data")).mapInPandas(
        run, "doc_id long, n_words long, named array<struct<word:long,label:string>>, "
             "quoted array<struct<first:long,last:long,label:string,errors:int>>, score double")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences of every document, with the places that name one."""
    found = scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = F.col("named.label")
    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min("named.word").alias("first_word"),
        F.array_max("named.word").alias("last_word"), F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("quoted.label"))), ",").alias("labels"), "score")
