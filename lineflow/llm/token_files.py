"""Token ids in length-delimited record files with a separate offset index.

One record per document, in ascending order of document id over the files::

    uint64 length | uint32 masked CRC-32 of the length | ids | uint32 masked CRC-32 of the ids

All numbers are little-endian; an id takes two bytes if the vocabulary has at
most 65,536, else four.  The index is a table with one row per record (file,
offset, length, width of an id, start), so readers can fetch records in any
order.
"""

from __future__ import annotations

import functools
import os
import string
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.llm.storage import saved
from lineflow.session import run_dir

END_ID = 1
FILE_BYTES = 256 << 20
CACHED_WORDS = 500_000
WORDS_PER_CALL = 4096


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of data holding checksums stay useful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: bytes) -> bytes:
    """One record around the bytes of its ids."""
    length = struct.pack("<Q", len(ids))
    return b"".join((length, struct.pack("<I", masked_crc(length)), ids, struct.pack("<I", masked_crc(ids))))


def unframe(record: bytes) -> bytes:
    """The bytes of a record's ids; raises ValueError if a length or checksum is wrong."""
    length, length_crc = struct.unpack_from("<QI", record)
    if length_crc != masked_crc(record[:8]) or len(record) != length + 16:
        raise ValueError("damaged record length")
    ids = record[12:-4]
    if struct.unpack("<I", record[-4:])[0] != masked_crc(ids):
        raise ValueError("damaged record")
    return ids


def word_splitter(tokenizer) -> Callable[[bytes], list[bytes]]:
    """A function that splits a text into words whose ids, one after the other, are those of the text.

    Beside white space it splits between a letter or digit and the punctuation
    behind it, and makes capitals small, each only if the tokenizer does so too.
    More words are then alike.
    """
    def pieces(text: str) -> list[str]:
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    small, solid, marks = np.arange(256, dtype=np.uint8), np.zeros(256, bool), np.zeros(256, bool)
    if all(token.special for token in tokenizer.get_added_tokens_decoder().values()):
        capitals, letters = string.ascii_uppercase, string.ascii_lowercase
        if tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str(capitals) == letters:
            small[list(capitals.encode())] = list(letters.encode())
        if tokenizer.pre_tokenizer is not None:
            solid[list((capitals + letters + string.digits).encode())] = True
            for mark in string.punctuation:
                marks[ord(mark)] = all(pieces(c + mark + rest) == pieces(c) + pieces(mark + rest)
                                       for c in "an0" for rest in ("", "a", "t", "0", mark, "."))

    def split(text: bytes) -> list[bytes]:
        data = np.frombuffer(text + b" ", np.uint8)
        after = data[1:]
        data = data[:-1]
        # From byte 0xCC on an accent may follow, which can join one case of a letter and not the other.
        folded = np.where(after < 0xCC, small[data], data)
        ends = np.flatnonzero(solid[data] & marks[after]) + 1
        return np.insert(folded, ends, ord(" ")).tobytes().split()

    return split


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str, kind: np.dtype) -> Callable[[list[str]], list[bytes]]:
    """Encode texts, as bytes of ``kind``, with a tokenizer that never joins text across white space.

    Each word is encoded once and remembered, up to about ``CACHED_WORDS``
    words, also for the later tasks of a Python worker.
    Special tokens are neither added nor recognised.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    split_words = word_splitter(tokenizer)
    known: dict[bytes, bytes] = {}

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > CACHED_WORDS:
            known.clear()
        split = [split_words(text.encode("utf-8", "replace")) for text in texts]
        new = list(set().union(*split).difference(known))
        for at in range(0, len(new), WORDS_PER_CALL):
            part = new[at:at + WORDS_PER_CALL]
            found = tokenizer.encode([w.decode() for w in part], is_pretokenized=True, add_special_tokens=False)
            data = np.array(found.ids, dtype=kind).tobytes()
            ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(part) + 1)) * kind.itemsize
            ends = ends.tolist()
            known.update(zip(part, [data[start:end] for start, end in zip(ends, ends[1:])]))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) into record files below ``path``; returns the index.

    Every document ends with ``END_ID``; a null text has only that.  Rows
    that repeat a doc_id get a record each, null ids come first.  ``path`` is
    a folder that all executors reach, local or ``hdfs://``, ``s3://`` or
    ``gs://``.  Only files named in the index belong to the data set: a task
    that is lost and run again writes new ones.
    """
    from tokenizers import Tokenizer

    tokenizer = Path(tokenizer_file).read_text("utf-8")
    kind = np.dtype("<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "<u4")
    end = np.array([END_ID], kind).tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        encode, out, name, offset, start = word_encoder(tokenizer, kind), None, "", 0, 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, rows = batch.iloc[at:at + 256], []
                for doc_id, ids in zip(part["doc_id"], encode(part["text"].fillna("").tolist())):
                    if out is None or offset > FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset, start = f"{uuid.uuid4().hex}.tokens", 0, 0
                        out = store.open_output_stream(f"{folder}/{name}")
                    record = frame(ids + end)
                    out.write(record)
                    rows.append((doc_id, name, offset, len(record), start))
                    offset, start = offset + len(record), start + len(ids) // kind.itemsize + 1
                yield pd.DataFrame(rows, columns=["doc_id", "file", "offset", "length", "file_start"]).astype(
                    {"doc_id": "Int64"})
        if out is not None:
            out.close()

    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    index = saved(ordered.mapInPandas(write, "doc_id long, file string, offset long, length long, file_start long"),
                  "token-index")
    # One row per file: where it starts in the whole sequence.
    files = (index.groupBy("file").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                       F.sum((F.col("length") - 16) / kind.itemsize).cast("long").alias("ids")))
    sizes = files.toPandas().sort_values(["first", "last", "file"], na_position="first")
    sizes["base"] = sizes["ids"].cumsum() - sizes["ids"]
    bases = docs.sparkSession.createDataFrame(
        list(zip(sizes["file"], map(int, sizes["base"]))), "file string, base long")
    return index.join(bases, "file").select(
        "doc_id", "file", "offset", "length", F.lit(kind.itemsize).alias("width"), (F.col("base") + F.col("file_start")).alias("start"))


def read_token_files(index: DataFrame, path: str) -> DataFrame:
    """Fetch the records that ``index`` lists, checking their checksums: doc_id, start, ids (uint32 bytes)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(path)
        name, source = None, None
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, ids = batch.iloc[at:at + 256], []
                for file, offset, length, width in zip(part["file"], part["offset"], part["length"], part["width"]):
                    if file != name:
                        name, source = file, store.open_input_file(f"{folder}/{file}")
                    ids.append(np.frombuffer(unframe(source.read_at(length, offset)), f"<u{width}").astype("<u4").tobytes())
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "start": part["start"], "ids": ids})

    return index.mapInPandas(read, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and list each one's place, size and checksum."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = run_dir(spark, "tokens")
    index = write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path,
                              f"{tokenizer_dir}/word_bpe_49k.json")
    return read_token_files(index, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
