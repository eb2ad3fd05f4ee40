"""Encode a corpus to token ids and keep them in packed files, in document order.

Documents are spread by ranges of doc_id, so that a file holds consecutive documents and the
files follow each other.  Files are written through Spark as rows of a table, which works in
any store that Spark reaches and survives lost executors: a row has the file's bytes and what
finds it.  Every document ends with ``end_id``; null and empty texts have that id alone.
Rows without a doc_id come first and read back without one; repeated rows are encoded each.

The tokenizer must drop white space, so that a word's ids don't depend on its neighbours:
each task then encodes every distinct word once, not every word.  Words of plain letters, with or without
marks like a comma after them, go straight to the tokenizer's model, which takes a third of the time.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierboard.llm.tables import stored
from tierboard.llm.token_blocks import TokenFile, pack

FILE_IDS = 1 << 20
NO_ID = -(1 << 63)  # stands for a missing doc_id in a file
TEXT_BYTES = 4 << 20
KNOWN_WORDS = 400_000
# Letters of the Latin and Cyrillic alphabets that may take the short way.
LETTERS = [chr(c) for a, b in [(0x41, 0x5B), (0x61, 0x7B), (0xC0, 0x250), (0x400, 0x482), (0x48A, 0x530)]
           for c in range(a, b) if chr(c).isalpha()]
MARKS = ".,;:!?"

_encoders: dict[int, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts word by word and remembers up to ``KNOWN_WORDS`` words between calls."""

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        self._letters = self._plain_letters()
        plain = "".join(map(chr, self._letters))
        self._plain = re.compile(f"([{plain}]+)([{MARKS}]*)" if plain else "(?!)").fullmatch

    def _plain_letters(self) -> dict[int, str]:
        """What the model sees for each letter that the tokenizer treats alike in any word, shown by trial."""
        steps, normal = self._tokenizer.pre_tokenizer, self._tokenizer.normalizer
        seen = {}
        for letter in LETTERS:
            parts = steps.pre_tokenize_str(normal.normalize_str(letter) if normal else letter) if steps else []
            if len(parts) == 1:
                seen[ord(letter)] = parts[0][0]
        trials = [f"{chr(c)}t{chr(c)}{mark}" for c in seen for mark in MARKS]
        whole = iter(self._encode(trials))
        t = seen.get(ord("t"), "t")
        marks = self._encode(list(MARKS))
        return {c: x for c, x in seen.items()
                if all([next(whole) == self._model_ids(x + t + x) + mark for mark in marks])}

    def _encode(self, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _model_ids(self, piece: str) -> bytes:
        return array("I", [t.id for t in self._model.tokenize(piece)]).tobytes()

    def _new_ids(self, words: list[str]) -> dict[str, bytes]:
        found, pieces, others = {}, {}, []
        ends = {"": b""}
        for word in words:
            parts = self._plain(word)
            if parts is None:
                others.append(word)
                continue
            piece, end = parts[1].translate(self._letters), parts[2]
            if piece not in pieces:
                pieces[piece] = self._model_ids(piece)
            if end not in ends:
                ends[end] = self._encode([end])[0]
            found[word] = pieces[piece] + ends[end]
        return found | dict(zip(others, self._encode(others), strict=True))

    def _ids(self, words: list[str]) -> list[bytes]:
        new = [w for w in words if w not in self._known]
        found = self._new_ids(new)
        out = [found[w] if w in found else self._known[w] for w in words]
        room = KNOWN_WORDS - len(self._known)
        self._known.update((w, found[w]) for w in new[:max(0, room)])
        return out

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, each followed by ``end_id``; the length of each."""
        lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        words = lists.flatten().dictionary_encode()
        ids = self._ids(words.dictionary.to_pylist()) + [array("I", [end_id]).tobytes()]
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        order = np.insert(words.indices.to_numpy(zero_copy_only=False), ends, len(ids) - 1)
        line = pa.array(ids, pa.large_binary()).take(pa.array(order))
        at = np.frombuffer(line.buffers()[1], np.int64)[line.offset:line.offset + len(line) + 1] // 4
        found = np.frombuffer(line.buffers()[2] or b"", np.uint32)[at[0]:at[-1]]
        return found, np.diff(at[ends + np.arange(len(ends)) + 1], prepend=at[0])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // TEXT_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode ``text`` of all rows; return the table of files: ``part``, ``number``, ``n_ids``, ``body``."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    name = hash(shared.value)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _encoders:
            _encoders[name] = WordEncoder(shared.value)
        held: list[tuple[np.ndarray, ...]] = []
        number = 0

        def file() -> pa.RecordBatch:
            docs, lengths, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            return pa.record_batch({"part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
                                    "n_ids": pa.array([len(ids)], pa.int64()),
                                    "body": pa.array([pack(docs, lengths, ids)], pa.binary())})

        for batch in _pieces(batches):
            part = batch.column("part")[0].as_py()
            ids, lengths = _encoders[name](batch.column("text"), end_id)
            held.append((batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False), lengths, ids))
            if sum(len(x[2]) for x in held) >= FILE_IDS:
                yield file()
                held.clear()
                number += 1
        if held:
            yield file()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    return stored(ordered.mapInArrow(encode, "part int, number int, n_ids long, body binary"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens`` and ``ids``."""
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    before = files.select("part", "number", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, body in zip(batch.column("before").to_pylist(), batch.column("body"), strict=True):
                file = TokenFile(body.as_buffer().to_pybytes())
                ends = np.cumsum(file.lengths)
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [
                    None, pa.py_buffer(np.append(0, ends * 4)), pa.py_buffer(file.ids().astype("<u4"))])
                yield pa.record_batch({"doc_id": pa.array(file.doc_ids, mask=file.doc_ids == NO_ID), "start": pa.array(before + ends - file.lengths),
                                       "n_tokens": pa.array(file.lengths), "ids": ids.cast(pa.binary())})

    return files.select("part", "number", "body").join(before, ["part", "number"]).select("before", "body").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def encoded_documents(spark: SparkSession, tables: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files and describe what reads back: place, length, checksum."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), path, end_id)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
