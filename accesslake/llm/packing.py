"""Packing documents into fixed-length token sequences, in order, with little padding.

The token streams of a partition's documents lie end to end and are cut into
windows. Cuts are allowed where a document or a sentence ends, and every so many
tokens inside long sentences. A window costs its padding, plus a penalty for a
cut inside a document and a larger one inside a sentence. Dynamic programming
finds the cheapest cuts; a monotone queue holds the starts that can still be
best, so the time is linear in the number of allowed cuts.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslake.llm.tokens import encoder

#: Penalties in tokens of padding.
SENTENCE_CUT, WORD_CUT = 1, 8
#: Inside a sentence a cut is allowed after this many tokens without another one.
STEP = 64
#: Cuts are chosen over this many tokens at a time; the last window stays open for the next ones.
BLOCK = 1_000_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def best_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """The cheapest way to cut a stream: indexes into ``places``, the last one included.

    ``places`` are the allowed cuts in ascending order, from 0 to the stream's
    end, no further apart than ``window``.
    """
    at, extra = places.tolist(), penalties.tolist()
    value, source = [0.0] * len(at), [0] * len(at)  # value[i]: least cost up to cut i, plus its place
    queue = deque([0])
    for j in range(1, len(at)):
        place = at[j]
        while at[queue[0]] < place - window:
            queue.popleft()
        source[j] = i = queue[0]
        value[j] = best = value[i] + window + extra[j]
        # cost(j) = cost(i) + window - (place(j) - place(i)) + penalty(j); value = cost + place
        while queue and value[queue[-1]] >= best:
            queue.pop()
        queue.append(j)
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(source[cuts[-1]])
    return cuts[-2::-1]


def allowed_cuts(ends: np.ndarray, sentence_ends: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a stream of ``total`` tokens may be cut, and their penalties."""
    marks = np.unique(np.concatenate([[0], ends, sentence_ends, [total]]))
    gaps = np.diff(marks)
    inside = np.maximum(0, (gaps - 1) // STEP)
    steps = np.arange(int(inside.sum())) - np.repeat(np.cumsum(inside) - inside, inside) + 1
    between = np.repeat(marks[:-1], inside) + steps * STEP
    places = np.union1d(marks, between)
    penalties = np.full(len(places), float(WORD_CUT))
    penalties[np.isin(places, sentence_ends, assume_unique=False)] = SENTENCE_CUT
    penalties[np.isin(places, ends)] = 0.0
    penalties[-1] = 0.0
    return places, penalties


class _Stream:
    """Documents waiting to be cut, as one run of ids, and the sequences made so far."""

    def __init__(self, first_sequence: int, window: int) -> None:
        self.sequence, self.window = first_sequence, window
        self.ids: list[np.ndarray] = []  # the part of each waiting document that is not in a sequence yet
        self.docs: list[tuple[int | None, int, int]] = []  # doc_id, ids already placed, all ids
        self.sentences: list[np.ndarray] = []  # sentence ends in each of ids
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray, sentence_ends: np.ndarray) -> None:
        self.ids.append(ids)
        self.docs.append((doc_id, 0, len(ids)))
        self.sentences.append(sentence_ends)
        self.size += len(ids)

    def cut(self, last: bool) -> list[tuple]:
        """Pieces of all sequences that are settled; with ``last``, of all."""
        if not self.size:
            return []
        lengths = np.array([len(x) for x in self.ids])
        starts = np.cumsum(lengths) - lengths
        sentence_ends = np.concatenate([s + at for s, at in zip(self.sentences, starts, strict=True)])
        places, penalties = allowed_cuts(starts + lengths, sentence_ends, self.size)
        cuts = places[best_cuts(places, penalties, self.window)].tolist()
        if not last:
            cuts.pop()
        pieces, doc, begin = [], 0, 0
        for end in cuts:
            offset = 0
            while begin < end:
                doc_id, before, total = self.docs[doc]
                inner = begin - int(starts[doc])
                length = min(end, int(starts[doc] + lengths[doc])) - begin
                digest = zlib.crc32(self.ids[doc][inner:inner + length].astype("<u4").tobytes())
                pieces.append((doc_id, before + inner, length, digest, total, self.sequence, offset))
                begin, offset = begin + length, offset + length
                doc += begin == starts[doc] + lengths[doc]
            self.sequence += 1
        self._keep(doc, begin - int(starts[doc]) if doc < len(self.docs) else 0)
        return pieces

    def _keep(self, doc: int, inner: int) -> None:
        self.ids, self.docs, self.sentences = self.ids[doc:], self.docs[doc:], self.sentences[doc:]
        if inner:
            doc_id, before, total = self.docs[0]
            self.docs[0] = (doc_id, before + inner, total)
            self.ids[0], ends = self.ids[0][inner:], self.sentences[0] - inner
            self.sentences[0] = ends[ends > 0]
        self.size = sum(map(len, self.ids))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048) -> DataFrame:
    """The pieces of all documents (doc_id, text) in sequences of at most ``window`` tokens.

    A document is its text's ids and then ``end_id``; a null text is empty.
    Returns one row for each piece: doc_id, start (ids of the document before
    it), length, ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id and offset (place in the sequence).
    Every id is in exactly one piece. Documents keep the order that they have
    in their partition; each partition fills sequences of its own, numbered
    from partition * 2^32. Rows equal in doc_id are packed one by one.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, stream = encoder(tokenizer), None
        stops = np.zeros(encode.tokenizer.get_vocab_size(), bool)  # ids that end a sentence
        for mark in ".!?":
            stops[encode.tokenizer.encode("a" + mark, add_special_tokens=False).ids[-1:]] = True
        for batch in batches:
            stream = stream or _Stream(batch["part"][0].as_py() << 32, window)
            for low in range(0, batch.num_rows, 256):
                rows = batch.slice(low, 256)
                texts = [x or "" for x in rows["text"].to_pylist()]
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), encode.encode(texts), strict=True):
                    sentence_ends = np.flatnonzero(stops[ids]) + 1
                    stream.add(doc_id, np.append(ids, ids.dtype.type(end_id)), sentence_ends)
                    if stream.size >= BLOCK:
                        yield _rows(stream.cut(last=False))
        if stream:
            yield _rows(stream.cut(last=True))

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("part"))
    return rows.mapInArrow(pack, PIECES)


def _rows(pieces: list[tuple]) -> pa.RecordBatch:
    names = [x.split()[0] for x in PIECES.split(", ")]
    columns = zip(*pieces, strict=True) if pieces else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
