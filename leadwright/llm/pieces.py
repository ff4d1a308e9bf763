"""SentencePiece encoding and decoding of whole texts with a given model file.

A text is cut into marked words: runs of spaces, written as "▁", with the word behind
them. No piece reaches across such a cut. The distinct words of a batch are sorted, which
lays them out as a trie in depth-first order. A forward pass then finds the best last piece
of every prefix and keeps what the next word's prefix shares.

The model's scores are merge ranks, not log probabilities, so the pieces with the best sum
would not be the ones its merges give. Instead of summed scores, a prefix therefore keeps
its last piece, and a piece may follow another only if merging their text leaves both whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from leadwright.llm import words as W

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
MODEL_FILE = "piece_bpe_32k.model"
# Words whose pieces a task remembers from one batch to the next, until it ends.
REMEMBERED = 800_000


class Pieces:
    """Encoder and decoder for one SentencePiece model with merge ranks and byte fallback."""

    def __init__(self, model: bytes):
        p = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = p.id_to_piece(list(range(p.vocab_size())))
        self.bytes = {int(n[3:5], 16): i for i, n in enumerate(names) if p.is_byte(i)}
        self.ids = {n: i for i, n in enumerate(names) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))}
        self.score = {n: p.get_score(i) for n, i in self.ids.items()}
        # Every end of a piece, with the piece's id where the end is a piece itself.
        self.ends = {n[i:]: None for n in self.ids for i in range(len(n) - 1)} | self.ids
        self.packed = {n: np.int32(i).tobytes() for n, i in self.ids.items()}
        self.texts = [n.encode() for n in names]
        for b, i in self.bytes.items():
            self.texts[i] = bytes([b])
        for i in range(len(names)):
            if p.is_control(i):
                self.texts[i] = b""
        self.follows: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a text by merging the best-ranked neighbours, leftmost first."""
        parts, score = list(text), self.score.get
        while True:
            best, at = -np.inf, 0
            for i in range(1, len(parts)):
                s = score(parts[i - 1] + parts[i])
                if s is not None and s > best:
                    best, at = s, i
            if not at:
                return parts
            parts[at - 1 : at + 1] = [parts[at - 1] + parts[at]]

    def may_follow(self, pair: tuple[str, str]) -> bool:
        found = self.follows[pair] = self.merge(pair[0] + pair[1]) == [*pair]
        return found

    def forward(self, words: Iterable[str]) -> None:
        """Find the packed ids of each word, in sorted order; shared prefixes are passed once."""
        ends, follows, none, packed = self.ends, self.follows.get, (), self.packed.get
        last: list[str] = [""]
        before = ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                found = word[end - 1]
                # At most one of the pieces that end here can follow what its start has.
                for at in range(end - 2, -1, -1):
                    piece = word[at:end]
                    known = ends.get(piece, none)
                    if known is none:
                        break
                    if known is not None:
                        pair = (last[at], piece)
                        fits = follows(pair) if at else True
                        if fits or (fits is None and self.may_follow(pair)):
                            found = piece
                            break
                last.append(found)
            before = word
            ids, end = [], len(word)
            while end:
                piece = last[end]
                ids.append(packed(piece) or self.pack(piece))
                end -= len(piece)
            ids.reverse()
            self.known[word] = b"".join(ids)

    def pack(self, piece: str) -> bytes:
        """The ids of the bytes of a piece that has no id."""
        return np.array([self.bytes[b] for b in piece.encode("utf-8", "replace")], np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        """Piece ids of each text as packed 32-bit integers."""
        split = [WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        new = {w for words in split for w in words if w not in self.known}
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = {w for words in split for w in words}
        self.forward(new)
        if len(self.follows) > 4 * REMEMBERED:
            self.follows.clear()
        return [None if t is None else b"".join(map(self.known.__getitem__, words)) for t, words in zip(texts, split)]

    def decode(self, ids: Iterable[int]) -> str:
        """Text of the ids. Bytes that form no character become replacement characters."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace").replace(MARK, " ")
        return text[1:] if text[:1] == " " else text


def _texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    for batch, _, _ in W.slices(batches, "text"):
        yield batch, batch.column("text").to_pylist()


def encode_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """Piece ids of each row of documents (doc_id, text), and whether they decode to the text.

    A null text has null ids and n_pieces 0; an empty one has no ids. A text that holds the
    mark "▁" itself comes back with a space there, so its round trip is false. Repeated
    rows stay; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for batch, texts in _texts_of(batches):
            packed = pieces.encode(texts)
            ids = [None if p is None else np.frombuffer(p, np.int32) for p in packed]
            same = [t is None or pieces.decode(i.tolist()) == t for i, t in zip(ids, texts)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32())),
                "n_pieces": pa.array([0 if i is None else len(i) for i in ids], pa.int64()), "round_trip": pa.array(same),
            })

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, n_pieces long, round_trip boolean")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """Text of each row of encoded (doc_id, ids); null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for batch in batches:
            texts = [None if i is None else pieces.decode(i) for i in batch.column("ids").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """The model file's bytes, from `folder` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def pieces_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), read_model())
