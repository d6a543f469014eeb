"""Encoding texts to the pieces of a trained subword model, and back.

The model is a SentencePiece file of the byte-pair kind with byte fallback.
White space is marked: every space becomes ``▁`` and one more stands before
the text, so that words carry their space in front. A ``▁`` of the text itself
is written by its bytes, so that it is not taken for a space.
"""

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from telemetra.llm.text import document_columns, document_rows, document_schema, slices, utf8
from telemetra.sources.tables import read_table

MARK = "▁"
#: Stands for a ``▁`` of the text while spaces are marked; no UTF-8 text holds it.
_LITERAL = "\ud800"
#: Marked words, and line breaks, which belong to no piece of more characters.
_MARKED = re.compile(rf"{MARK}+[^{MARK}\n]*|[^{MARK}\n]+|\n")


class PieceModel:
    """The pieces of a model file, given as its bytes."""

    def __init__(self, proto: bytes):
        model = SentencePieceProcessor(model_proto=proto)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(pieces)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.ranks = {pieces[i]: -model.get_score(i) for i in plain}
        if any("\n" in piece or MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("pieces that span words are not supported")
        self.bytes = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        #: The id of each piece as it stands in an array of int32.
        self.codes = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        self.texts = [b""] * len(pieces)
        for i in plain:
            self.texts[i] = pieces[i].replace(MARK, " ").encode()
        for byte, i in enumerate(self.bytes):
            self.texts[i] = bytes([byte])
        self.edges = lru_cache(None)(self._edges)
        self.follows = lru_cache(250_000)(self._follows)
        self.words: dict[str, bytes] = {}

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """The first and the last part of a piece while it is merged from its
        characters, each with the rank of the merge that made it. None if
        merging does not end in the piece."""
        parts = list(piece)
        first, last = [(parts[0], 0.0)], [(parts[-1], 0.0)]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == np.inf:
                return None
            at = ranks.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                first.append((parts[0], rank))
            if at == len(parts) - 1:
                last.append((parts[-1], rank))
        return first, last

    def _follows(self, left: str, right: str) -> bool:
        """Whether the two pieces stay apart when their text is merged pair by
        pair, best rank first and leftmost among equals: no merge across
        their border may come before both border parts have grown on."""
        if not left or not (before := self.edges(left)) or not (after := self.edges(right)):
            return not left and self.edges(right) is not None
        a, b = before[1], after[0]
        i = j = 0
        while True:
            next_a = a[i + 1][1] if i + 1 < len(a) else np.inf
            next_b = b[j + 1][1] if j + 1 < len(b) else np.inf
            across = self.ranks.get(a[i][0] + b[j][0], np.inf)
            if across < next_a and across <= next_b:
                return False
            if next_a == next_b == np.inf:
                return True
            i, j = (i + 1, j) if next_a <= next_b else (i, j + 1)

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The piece ids of marked words, as the bytes of an int32 array.

        The words are visited in sorted order, which walks their trie depth
        first. ``ends[i]`` is the last piece of the best way to write the
        first ``i`` characters: the one way whose neighbouring pieces are
        stable under merging. It depends on those characters alone, so a word
        starts from the states of the prefix that it shares with the word before.
        One more character mostly makes that piece longer, so this is tried first.
        """
        found, ends, last = {}, [""], ""
        codes, follows = self.codes, self.follows
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, last):
                if a != b:
                    break
                shared += 1
            del ends[shared + 1 :]
            piece = ends[-1]
            for end in range(shared + 1, len(word) + 1):
                piece += word[end - 1]
                if piece not in codes or not follows(ends[end - len(piece)], piece):
                    for start in range(end - 1, -1, -1):
                        piece = word[start:end]
                        if (piece in codes or start == end - 1) and follows(ends[start], piece):
                            break
                ends.append(piece)
            ids, end = [], len(word)
            while end:
                piece = ends[end]
                ids.append(codes.get(piece) or self._spelled(piece))
                end -= len(piece)
            ids.reverse()
            found[word] = b"".join(ids)
            last = word
        return found

    def _spelled(self, character: str) -> bytes:
        """The ids of the bytes of a character that is no piece."""
        return np.array([self.bytes[byte] for byte in character.replace(_LITERAL, MARK).encode()], np.int32).tobytes()

    def encode(self, texts: list[bytes], most_words: int = 200_000) -> list[np.ndarray]:
        """Piece ids of each text. Words are encoded once and remembered, up
        to ``most_words`` from earlier calls."""
        marked = [_MARKED.findall(MARK + text.decode().replace(MARK, _LITERAL).replace(" ", MARK)) if text else [] for text in texts]
        if len(self.words) > most_words:
            self.words.clear()
        self.words |= self.encode_words({word for words in marked for word in words} - self.words.keys())
        known = self.words
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in marked]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of piece ids, without the mark put before it."""
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:]


@lru_cache(1)
def _model(proto: bytes) -> PieceModel:
    return PieceModel(proto)


def encode_pieces(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``token_ids`` (array of int), their number
    ``n_tokens``, and ``decoded``, the text written back from the ids; these
    replace input columns of the same names.

    Null and empty texts have no ids and decode to the empty text. ``decoded``
    equals the text.

    Nothing is shuffled. The model file, of fixed size, is read by the
    driver and broadcast; tasks hold one slice of texts at a time.
    """
    with open(model_path, "rb") as file:
        proto = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(proto.value)
        for batch in slices(batches, "text", 1_000_000):
            ids = model.encode(utf8(batch.column("text")))
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))
            texts = pa.array([model.decode(own) for own in ids], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("document"), lists, texts], ["document", "token_ids", "decoded"])

    rows = document_rows(docs, text_column)
    result = rows.mapInArrow(encoded, document_schema(rows, token_ids="array<int>", decoded="string"))
    kept = document_columns(docs, "token_ids", "n_tokens", "decoded")
    return result.select(*kept, F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "decoded")


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Which subword ids does each document become, and do they give its text
    back? The model defaults to the byte-pair file in the folder that
    TOKENIZER_DIR names."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encode_pieces(documents, path).select("doc_id", "n_tokens", "token_ids", exact.alias("restored"))
