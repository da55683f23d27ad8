"""SentencePiece ids of whole texts, and texts from ids.

SentencePiece writes a space as the marker U+2581 and puts one before the text.
Where no piece of a vocabulary holds a marker behind another character, no piece
can reach across the start of a marked word, so a text's ids are those of its
marked words in their order. Each batch of texts therefore has a table of its
distinct marked words: every new one is segmented once, and the ids are joined
back by position. Vocabularies with pieces that do cross get whole texts.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lendsight.llm.frames import fresh

MARKER = "▁"
MARKED_WORD = re.compile(" +[^ ]*")
# A worker keeps its table from batch to batch until it holds this many words;
# longer words than this (in characters) are segmented anew each time.
REMEMBERED_WORDS = 200_000
LONGEST_REMEMBERED = 48


def packed(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class PieceCodec:
    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.begin, self.end = packed([self.model.bos_id()]), packed([self.model.eos_id()])
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.by_word = not any(MARKER in piece.lstrip(MARKER) for piece in pieces) and self._marks_spaces_alone()
        # A lone marker: a text's last space, which has no word of its own.
        self.table = {" ": packed([self.model.piece_to_id(MARKER)])}

    def _marks_spaces_alone(self) -> bool:
        """Whether the model leaves all but spaces as they are and adds the first marker itself."""
        return all("".join(self.model.encode(text, out_type=str)) == MARKER + text.replace(" ", MARKER)
                   for text in ("a  a", " a ", "a"))

    def _whole(self, text: str) -> bytes:
        return packed(self.model.encode(text))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Each text's ids between the begin and the end id; a null text counts as empty."""
        texts = [text or "" for text in texts]
        if not self.by_word:
            return [self.begin + self._whole(text) + self.end for text in texts]
        if len(self.table) > REMEMBERED_WORDS:
            self.table = {" ": self.table[" "]}
        out = []
        for text in texts:
            # The model adds the first marker only to texts that hold anything.
            words = MARKED_WORD.findall(f" {text.replace(MARKER, ' ')}") if text else []
            new = [word for word in dict.fromkeys(words) if word not in self.table]
            # The first marker of each is the one that the model adds.
            self.table.update(zip(new, map(packed, self.model.encode([word[1:] for word in new], num_threads=1))))
            out.append(b"".join((self.begin, *map(self.table.__getitem__, words), self.end)))
            for word in new:
                if len(word) > LONGEST_REMEMBERED:
                    del self.table[word]
        return out

    def decode(self, rows: Iterable[bytes | None]) -> list[str]:
        """The text of each row's ids; null ids count as none."""
        return [self.model.decode(array("I", ids).tolist()) if ids else "" for ids in rows]


@functools.lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """The worker's codec for a model file, loaded once."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model: str, decoded: bool = False) -> DataFrame:
    """All rows of ``docs`` with ``ids``: begin id, the whole text's ids, end id.

    Ids are little-endian unsigned 32-bit integers in a binary column. With
    ``decoded``, a column of that name holds the text that the ids stand for,
    made in the same pass. A null text counts as empty; repeated rows stay;
    columns already named like a result are replaced; an empty table gives an
    empty result. ``model`` is a SentencePiece model that every executor can
    read at that path.
    """
    @F.pandas_udf("ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = piece_codec(model)
        for texts in batches:
            ids = codec.encode(texts)
            yield pd.DataFrame({"ids": ids, "decoded": codec.decode(ids) if decoded else None}, dtype=object)

    (pieces,) = fresh(docs, "pieces")
    found = docs.withColumn(pieces, encode("text"))
    names = ["ids", "decoded"] if decoded else ["ids"]
    return found.withColumns({name: F.col(pieces)[name] for name in names}).drop(pieces)


def decode_pieces(rows: DataFrame, model: str) -> DataFrame:
    """All rows with ``decoded``, the text that their ``ids`` stand for (none: empty)."""
    @F.pandas_udf(StringType())
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series(piece_codec(model).decode(ids), dtype=object)

    return rows.withColumn("decoded", decoded(F.col("ids")))
