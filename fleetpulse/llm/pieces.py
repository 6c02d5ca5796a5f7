"""Encoding and decoding with a SentencePiece BPE model through a table of distinct chunks.

Where no piece of the vocabulary continues past a white-space marker, a marked word
is segmented on its own.  Texts repeat their words, so each task keeps a table of
the distinct words it has met: every word is segmented once and its ids are put
back at each of its positions.  The same holds for characters that no longer piece
contains, such as line breaks, which end a chunk as well.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"


class ChunkTable:
    """Ids and decoded text of whole texts, equal to the library's own.

    The table holds the decoded text only where it differs from the chunk.  ``most`` bounds it; it is emptied when full, which costs time but never
    changes a result.
    """

    def __init__(self, model: bytes, most: int = 150_000):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        norm = spec.normalizer_spec
        pieces = [p.piece for p in spec.pieces if p.type == p.NORMAL]
        if (norm.precompiled_charsmap or spec.denormalizer_spec.precompiled_charsmap or norm.remove_extra_whitespaces
                or any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)):
            raise ValueError("this model normalises text or has pieces that cross white-space markers")
        self.special = frozenset(i for i, p in enumerate(spec.pieces) if p.type != p.NORMAL)
        self.prefix = MARK if norm.add_dummy_prefix else ""
        norm.add_dummy_prefix = False
        self.model = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        ends = "" if any("\n" in p and len(p) > 1 for p in pieces) else "\n"
        self.chunks = re.compile(f"{MARK}+[^{MARK}{ends}]*|[^{MARK}{ends}]+|{ends or '(?!)'}").findall
        self.lead = self.model.encode("a")
        self.begin, self.end = (struct.pack("<I", i) for i in (self.model.bos_id(), self.model.eos_id()))
        self.most, self.ids, self.texts = most, {}, {}

    def _learn(self, chunks: set[str]) -> None:
        new = [c for c in chunks if c not in self.ids]
        if len(self.ids) + len(new) > self.most:
            self.ids.clear()
            self.texts.clear()
            new = list(chunks)
        found = self.model.encode(new, num_threads=1)
        for chunk, ids in zip(new, found, strict=True):
            self.ids[chunk] = struct.pack(f"<{len(ids)}I", *ids)
        # Ordinary pieces spell out their chunk; bytes, unknown and special ones may decode to something else.
        odd = [(chunk, ids) for chunk, ids in zip(new, found, strict=True) if not self.special.isdisjoint(ids)]
        if odd:
            # A piece in front keeps the decoder from taking the marker for the start of a text.
            for (chunk, _), text in zip(odd, self.model.decode([self.lead + ids for _, ids in odd], num_threads=1), strict=True):
                if text[1:] != chunk.replace(MARK, " "):
                    self.texts[chunk] = text[1:]

    def encode_decode(self, text: str | None) -> tuple[bytes, str]:
        """The ids with begin and end, as little-endian 32-bit integers, and the decoded text."""
        if not text:
            return self.begin + self.end, ""
        chunks = self.chunks(self.prefix + text.replace(" ", MARK))
        self._learn(set(chunks))
        ids = b"".join(map(self.ids.__getitem__, chunks))
        plain = self.texts.keys().isdisjoint(chunks)
        decoded = "".join(chunks if plain else [self.texts.get(c, c) for c in chunks]).replace(MARK, " ")
        return self.begin + ids + self.end, decoded[1:] if self.prefix else decoded


def encode_documents(docs: DataFrame, model_file: str, with_ids: bool = True, most_bytes: int = 4 << 20) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, on demand, the ``ids``.

    A null or empty text has only the begin and end ids and decodes to nothing.  Rows leave a task
    as soon as their ids fill ``most_bytes``, which bounds its memory.  Repeated rows and ids each keep their row.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary file, whatever the input's size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model.value)
        for batch in batches:
            rows, held, size, first = [], [], 0, 0
            for at, text in enumerate(batch.column("text"), 1):
                ids, decoded = table.encode_decode(text.as_py())
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
                if with_ids:
                    held.append(ids)
                    size += len(ids)
                if size >= most_bytes or at == batch.num_rows:
                    columns = [batch.column("doc_id").slice(first, at - first), *map(pa.array, zip(*rows, strict=True))]
                    if with_ids:
                        # The ids stay one buffer: as Python integers they would take many times its size.
                        ends = np.cumsum([0, *(n for n, _, _ in rows)], dtype=np.int32)
                        columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(held), "<i4")))
                    yield pa.RecordBatch.from_arrays(columns, names)
                    rows, held, size, first = [], [], 0, at

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(encode, f"doc_id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids))
