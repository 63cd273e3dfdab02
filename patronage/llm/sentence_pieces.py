"""SentencePiece encoding and decoding of a corpus, using the transducers in :mod:`patronage.llm.piece_transducer`.

Both run in a single pass with no shuffle. Each task compiles the model once and processes its texts in small chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import CHUNK_BYTES, runs, chunk_texts
from patronage.llm.corpus import normalize_text
from patronage.llm.piece_model import PieceType, read_piece_model
from patronage.llm.piece_transducer import Decoder, Encoder

# Larger chunks allow more lattice reuse between words.
_ENCODING_CHUNK_BYTES = 2**22


def encode_documents(
    documents: DataFrame, model_file: str | Path, decode: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` (matching the ``sentencepiece`` library) and ``n_tokens``.

    No BOS or EOS tokens are added, and strings such as ``<s>`` are treated as plain text. With ``decode``, a
    ``decoded`` column is added, which equals the original text unless it contains U+2581, the model's space marker.
    Null and empty texts have no tokens and decode to an empty string. Rows are processed independently, so null
    document ids and duplicate rows are preserved. Other columns are dropped, and empty input gives empty output.
    """
    model = read_piece_model(model_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        decoder = Decoder(model) if decode else None
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _ENCODING_CHUNK_BYTES):
                encoded = pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "ids": encoder(batch["text"][chunk]),
                    }
                )
                yield (
                    encoded.append_column("decoded", decoder(encoded["ids"]))
                    if decode
                    else encoded
                )

    schema = (
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    )
    texts = documents.select("doc_id", normalize_text().alias("text"))
    encoded = texts.mapInArrow(
        encode_batches, f"{schema}, decoded string" if decode else schema
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def decode_documents(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing column of that name.

    Control tokens produce no output. Null and out-of-vocabulary ids are treated as the unknown token, and
    a null or empty array decodes to an empty string.
    """
    model = read_piece_model(model_file)
    unk_id = [piece.kind for piece in model.pieces].index(PieceType.UNKNOWN)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for ids in batches:
            for chunk in runs(ids.value_lengths().to_numpy() + 1, CHUNK_BYTES):
                yield decoder(ids[chunk])

    token_ids = F.coalesce("ids", F.array())
    valid_ids = F.transform(
        token_ids,
        lambda id_: F.when(id_.between(0, len(model.pieces) - 1), id_).otherwise(
            unk_id
        ),
    )
    return encoded.withColumn("text", decode_batches(valid_ids))
