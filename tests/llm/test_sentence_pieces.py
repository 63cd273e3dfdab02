"""Tests comparing the encoder and decoder transducers with the sentencepiece library."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from patronage.llm.piece_model import PieceType, Piece, PieceModel, read_piece_model
from patronage.llm.piece_transducer import Decoder, Encoder
from patronage.llm.queries import sentencepiece_round_trip
from patronage.llm.sentence_pieces import decode_documents, encode_documents
from patronage.llm.vocabularies import SENTENCEPIECE_FILE, resolve_vocabulary_path
from patronage.sources.literals import create_literal_df
from tests.llm.support import EDGE_CASE_ROWS, to_multiset

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" ▁\n\r\t=-.1aenst",
        " " * 9,
        "the",
        "ing",
        "====",
        "<s>",
        "<0x41>",
        "é",
        "漢",
        "𝒳",
    ]
)
TEXTS = st.lists(
    st.lists(
        EDGE_CASE_FRAGMENTS | EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")
    ).map("".join),
    min_size=1,
    max_size=4,
)
# Byte replacements that patch one option in the model file: the algorithm or a normaliser flag.
VARIANTS = {
    "as given": (b"", b""),
    "no dummy prefix": (b"identity\x12\x00\x18\x01", b"identity\x12\x00\x18\x00"),
    "trimming": (
        b"identity\x12\x00\x18\x01\x20\x00",
        b"identity\x12\x00\x18\x01\x20\x01",
    ),
    "by words": (b"tok_v0\x18\x02", b"tok_v0\x18\x03"),
}


@pytest.fixture(scope="module")
def model_file():
    return resolve_vocabulary_path(SENTENCEPIECE_FILE)


@pytest.fixture(scope="module")
def load(model_file, tmp_path_factory):
    @cache
    def load_variant(name):
        path = tmp_path_factory.mktemp("model") / "variant.model"
        path.write_bytes(model_file.read_bytes().replace(*VARIANTS[name]))
        model = read_piece_model(path)
        return (
            SentencePieceProcessor(model_file=str(path)),
            Encoder(model),
            Decoder(model),
        )

    return load_variant


@pytest.mark.parametrize("variant", ["as given", "no dummy prefix", "trimming"])
@settings(max_examples=400, database=None, deadline=None)
@given(texts=TEXTS)
def test_shortest_path_encoding_matches_sentencepiece(load, variant, texts):
    reference, encode, decode = load(variant)
    ids = encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@settings(max_examples=400, database=None, deadline=None)
@given(
    ids=st.lists(
        st.integers(0, 300) | st.integers(0, 31_999) | st.sampled_from([0, 1, 28_705])
    )
)
@example(ids=[197, 1, 131])
@example(ids=[1, 258, 2, 257])
def test_decoding_arbitrary_ids_matches_sentencepiece(load, ids):
    reference, _, decode = load("as given")
    assert decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids)
    ]


def test_unigram_model_prefers_most_likely_path_over_longest_match():
    scores = {
        "a": -3.0,
        "b": -3.0,
        "c": -9.0,
        "ab": -2.0,
        "bc": -2.5,
        "abc": -6.0,
        "c▁a": -1.0,
    }
    pieces = [Piece(f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256)]
    pieces += [Piece(text, score, PieceType.NORMAL) for text, score in scores.items()]
    model = PieceModel(
        pieces,
        is_bpe=False,
        adds_dummy_prefix=False,
        removes_extra_spaces=False,
        unknown_surface="?",
    )
    encoded = Encoder(model)(pa.array(["abc", "abc abé"])).to_pylist()
    assert [[pieces[token_id].text for token_id in ids] for ids in encoded] == [
        ["a", "bc"],
        ["ab", "c▁a", "b", "<0xC3>", "<0xA9>"],
    ]


def test_sample_corpus(spark, sample_dir, sample_rows, load):
    encoded = [
        (doc_id, load("as given")[0].encode(text), text)
        for doc_id, text, _ in sample_rows
    ]
    assert to_multiset(
        sentencepiece_round_trip(spark, sample_dir).collect()
    ) == to_multiset((*row, len(row[1])) for row in encoded)


def test_edge_case_rows(odd_documents, model_file, load):
    round_trip_df = decode_documents(
        encode_documents(odd_documents, model_file), model_file
    ).select("doc_id", "ids", "text")
    expected = [
        (doc_id, load("as given")[0].encode(text or ""), text or "")
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert to_multiset(round_trip_df.collect()) == to_multiset(expected)


def test_missing_and_out_of_range_ids(spark, model_file):
    rows = [(None, "old"), ([], "old"), ([1, None, -1, 32_000, 2], "old")]
    df = create_literal_df(spark, rows, "ids array<int>, text string")
    assert [row.text for row in decode_documents(df, model_file).collect()] == [
        "",
        "",
        " ⁇ " * 3,
    ]


def test_empty_input(no_documents, model_file):
    assert encode_documents(no_documents, model_file, decode=True).collect() == []


def test_rejects_unsupported_model_type(load):
    with pytest.raises(ValueError, match="another algorithm"):
        load("by words")
