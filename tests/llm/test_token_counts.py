"""Tests comparing token counts with the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from patronage.llm.queries import document_token_counts
from patronage.llm.token_counts import PreTokenizer, count_tokens
from patronage.llm.vocabularies import BYTE_BPE_FILE, resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, to_multiset

PRE_TOKENIZER = PreTokenizer("(?!)")
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"'' \n\t!1²sStrelvmd", "ll", "'s", "'re", "  ", " ", "\x1c", "\x85", "́"]
)


def reference_token_counts(rows):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(BYTE_BPE_FILE)))
    for doc_id, text, _ in rows:
        yield doc_id, len((text or "").encode()), len(
            tokenizer.encode(text or "", add_special_tokens=False)
        )


@settings(max_examples=800, database=None, deadline=None)
@given(
    st.lists(
        st.lists(
            EDGE_CASE_FRAGMENTS | EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")
        ).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_pre_tokenizer_matches_tokenizers_library(texts):
    reference_pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    expected = [
        (i, text[start:end])
        for i, text in enumerate(texts)
        for _, (start, end) in reference_pre_tokenize(text)
    ]
    row_indices, pretokens, _ = PRE_TOKENIZER(pa.array(texts))
    assert list(zip(row_indices, pretokens.to_pylist(), strict=True)) == expected


def test_sample_corpus(spark, sample_dir, sample_rows):
    expected = [(*row, row[2] > 1024) for row in reference_token_counts(sample_rows)]
    assert to_multiset(
        document_token_counts(spark, sample_dir).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("common", [0, 50])
def test_edge_case_rows_with_few_or_no_common_pretokens(
    odd_documents, as_on_a_cluster, common
):
    counts_df = count_tokens(
        odd_documents, resolve_vocabulary_path(BYTE_BPE_FILE), common
    )
    assert to_multiset(counts_df.collect()) == to_multiset(
        reference_token_counts(EDGE_CASE_ROWS)
    )


def test_empty_input(no_documents):
    assert (
        count_tokens(no_documents, resolve_vocabulary_path(BYTE_BPE_FILE)).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(no_documents):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(no_documents, resolve_vocabulary_path("word_bpe_49k.json"))
