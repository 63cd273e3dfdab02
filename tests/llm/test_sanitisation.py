"""Tests for detecting PII and the terms that reveal it. All addresses, numbers and names here are synthetic."""

import hashlib
import math
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm.personal_data import PII_TYPES, find_pii
from patronage.llm.queries import personal_data_report
from patronage.llm.sanitisation import (
    DisclosurePolicy,
    _find_term_occurrences,
    find_revealing_terms,
    sanitise,
    find_sensitive_spans,
)
from patronage.llm.terms import TermBloomFilter, TermExtractor
from patronage.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    check_and_collect_base_columns,
    generate_text,
    to_multiset,
    add_conflicting_columns,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits):
    doubled = [
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "0255",
    "256",
    "1.2.",
    "b.c",
    "4111 1111 ",
    "1111",
    "٣",
    "\n",
]


def reference_pii_matches(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@settings(max_examples=1500, database=None, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=20).map("".join))
def test_linear_scan_matches_reference_regexes(text):
    assert find_pii(text) == reference_pii_matches(text)


@pytest.mark.parametrize(
    "text",
    [
        "a@b.c_d@e.f",
        "@b.c@e.f",
        "a@b.c@d.e",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "+4111 1111 1111 1111",
        "😀 +1 202.555.0.100",
    ],
)
def test_adjacent_and_overlapping_matches(text):
    assert find_pii(text) == reference_pii_matches(text)


def test_long_character_runs_avoid_quadratic_time():
    text = "a" * 10**6 + " " + "0" * 10**6 + "1.2.3.4 " + "7" * 10**6
    assert find_pii(text) == [("ip", 10**6 + 1, 2 * 10**6 + 8)]


def test_sample_corpus(spark, sample_dir, sample_rows):
    report = {
        row.doc_id: row for row in personal_data_report(spark, sample_dir).collect()
    }
    assert len(report) == len(sample_rows)
    for doc_id, text, _ in sample_rows:
        matches, row = reference_pii_matches(text), report[doc_id]
        serialised_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in matches
        )
        assert row[1:5] == tuple(
            sum(match[0] == pii_type for match in matches) for pii_type in PII_TYPES
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans)
    assert (
        sum(row.spans.startswith(("hint", "identifier")) for row in report.values())
        <= len(report) / 100
    )


@pytest.fixture(scope="module")
def letters(spark):
    """Return a corpus where "Quillon" always co-occurs with one email address and "Zeb" usually does.

    "Call" is common throughout, and one document is duplicated verbatim.
    """
    signed_texts = [
        f"{generate_text(i, words=6)} Call Zeb Quillon, zq@example.com"
        for i in range(8)
    ]
    duplicate_texts = ["Call the xylophonist on +1 202 555 0100"] * 5
    other_texts = [
        f"Call at example.com. {generate_text(i, words=12)}" for i in range(100, 286)
    ]
    return documents(
        spark,
        make_document_rows(
            [*signed_texts, "😀 zeb was here", *duplicate_texts, *other_texts]
        ),
    )


def test_disclosure_is_pmi_divided_by_entity_information_content(letters):
    zeb_hash, quillon_hash, mailbox_hash = TermExtractor()(["zeb quillon zq"]).hashes
    expected = {
        zeb_hash: math.log((8 / 9) / (8 / 200)) / -math.log(8 / 200),
        quillon_hash: 1,
        mailbox_hash: 1,
    }
    assert dict(find_revealing_terms(letters).collect()) == pytest.approx(expected)


def test_generalises_hints_and_removes_identifiers_with_saturated_bloom_filter(
    letters, monkeypatch
):
    monkeypatch.setattr(
        TermBloomFilter, "admits", lambda self, hashes: hashes == hashes
    )
    before, after = (
        dict(df.select("doc_id", "text").collect())
        for df in (letters, sanitise(letters))
    )
    assert after[0] == f"{generate_text(0, words=6)} Call [name] , [email]"
    assert after[8] == "😀 [word] was here"
    assert after[9] == "Call the xylophonist on [phone]"
    assert all(after[doc_id] == before[doc_id] for doc_id in range(14, 200))


def test_spans_follow_disclosure_policy(letters):
    spans = dict(
        find_sensitive_spans(letters, DisclosurePolicy(remove_from=0.95)).collect()
    )
    assert spans[8] == [("identifier", 2, 5)]
    assert [span.kind for span in spans[0]] == ["email", "identifier", "identifier"]


@pytest.mark.parametrize("nearby", [0, 7])
def test_flags_name_regardless_of_distance_from_email(spark, nearby):
    body = "and so on " * 20
    signed_texts = [
        f"Letter {i} Quillon {body * (i >= nearby)} zq@example.com" for i in range(10)
    ]
    spans = dict(
        find_sensitive_spans(
            documents(spark, make_document_rows(signed_texts + [f"Letter {body}"] * 90))
        ).collect()
    )
    assert all(spans[doc_id][1:] == [("identifier", 9, 16)] for doc_id in range(10))


def test_support_counts_distinct_texts_with_shared_signature_but_not_duplicates(spark):
    body = "and so on " * 20
    signed_texts = [f"{i} {body} Quillon zq@example.com" for i in range(3)]
    duplicate_texts = [f"{i} {body} Yarrow ay@example.com" for i in range(2)] * 5
    df = documents(
        spark,
        make_document_rows(
            signed_texts + duplicate_texts + [f"{body} example.com"] * 87
        ),
    )
    assert dict(find_revealing_terms(df).collect()) == dict.fromkeys(
        TermExtractor()(["quillon zq"]).hashes, 1
    )


@pytest.mark.parametrize("threshold", [0.5, 0.95, 1.0])
def test_disclosure_scores_match_brute_force_reference(spark, threshold):
    rng = random.Random(4)

    def generate_letter(seed):
        people = rng.sample(range(30), rng.choice([0, 0, 1, 2]))
        names = [f"name{person}" for person in people if rng.random() < 0.9]
        addresses = [
            f"{prefix}{person}@example.com"
            for person in people
            if rng.random() < 0.85
            for prefix in "ab"
        ]
        return " ".join([*names, generate_text(seed, words=25), *addresses])

    texts = [generate_letter(seed) for seed in range(250)]
    texts += texts[:20] * 2
    docs_by_term = {}
    docs_by_entity = {}
    expected = {}
    for doc_id, text in enumerate(texts):
        for term in re.findall(r"\w+", text.lower()):
            docs_by_term.setdefault(term, set()).add(doc_id)
        for _, start, end in reference_pii_matches(text):
            docs_by_entity.setdefault(text[start:end], set()).add(doc_id)
    for term, term_docs in docs_by_term.items():
        disclosures = [
            1
            + math.log(len(term_docs & entity_docs) / len(term_docs))
            / math.log(len(texts) / len(entity_docs))
            for entity_docs in docs_by_entity.values()
            if len({texts[doc_id] for doc_id in term_docs & entity_docs}) >= 3
        ]
        if max(disclosures, default=0) >= threshold:
            expected[TermExtractor()([term]).hashes[0]] = max(disclosures)
    actual_df = find_revealing_terms(
        documents(spark, make_document_rows(texts)),
        DisclosurePolicy(generalise_from=threshold),
    )
    assert expected and dict(actual_df.collect()) == pytest.approx(expected)


@pytest.mark.parametrize("names", [200, 2_000])
def test_bloom_filter_excludes_other_terms_from_join_as_term_count_grows(spark, names):
    revealing_hashes = TermExtractor()(
        [f"name{i}" for i in range(names)]
    ).hashes.tolist()
    term_filter = TermBloomFilter(
        create_literal_df(spark, zip(revealing_hashes), "term long")
    )
    texts = [f"{generate_text(i)} name{i}" for i in range(200)]
    batch = pa.record_batch(
        {"text_key": [bytes([i]) for i in range(200)], "text": texts}
    )
    assert (
        pa.Table.from_batches(_find_term_occurrences(term_filter, [batch]))[
            "term"
        ].to_pylist()
        == revealing_hashes[:200]
    )


def test_edge_case_rows(spark):
    overlap_rows = [(None, "to 10.0.0.1@example.org!", None)] * 2
    df = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS + overlap_rows))
    expected = [(row[0], []) for row in EDGE_CASE_ROWS] + [
        (None, [("email", 3, 23), ("ip", 3, 11)])
    ] * 2
    assert to_multiset(find_sensitive_spans(df).collect()) == to_multiset(expected)
    assert check_and_collect_base_columns(sanitise(df)) == to_multiset(
        EDGE_CASE_ROWS + [(None, "to [email]!", None)] * 2
    )


def test_empty_input(no_documents):
    assert (
        find_sensitive_spans(no_documents).collect()
        == sanitise(no_documents).collect()
        == []
    )
