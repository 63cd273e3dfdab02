"""Data skew tests: no line, entity, source or duplicate row is forced into one task, even without broadcast joins."""

from functools import partial

import pytest

from patronage.llm.boilerplate import remove_boilerplate
from patronage.llm.mixing import mix_sources
from patronage.llm.queries import TRAINING_MIX
from patronage.llm.sanitisation import sanitise
from patronage.llm.simhash import drop_near_duplicates, near_duplicate_groups
from patronage.llm.token_counts import count_tokens
from patronage.llm.vocabularies import BYTE_BPE_FILE, resolve_vocabulary_path
from tests.llm.support import documents, generate_text
from tests.plans import capture_actions, unsplittable_joins

# The email address is synthetic.
ROWS = [
    (i // 2, f"{generate_text(i // 4)} ann@example.org\nnotice", f"site {i // 2}")
    for i in range(24)
]


def count_byte_tokens(frame):
    return count_tokens(frame, resolve_vocabulary_path(BYTE_BPE_FILE), common=0)


@pytest.mark.parametrize(
    "operator",
    [
        remove_boilerplate,
        near_duplicate_groups,
        drop_near_duplicates,
        partial(mix_sources, mix=TRAINING_MIX),
        count_byte_tokens,
        sanitise,
    ],
)
def test_all_joins_support_skew_splitting(
    spark, as_on_a_cluster, monkeypatch, operator
):
    unsplittable_per_action = capture_actions(monkeypatch, unsplittable_joins)
    assert operator(documents(spark, ROWS)).collect()
    assert set().union(*unsplittable_per_action) == set()
