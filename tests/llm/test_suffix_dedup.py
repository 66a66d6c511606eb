"""Check substring deduplication against a brute-force count of all byte windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudmart.llm.queries import repeated_substrings
from fraudmart.llm.suffix_dedup import (
    remove_repeated_substrings,
    find_repeated_suffixes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import read_table


def compute_expected_dedup(texts, window):
    """Return the expected removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


@pytest.mark.parametrize(
    ("window", "session"),
    [(200, "spark"), (200, "slicing_spark"), (37, "spark"), (5, "spark")],
)
def test_removed_spans_match_brute_force(request, window, session):
    passage = generate_text("shared", 80)
    edge_text = generate_text("edge", 90)
    split_text = generate_text("split", 90)
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 150,
        "a" * window,
        "b" * (window + 1),
        "abcdefg" * 30,
        "z" * 50_000,
        generate_text(0, 40_000),
    ]
    texts += [
        f"<{edge_text[:window]}>",
        f"[{edge_text[:window]}]",
        f"<{edge_text[-window + 1 :]}>",
        f"[{edge_text[-window + 1 :]}]",
    ]
    texts += [
        split_text[: window + 1],
        split_text[: window // 2],
        split_text[window // 2 : window + 1],
        *[generate_text("copy", 70)] * 40,
    ]
    for seed in range(150):
        start = random.Random(seed).randrange(60)
        texts.append(
            generate_text(seed + 1, 30)
            + passage[start : start + 110 + seed]
            + generate_text(-seed - 0.5, 30)
        )

    actual = collect_by_doc_id(
        remove_repeated_substrings(
            documents(request.getfixturevalue(session), enumerate(texts)), window
        )
    )
    for doc_id, (spans, remainder) in enumerate(compute_expected_dedup(texts, window)):
        assert (list(map(tuple, actual[doc_id].spans)), actual[doc_id].remainder) == (
            spans,
            remainder,
        )


def test_duplicates_are_detected_by_text_not_doc_id(spark):
    rows = [(1, generate_text(1, 60))] * 2 + [
        (1, generate_text(2, 60)),
        (None, generate_text(3, 60)),
        (None, generate_text(4, 60)),
        (2, generate_text(4, 60)),
    ]
    remainders = [
        row.remainder.decode()
        for row in remove_repeated_substrings(documents(spark, rows)).collect()
    ]
    assert sorted(remainders) == sorted(
        ["", "", "", "", generate_text(2, 60), generate_text(3, 60)]
    )


def test_job_summarises_removed_spans(spark, small_dir):
    docs = read_table(small_dir, "documents")
    expected = set()
    for doc, (spans, remainder) in zip(
        docs, compute_expected_dedup([doc["text"] for doc in docs], 200)
    ):
        size = len(doc["text"].encode())
        expected.add(
            (
                doc["doc_id"],
                size,
                size - len(remainder),
                len(spans),
                hashlib.sha256(remainder).hexdigest(),
            )
        )
    assert set(map(tuple, repeated_substrings(spark, small_dir).collect())) == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a", b"\0", b"abababab", b"aaaaaaaaa"])).map(b"".join),
    st.integers(1, 27),
)
def test_radix_sort_returns_exactly_the_repeated_suffixes_in_order(data, depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    windows = [data[start : start + depth] for start in starts]
    actual = find_repeated_suffixes(
        np.frombuffer(data, np.uint8), starts.copy(), np.zeros_like(starts), depth
    )
    assert [windows[start] for start in actual] == sorted(
        window for window in windows if windows.count(window) > 1
    )
