"""Counts of the transducer against plain Python, and the audit against running every order of filters."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crashcube.llm import filter_audit, queries


def _plain(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(text or ""), len(re.findall(r"[#$%&*|]", text or ""))


def _counts(texts: list[str | None]) -> list[tuple[int, ...]]:
    array = pa.array([None, *texts, "x"], pa.string()).slice(1, len(texts))
    return [tuple(row) for data, borders in filter_audit._blocks(array) for row in np.stack(filter_audit.counted(data, borders), axis=1).tolist()]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("aB \t\n\x00\x1cé日🎉\xa0#|"), max_size=40), max_size=6))
def test_counts_equal_plain_python(texts):
    assert _counts(texts) == [_plain(t) for t in texts]


def test_counts_of_long_and_repeated_words(monkeypatch):
    texts = ["a" * 5000 + " " + "a" * 5000 + " " + "a" * 4999 + "b", "word " * 50_000, " ".join(map(str, range(60_000))), "x" * 300_000, "", " ", None, "x"]
    assert _counts(texts) == [_plain(t) for t in texts]
    # With one hash for all words, only comparing their bytes tells them apart.
    monkeypatch.setattr(filter_audit, "mix", np.zeros_like)
    few = ["one two one", "two two", "longer-than-eight longer-than-eighT longer-than-eight"]
    assert _counts(few) == [_plain(t) for t in few]


def _every_order(documents, labels):
    """The audit by running all filters on all documents, one order after the other."""
    good, toxic = ({d for d, *marks in labels if marks[k] == 1} for k in (0, 1))
    fails = []
    for d, source, text in documents:
        words, distinct, capitals, points, symbols = _plain(text)
        copy = any((t or "") == (text or "") and e < d for e, _, t in documents)
        fails.append((source or "", d, {f for f, x in zip("ABCDE", (words < 50, 100 * distinct < 65 * words, 100 * capitals > 5 * points, symbols > 0, copy)) if x}))
    found = {}
    for part in {p for p, _, _ in fails}:
        own, shapley = [(d, f) for p, d, f in fails if p == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order):
                removed = [d for d, failed in left if f in failed]
                left = [(d, failed) for d, failed in left if f not in failed]
                shapley[f] += len(removed)
                found[part, "".join(order), step + 1] = [len(left), len(removed), sum(f in failed for _, failed in own) - len(removed),
                                                         sum(failed == {f} for _, failed in own), len(good & {*removed}), len(toxic & {*removed})]
        for (p, order, step), row in found.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {(*key, *row) for key, row in found.items()}


def test_audit_equals_running_every_order(spark, odd):
    documents = [(r["doc_id"], r["source"], r["text"]) for r in queries.table(spark, odd, "documents").collect()]
    labels = [(r["doc_id"], r["quality"], r["toxic"]) for r in queries.table(spark, odd, "labels").collect()]
    found = [tuple(r) for r in queries.filter_interactions(spark, odd).collect()]
    assert len(found) == len(set(found)) and set(found) == _every_order(documents, labels)


def test_copies_repeated_ids_and_empty_tables(spark):
    rows = [(1, "a", "x", 0), (1, "a", "x", 0), (2, None, "x", 0), (3, "", "x", 0), (4, "a", None, 0), (5, "a", "", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, words int")
    labels = spark.createDataFrame([(3, None, 1), (3, 1, 0), (5, None, None)], "doc_id long, quality int, toxic int")
    found = {tuple(r) for r in filter_audit.failures(documents, labels, queries.FILTERS, "source").collect()}
    assert found == {("a", 1, False, False, 3), ("a", 17, False, False, 1), ("", 17, False, False, 1), ("", 17, True, True, 1)}
    none = filter_audit.failures(documents.limit(0), labels, queries.FILTERS, "source")
    assert none.count() == filter_audit.orders(none, "ABCDE").count() == 0
