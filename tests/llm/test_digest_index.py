"""Exact deduplication against a lasting index."""

from __future__ import annotations

import hashlib
import string
import uuid
from collections import Counter

import pytest

from optionframe.llm.digest_index import create_index, deduplicate

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture()
def index(spark, scratch_dir):
    return create_index(spark, f"digests_{uuid.uuid4().hex}", f"{scratch_dir}/index", buckets=4)


def expected(rows):
    digests = [(i, hashlib.sha256((text or "").translate(LOWER).encode()).hexdigest()) for i, text in rows]
    sizes = Counter(d for _, d in digests)
    keep = {d: max((i for i, e in digests if e == d and i is not None), default=None) for d in sizes}
    return Counter((i, keep[d], sizes[d], i == keep[d], d) for i, d in digests)


def test_first_batch_keeps_the_largest_id_of_each_text(odd_docs, index):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert Counter(tuple(r) for r in deduplicate(odd_docs, index).collect()) == expected(rows)


def test_only_a_to_z_are_folded(spark, index):
    docs = spark.createDataFrame([(1, "ÉTÉ ok"), (2, "ÉTÉ OK"), (3, "été ok")], "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in deduplicate(docs, index).collect()} == {1: 2, 2: 2, 3: 3}


def test_later_batches_meet_the_index(spark, index):
    batch = lambda rows: deduplicate(spark.createDataFrame(rows, "doc_id long, text string"), index)
    batch([(1, "a"), (2, "b")])
    again = {r.doc_id: (r.keep_id, r.kept, r.group_size) for r in batch([(7, "A"), (8, "c"), (9, "c")]).collect()}
    assert again == {7: (1, False, 1), 8: (9, False, 2), 9: (9, True, 2)}
    assert spark.table(index).count() == 3
    repeated = {r.doc_id: r.kept for r in batch([(1, "a"), (2, "b")]).collect()}
    assert repeated == {1: True, 2: True} and spark.table(index).count() == 3


def test_a_folder_can_be_attached_again(spark, scratch_dir):
    path = f"{scratch_dir}/index"
    first = create_index(spark, f"digests_{uuid.uuid4().hex}", path, buckets=4)
    deduplicate(spark.createDataFrame([(1, "a")], "doc_id long, text string"), first)
    second = create_index(spark, f"digests_{uuid.uuid4().hex}", path, buckets=4)
    assert [r.kept for r in deduplicate(spark.createDataFrame([(2, "a")], "doc_id long, text string"), second).collect()] == [False]


def test_the_index_is_joined_without_a_shuffle(spark, index, capsys):
    deduplicate(spark.createDataFrame([(1, "a")], "doc_id long, text string"), index)
    batch = spark.createDataFrame([("x",)], "digest string").repartition(4, "digest")
    batch.hint("merge").join(spark.table(index), "digest", "left_anti").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_no_documents(no_docs, index):
    assert deduplicate(no_docs, index).collect() == []
