from __future__ import annotations

import hashlib
import re

from shoplens.llm.digest_index import DigestIndex, first_copies


def expected(rows):
    """By brute force: digest, group size and the kept id of every row."""
    plain = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for _, text in rows]
    out = []
    for (doc_id, _), own in zip(rows, plain):
        same = [(-len(text or ""), other is None, other or 0, other) for (other, text), p in zip(rows, plain) if p == own]
        out.append((doc_id, min(same)[3], len(same), hashlib.sha256(own.encode()).hexdigest()))
    return out


def test_one_row_per_document_with_the_copy_that_stays(spark, odd, scratch):
    found = DigestIndex(spark, f"{scratch}/index").add(odd, "a").collect()
    rows = [(r.doc_id, r.text) for r in odd.collect()]
    key = repr
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=key) == sorted(expected(rows), key=key)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in found}) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_later_batches_meet_the_index(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index", buckets=2)
    batch = lambda *rows: spark.createDataFrame(rows, "doc_id bigint, text string")
    assert index.add(batch((5, "a b"), (6, "c")), "monday").where("kept").count() == 2
    tuesday = batch((1, "ab"), (2, "d"), (3, "d "))
    for _ in range(2):  # the second time as after a stop
        found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in index.add(tuesday, "tuesday").collect()}
        assert found == {1: (5, 2, False), 2: (3, 2, False), 3: (3, 2, True)}
    assert DigestIndex(spark, f"{scratch}/index", buckets=2).rows().count() == 3


def test_the_index_side_of_the_anti_join_is_not_shuffled(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index", buckets=4)
    index.add(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), "a")
    new = spark.createDataFrame([("x",)], "digest string")
    plan = new.join(index.rows().hint("merge"), "digest", "left_anti")._jdf.queryExecution().toString()
    physical = plan[plan.index("Physical Plan"):]
    assert "SortMergeJoin" in physical and physical.count("Exchange hashpartitioning") == 1


def test_first_copies_keeps_columns(odd, empty):
    kept = first_copies(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == [-1, 2, 5, 6, 7, 8]
    assert first_copies(empty).count() == 0
