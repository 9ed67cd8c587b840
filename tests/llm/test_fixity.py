"""The audit finds exactly the places that differ."""

from __future__ import annotations

from wayfare.llm.fixity import audit, response_records


def test_finds_damaged_missing_and_extra_records(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "é" * (i * 37 % 5000), 1) for i in range(900)]
                                  + [(None, None, None, 1), (7, "http://x/7", "again", 2)],
                                  "page_id long, url string, html string, offset int")
    records = response_records(pages, per_file=300)
    one = {(r.archive, r.offset): bytes(r.payload) for r in records.collect()}
    assert len(one) == 902
    for archive in {a for a, _ in one}:          # records follow each other without a gap
        at = 0
        for _, offset in sorted(k for k in one if k[0] == archive):
            assert offset == at
            at += len(one[archive, offset])
    keys = sorted(one)
    two = dict(one)                               # corruption made up for the test
    two[keys[5]] = b"?" + one[keys[5]][1:]
    two[keys[700]] = None
    del two[keys[300]]
    two["other.warc", 0] = b"new"
    other = spark.createDataFrame([(*k, v) for k, v in two.items()] + [(None, 1, b"x"), ("a", None, b"x")],
                                  "archive string, offset long, payload binary")
    got = {(r.archive, r.offset): r.state for r in audit(records, other).collect()}
    assert got == {keys[5]: "damaged", keys[700]: "damaged", keys[300]: "missing", ("other.warc", 0): "extra"}
    assert audit(records, records).count() == 0
    assert audit(records.limit(0), records.limit(0)).count() == 0
