"""Large Arrow batches are turned into Python objects piece by piece."""

import tracemalloc

import pyarrow as pa
import pytest

from absforge.functions.batches import SLICE_BYTES, in_slices
from absforge.operators.align import _choose_sentences, _find_sources
from absforge.operators.parse import _parse_batches


def test_slices_keep_rows_and_stay_small():
    contents = [b"a" * n for n in (3, 0, 4, 50, 1, 9, 1)] + [None]
    batch = pa.record_batch([pa.array([str(i) for i in range(8)]), pa.array(contents, pa.binary())], ["path", "content"])
    slices = list(in_slices(iter([batch.slice(0, 0), batch.slice(1), batch]), 10))
    assert pa.Table.from_batches(slices).to_pylist() == batch.slice(1).to_pylist() + batch.to_pylist()
    assert all(s.num_rows == 1 or sum(len(c or b"") + 1 for c in s["content"].to_pylist()) <= 10 for s in slices)


def test_parser_hands_on_parts_of_a_large_batch():
    # Made-up articles, four slices of them in one batch.
    one = b"<article><body>" + b"<p>x</p>" * (SLICE_BYTES // 80) + b"</body></article>"
    batch = pa.record_batch([pa.array([str(i) for i in range(36)]), pa.array([one] * 36)], ["path", "content"])
    parsed = list(_parse_batches(())(iter([batch])))
    assert [r for p in parsed for r in p["path"].to_pylist()] == batch["path"].to_pylist()
    assert max(p.num_rows for p in parsed) < 10


@pytest.mark.parametrize("count", [_find_sources, _choose_sentences])
def test_articles_are_aligned_one_at_a_time(count):
    # Made-up sections, each one long word.
    texts = pa.array([["a" * 100_000]] * 100)
    tracemalloc.start()
    try:
        assert len(count(texts, texts)) == 100
        assert tracemalloc.get_traced_memory()[1] < 2_000_000
    finally:
        tracemalloc.stop()
