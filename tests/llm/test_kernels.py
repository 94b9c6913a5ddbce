"""Tests that chunking text to limit task memory is lossless."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from idlewatch.llm.kernels import iter_text_chunks


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text("aaaaé漢 \n", max_size=80), min_size=1, max_size=8))
def test_chunks_are_bounded_and_reconstruct_input(texts):
    parts_by_text = [[] for _ in texts]
    for start_index, chunk in iter_text_chunks(
        pa.array(texts, pa.string()), max_bytes=24
    ):
        parts = [part or "" for part in chunk.to_pylist()]
        assert sum(map(len, parts)) <= 25
        for text_index, part in enumerate(parts, start_index):
            parts_by_text[text_index].append(part)
    for text, parts in zip((text or "" for text in texts), parts_by_text):
        assert "".join(parts) == text
        if all(len(word) < 24 for word in text.split()):
            assert [word for part in parts for word in part.split()] == text.split()
