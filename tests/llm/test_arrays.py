"""Tests for the array and task helpers shared by all operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm import tasks
from isotherm.llm.arrays import (
    Words,
    lengths_to_offsets,
    compress_integers,
    raw_bytes,
    row_sums,
    unpack,
)
from isotherm.llm.tasks import as_struct, apply_text_udf
from tests.llm.support import ODD_TEXTS, documents, words_of


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)))
def test_integer_compression_round_trips(values):
    assert unpack(compress_integers(np.array(values, np.int64))).tolist() == values


def test_empty_rows_sum_to_zero_at_any_position():
    assert row_sums(np.arange(1, 4), np.array([0, 2, 0, 1, 0])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_words_split_on_ascii_whitespace_only():
    words = Words.of_texts(pa.array(ODD_TEXTS))
    tokens = words.distinct.take(words.codes).to_pylist()
    offsets = lengths_to_offsets(words.lengths)
    assert [tokens[start:end] for start, end in zip(offsets, offsets[1:])] == list(
        map(words_of, ODD_TEXTS)
    )


def test_slice_by_bytes_preserves_texts_and_bounds_slice_size():
    slices = list(tasks.slice_by_bytes(pa.array(ODD_TEXTS), 40))
    assert pa.concat_arrays(slices).to_pylist() == ODD_TEXTS
    assert all(raw_bytes(text_slice)[1][:-1].sum() < 40 for text_slice in slices)


def test_struct_udf_is_evaluated_once_for_all_fields(spark, capsys):
    struct = apply_text_udf(
        lambda texts: as_struct(a=texts, b=texts), "a string, b string", "text"
    )
    tasks.with_struct_fields(documents(spark, ["x"]), struct).explain()
    assert capsys.readouterr().out.count("over_slices(") == 1


def test_broadcast_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_SHARED_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        tasks.BroadcastModel(spark, "x" * 200)


def test_stored_leaves_spark_conf_unchanged(spark):
    original_conf = spark.conf.getAll
    assert tasks.stored(spark.range(3)).count() == 3
    assert spark.conf.getAll == original_conf
