"""Tests for the corpus pipeline stages, from raw documents to packed sequences."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from isotherm.llm.tasks import stored
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    ascii_lower,
    prose,
    with_conflicting_columns,
)
from tests.support import arrow_table

LONG_TEXT = prose(0, 20_000)


def count_ids(rows: list) -> Counter:
    return Counter(row[0] for row in rows)


def test_each_stage_applies_and_preserves_clean_documents(spark):
    clean = [(i, prose(i, lang=lang), lang) for i, lang in enumerate(["ka", "ül"] * 15)]
    # The password is fake, and the other texts are intentionally corrupted.
    doc_with_secret = (30, prose(30, 400) + " password: made-up-password", None)
    unknown_language = [
        (40, None, None),
        (41, "", "ka"),
        (42, "1 2 3", "ka"),
        (43, "中文 " * 40, None),
    ]
    low_quality = [
        (50, " | ".join(prose(50).split()), "ka"),
        (51, "Ka to kimura.", "ka"),
    ]
    duplicates = [
        clean[0],
        (60, ascii_lower(prose(1, lang="ül")), "ül"),
        (61, f"{LONG_TEXT} Kikoko.", "ka"),
    ]
    retained = [*clean, doc_with_secret, (31, LONG_TEXT, "ka"), (None, prose(32), "ka")]
    ids, texts, langs = zip(*retained, *unknown_language, *low_quality, *duplicates)
    docs = documents(spark, texts, ids, langs)
    docs = with_conflicting_columns(docs, "score", "kept", "component_id", "secrets")

    *filters, (_, pack) = corpus_pipeline.STAGES
    input_dtypes = docs.dtypes
    for (_, stage), pending_removal in zip(
        filters, [low_quality + duplicates, duplicates, [], []], strict=True
    ):
        docs = stored(stage(spark, docs, ""))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes
        assert count_ids(rows) == count_ids(retained + pending_removal)
    assert {row[5:] for row in rows} == {("clash",) * 5}
    assert all(row.n_chars == len(row.text) for row in rows)
    assert {row.text for row in rows} - set(texts) == {
        prose(30, 400) + " password: [SECRET]"
    }
    assert set(count_ids(pack(spark, docs, "").collect())) == set(count_ids(retained))


@pytest.mark.parametrize(
    ("stage", "rows"), list(zip(corpus_pipeline.STAGES, [2, 0, 2, 4, 4]))
)
def test_each_stage_handles_nulls_and_duplicates(spark, stage, rows):
    docs = documents(spark, [None, "", "Twice", "Twice"], ids=[None] * 4)
    assert len(stage[1](spark, docs, "").collect()) == rows


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_each_stage_handles_invalid_utf8(spark, stage):
    # Intentionally append invalid UTF-8 bytes to the text.
    corrupted_text = F.concat("text", F.lit(b" \xff\xed\xa0\x80 \xc3").cast("string"))
    docs = documents(spark, [prose(0)], langs=["ka"]).withColumn("text", corrupted_text)
    assert stage[1](spark, docs, "").count() == 1


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    pq.write_table(arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
