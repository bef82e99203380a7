"""Test the predefined corpus queries against their SQL equivalents, and the pipeline end to end."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linkloom.llm import queries, queries_sql
from linkloom.llm.corpus import SCHEMAS, prepare_texts
from linkloom.sources.tables import create_empty_df, write_table
from tests.compare import assert_same_table
from tests.llm.made_up import (
    documents,
    make_edge_case_texts,
    generate_prose,
    add_input_noise,
)


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_components, queries.nearest_embeddings]
)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = f"{data_root}/sf0.01"
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    expected = connection.sql(
        getattr(queries_sql, query.__name__.upper())
    ).to_arrow_table()
    assert_same_table(query(spark, data_dir).toArrow(), expected)


def test_prepare_texts_keeps_max_text_per_id(frame):
    docs = frame(
        [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")],
        "doc_id int, text string",
    )
    assert sorted(map(tuple, prepare_texts(docs).collect())) == [(1, "b"), (2, "")]


def test_each_pipeline_stage_removes_expected_content(spark, tmp_path):
    rng = random.Random(12)
    clean_texts = {
        doc_id: generate_prose(rng, 150, longest_word=2) for doc_id in range(100, 160)
    }
    passage = generate_prose(rng, 90, longest_word=2)
    clean_texts[100] += f"\n{passage}"
    dirty_texts = {
        200: " | ".join(generate_prose(rng, 60).split()),
        201: " ".join("".join(rng.choices("qwxyj", k=7)) for _ in range(80)) + ".",
        202: clean_texts[101] + " Ba ke.",
        203: f"Home | News | Shop\n{generate_prose(rng, 100, longest_word=2)}\n{passage}",
    }
    too_short_or_repetitive = {
        doc_id: text
        for doc_id, text in make_edge_case_texts().items()
        if doc_id in (-5, 31, 32, 33, 37, 38)
    }
    labels = pa.table(
        {"doc_id": range(130, 160), "quality": [1] * 30, "toxic": [0] * 29 + [None]}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    docs, dirty_ids_by_stage = (
        add_input_noise(
            documents(
                spark, clean_texts | dirty_texts | too_short_or_repetitive, lang=None
            )
        ),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_table(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
        assert docs.dtypes == create_empty_df(spark, SCHEMAS["documents"]).dtypes
        rows = {row.doc_id: row for row in docs.collect()}
        assert all(rows[doc_id].text == text for doc_id, text in clean_texts.items())
        assert all(row.n_chars == len(row.text) for row in rows.values())
        dirty_ids_by_stage.append(rows.keys() - clean_texts.keys())
    assert dirty_ids_by_stage == [{201, 202, 203}, {202, 203}, {203}, {203}]
    assert "|" not in rows[203].text and passage[100:200] not in rows[203].text

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == rows.keys()
    assert sum(piece.length for piece in pieces) == sum(
        {piece.doc_id: piece.doc_tokens for piece in pieces}.values()
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    for name in ("documents", "labels"):
        create_empty_df(spark, SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
