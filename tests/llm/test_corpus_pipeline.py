"""Test the pipeline stages on the sample corpus with injected synthetic cases."""

from __future__ import annotations

import hashlib
import random

import pytest

import corpus_pipeline
from starloom.llm.queries import read_corpus_table
from starloom.sources.tables import create_small_df
from starloom.storage.workspace import materialize
from tests.llm.corpus import with_conflicting_columns
from tests.support import data_folder, to_tuples

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def outputs(spark):
    """Return the injected texts by name, and a list of the input followed by each stage's output."""
    folder = data_folder("sf0.001")
    rng = random.Random(1)
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    high_quality_docs = (
        docs.join(labels, "doc_id")
        .where("quality = 1 AND lang = 'en'")
        .orderBy("doc_id")
    )
    lexicon = [
        word
        for (text,) in to_tuples(high_quality_docs.select("text"))
        for word in text.split()
    ]
    original, passage, first, second, third = (
        " ".join(rng.choices(lexicon, k=300)) for _ in range(5)
    )
    injected = {
        "original": original,
        "exact copy": original,
        "near copy": original.replace(" ", " new ", 1),
        "first quote": f"{first}\n{passage}",
        "second quote": f"{passage}\n{second}",
        "leak": f"{third} {read_corpus_table(spark, folder, 'benchmark').first().text.replace(chr(10), ' ')}",
        "junk": "*** ".join(rng.choices(lexicon, k=300)),
        "null": None,
    }
    rows = [
        (10**6 + index, text, None, name, None)
        for index, (name, text) in enumerate(injected.items())
    ]
    tables = [
        with_conflicting_columns(
            docs.union(create_small_df(spark, [*rows, rows[0]], DOCUMENT_SCHEMA))
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], folder)))
    return injected, tables


def test_each_stage_removes_only_the_expected_injected_cases(outputs):
    injected, tables = outputs
    remaining = [
        {name for (name,) in to_tuples(table.select("source"))} & set(injected)
        for table in tables[:-1]
    ]
    removed = [before - after for before, after in zip(remaining, remaining[1:])]
    assert removed == [{"junk", "null"}, {"exact copy"}, {"near copy"}, {"leak"}]
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])


def test_removes_duplicate_passage_from_later_document_and_encodes_remaining_text(
    outputs,
):
    injected, (*_, clean, encoded) = outputs
    clean_rows = clean.collect()
    texts = {row.source: row.text for row in clean_rows}
    assert texts["first quote"] == injected["first quote"]
    assert texts["second quote"] == injected["second quote"].partition("\n")[2]
    assert len({row.doc_id for row in clean_rows}) == len(clean_rows) > 120 and all(
        row.n_chars == len(row.text) for row in clean_rows
    )
    digests = {
        row.doc_id: hashlib.sha256(row.text.encode()).hexdigest() for row in clean_rows
    }
    assert dict(to_tuples(encoded.select("doc_id", "decoded_sha256"))) == digests


def test_benchmark_item_is_not_encoded_when_dedup_removes_its_middle_line(
    spark, outputs, tmp_path
):
    injected, (docs, *_) = outputs
    rng = random.Random(2)
    lexicon = injected["first quote"].split()
    head, middle, tail, *filler = (
        " ".join(rng.choices(lexicon, k=size)) for size in (20, 20, 20, *[150] * 6)
    )
    item = f"{head}\n{middle}\n{tail}"
    texts = [
        f"{filler[0]} {item} {filler[1]}",
        f"{filler[2]} {item} {filler[3]}",
        f"{filler[4]}\n{middle}\n{filler[5]}",
    ]
    extra_docs = create_small_df(
        spark,
        [(index - 3, text, None, None, None) for index, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    tables = {
        "documents": docs.select(*extra_docs.columns).union(extra_docs),
        "labels": read_corpus_table(spark, data_folder("sf0.001"), "labels"),
        "benchmark": create_small_df(spark, [(1, item)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    # The third document contains only the middle line, so no benchmark text remains in it after deduplication.
    assert to_tuples(
        corpus_pipeline.run(spark, str(tmp_path)).where("doc_id < 0").select("doc_id")
    ) == [(-1,)]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_corpus_table(spark, data_folder("sf0.001"), name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
