"""Test the corpus pipeline end to end. The documents, benchmark item and email address are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ridelens.llm.__main__ import main
from ridelens.llm.corpus import materialize_and_cleanup, get_tokenizer_path
from ridelens.llm.queries import BYTE_BPE
from tests.builders import values
from tests.llm.corpora import documents, prose, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = prose(30, "item")
CLEAN_DOCS = {i: prose(20 + 5 * i, i) for i in range(40)}
INJECTED_DOCS = {
    50: None,
    51: "",
    52: "шум и треск " * 20,
    60: CLEAN_DOCS[30],
    61: f"{CLEAN_DOCS[31]} kato",
    70: f"{prose(50, 70)} {BENCHMARK_ITEM}",
    80: f"{prose(50, 80)} jo@example.org",
    90: prose(60_000, 90) + " " * 1_000_001 + "kato",
    None: prose(40, None),
}


@pytest.fixture(scope="module")
def corpus(spark):
    texts = (CLEAN_DOCS | INJECTED_DOCS).items()
    rows = [
        (doc_id, text, "aa" if doc_id in CLEAN_DOCS else None, None, len(text or ""))
        for doc_id, text in texts
    ]
    return documents(spark, [*rows, rows[0]], DOCUMENT_SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    documents(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_affects_only_expected_documents(spark, corpus, folder):
    docs, affected_ids = with_clashing_columns(corpus), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = materialize_and_cleanup(stage(spark, docs, folder))
        assert stage_output.dtypes == docs.dtypes
        affected_ids[name] = sorted(
            row.doc_id for row in docs.exceptAll(stage_output).collect()
        )
        docs = stage_output
    assert affected_ids == {
        "language_id": [50, 51, 52],
        "near_duplicates": [0, 60, 61],
        "decontamination": [70],
        "pii": [80],
    }
    redacted = docs.filter("doc_id = 80").first()
    assert (redacted.text, redacted.n_chars) == (
        f"{prose(50, 80)} [EMAIL]",
        len(redacted.text),
    )


def test_packed_sequences_decode_to_retained_texts(spark, corpus, folder):
    corpus.write.parquet(f"{folder}/documents.parquet")
    ids_by_doc = {}
    for row in corpus_pipeline.run(spark, folder).orderBy("piece").collect():
        ids_by_doc.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4"))
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(BYTE_BPE)))
    expected = CLEAN_DOCS | {
        80: f"{prose(50, 80)} [EMAIL]",
        90: INJECTED_DOCS[90],
        None: INJECTED_DOCS[None],
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in ids_by_doc.items()
    } == expected


def test_empty_input(spark, corpus, folder):
    corpus.limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_cli_runs_query(spark, corpus, folder):
    corpus.write.parquet(f"{folder}/documents.parquet")
    main(["benchmark_leaks", "--tables", folder, "--output", f"{folder}/out"])
    assert values(
        spark.read.parquet(f"{folder}/out/benchmark_leaks").filter("contaminated"),
        "doc_id",
    ) == [70]
