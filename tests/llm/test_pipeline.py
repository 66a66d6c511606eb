"""Test the corpus pipeline, and check that every job handles empty tables and blank documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count

import corpus_pipeline
from fraudmart.llm import queries
from fraudmart.llm.frames import materialise
from tests.llm.support import collect_by_doc_id, documents, generate_text, write_corpus

TEXT_JOBS = [
    queries.quality_scores,
    queries.language_model_scores,
    queries.repeated_substrings,
    queries.piece_round_trips,
    queries.source_mix,
    queries.languages,
    queries.distinct_lines,
    queries.near_duplicates,
]
VECTOR_JOBS = [queries.top_inner_products, queries.nearest_neighbours]


def test_each_stage_applies_its_transformation(spark):
    words = generate_text("original", 300).split()
    texts = [generate_text(seed, 100) + "\nShared footer." for seed in range(6)]
    # Same words with different line breaks: there are no duplicate lines, but the documents are near-duplicates.
    texts += [
        " ".join(words),
        "\n".join(" ".join(words[start : start + 20]) for start in range(0, 280, 20)),
    ]
    texts += [None, "123 456", "Shared footer"]
    rows = [
        (doc_id, text, "en", "small" if doc_id == 0 else "large", 0)
        for doc_id, text in enumerate(texts)
    ]
    docs = documents(spark, rows).withColumns(
        {name: lit("own") for name in ("score", "kept", "n_removed")}
    )
    schema, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, ""), name)
        stage_outputs[name] = collect_by_doc_id(docs)
        assert docs.dtypes == schema and {
            row.kept for row in stage_outputs[name].values()
        } == {"own"}

    assert set(stage_outputs["language_id"]) == {0, 1, 2, 3, 4, 5, 6, 7, 10}
    assert set(stage_outputs["line_dedup"]) == set(range(8))
    assert [
        doc_id
        for doc_id, row in stage_outputs["line_dedup"].items()
        if "footer" in row.text
    ] == [0]
    assert set(stage_outputs["near_dedup"]) == set(range(7))
    assert all(row.n_chars == len(row.text) for row in stage_outputs["mixing"].values())
    word_counts_df = docs.groupBy("source").agg(
        F.sum(regexp_count("text", lit(r"\S+")))
    )
    assert dict(word_counts_df.collect()) == {"small": 306, "large": 596}
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert len(encoded) == docs.count() and all(
        row.round_trip and row.parity for row in encoded
    )


@pytest.mark.parametrize("alphabets", [["abcdefghi"], ["abcdefghi", "aeilmnopr"]])
def test_drops_texts_in_unknown_languages(spark, alphabets):
    # Both the languages and the gibberish are synthetic.
    rows = [
        (generate_text(seed, 100, alphabet), alphabet)
        for alphabet in alphabets
        for seed in range(20)
    ]
    rows += [
        (generate_text("unlabelled", 30, alphabet), None) for alphabet in alphabets
    ]
    unknown_texts = [
        generate_text(1, 50, "абвгдежзик"),
        generate_text(2, 50, "aeikstuvy"),
        "qxzj wvkq zzxq jjkw",
    ]
    docs = documents(
        spark,
        [
            (doc_id, *row)
            for doc_id, row in enumerate(
                rows + [(text, None) for text in unknown_texts]
            )
        ],
    )
    assert set(
        collect_by_doc_id(corpus_pipeline.keep_known_languages(spark, docs, ""))
    ) == set(range(len(rows)))


def test_pipeline_tokenises_the_sample_corpus(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert len({row.doc_id for row in rows}) > 100
    assert all(row.round_trip and row.n_tokens == len(row.ids) > 0 for row in rows)


@pytest.mark.parametrize("job", [*TEXT_JOBS, *VECTOR_JOBS, corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", TEXT_JOBS)
def test_blank_texts_produce_one_row_per_document(spark, tmp_path, job):
    docs = [(1, None), (2, "", "en"), (3, " ", "en", "web")]
    input_dir = write_corpus(tmp_path, docs, labels=[(1, 1), (2, 0), (3, None)])
    assert sorted(row.doc_id for row in job(spark, input_dir).collect()) == [1, 2, 3]
