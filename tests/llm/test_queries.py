"""Tests for the corpus queries and pipeline, run against the sample corpus."""

from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, lit

import corpus_pipeline
from caremart.llm import bpe, queries, queries_sql
from caremart.llm.corpus import Corpus
from tests.compare import rows_of, sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

TABLES = ("documents", "pages", "labels", "benchmark")


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.01")


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def copy_sample_with_overrides(sample, output_dir, **overrides):
    """Copy the sample to `output_dir`, replacing each overridden table with its SQL result."""
    for name in TABLES:
        pq.write_table(
            run_sql(overrides.get(name, f"FROM {name}"), sample),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("name", ["repeated_passages", "archive_round_trip"])
def test_query_matches_reference_sql(spark, sample, name):
    result_df = getattr(queries, name)(spark, sample)
    expected = run_sql(getattr(queries_sql, name.upper()), sample)
    assert result_df.columns == expected.column_names
    assert sorted_rows(result_df) == sorted_rows(expected)


def test_main_texts_match_article_content(spark, sample):
    statement = r"""
        SELECT page_id, url, replace(replace(array_to_string(list_filter([
            trim(regexp_replace(regexp_replace(block, '<[^>]*>', '', 'g'), '\s+', ' ', 'g'))
            FOR block IN split(regexp_extract(html, '(?s)<article>.*</article>'), '<p>')
        ], lambda block: block <> ''), repeat(chr(10), 2)), '&quot;', '"'), '&amp;', '&') AS text,
        length(text) FROM pages"""
    texts_df = queries.main_texts(spark, sample).select(
        "page_id", "url", "text", "n_chars"
    )
    assert sorted_rows(texts_df) == sorted_rows(run_sql(statement, sample))


def test_digests_and_lists_use_documented_formats(spark, sample, tmp_path):
    # This token is fake.
    text = f"é token={'0f' * 16}"
    data_dir = copy_sample_with_overrides(
        sample,
        tmp_path,
        documents=f"FROM (VALUES (1::BIGINT, '{text}'), (2, NULL)) t(doc_id, text)",
    )
    spans = "assign:2:40,hex:8:40"
    empty_digest = sha256().hexdigest()
    assert sorted_rows(queries.secret_spans(spark, data_dir)) == [
        (1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, empty_digest, ""),
    ]
    token_bytes = (
        bpe.Encoder(bpe.Vocabulary.load()).encode([text]).flatten().to_numpy().tobytes()
    )
    assert sorted_rows(queries.token_round_trip(spark, data_dir)) == [
        (
            1,
            len(token_bytes) // 4,
            sha256(token_bytes).hexdigest(),
            sha256(text.encode()).hexdigest(),
        ),
        (2, 0, empty_digest, empty_digest),
    ]
    assert sorted_rows(queries.near_duplicate_groups(spark, data_dir))[1] == (
        2,
        "0" * 16,
        2,
    )


def test_benchmark_leaks_finds_all_exact_copies_with_few_false_positives(spark, sample):
    statement = (
        "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    expected = set(rows_of(run_sql(statement, sample)))
    actual = set(
        rows_of(
            queries.benchmark_leaks(spark, sample)
            .where("contaminated")
            .select("doc_id")
        )
    )
    assert expected and expected <= actual and len(actual) <= 1.5 * len(expected)


def test_quality_results_agree_with_labels(spark, sample):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    quality_df = (
        queries.quality_results(spark, sample)
        .join(labels_df, "doc_id")
        .where("NOT base_failed")
    )
    keep_rates = dict(
        rows_of(quality_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_toxicity_recall_and_precision_on_held_out_set(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_pdf = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert all(crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored_pdf.doc_id)
    true_positives = (scored_pdf.predicted & scored_pdf.toxic).sum()
    assert (
        true_positives / scored_pdf.toxic.sum() >= 0.88
        and true_positives / scored_pdf.predicted.sum() >= 0.9
    )


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, sample, tmp_path
):
    held_out_ids = [
        doc_id for doc_id in range(1000) if crc32(str(doc_id).encode()) % 4 == 2
    ]
    data_dir = copy_sample_with_overrides(
        sample,
        tmp_path,
        labels=f"SELECT doc_id, if(doc_id IN {held_out_ids}, 1 - toxic, toxic) AS toxic FROM labels",
        documents="SELECT doc_id, text FROM documents ORDER BY text",
    )
    before, after = (
        sorted_rows(queries.toxicity_scores(spark, path)) for path in (sample, data_dir)
    )
    assert before == after


def test_pipeline_stages_handle_edge_cases_and_preserve_schema(spark, sample, scratch):
    (benchmark_text,) = run_sql("SELECT max(text) FROM benchmark", sample)[
        0
    ].to_pylist()
    clean_text = generate_prose(300, 1)
    # Synthetic cases: a toxic text, a duplicate, a benchmark leak and a fake password.
    injected_texts = [
        f"{generate_prose(80, 2)} you stupid idiot, you moron",
        clean_text.upper().lower(),
        f"{generate_prose(80, 3)} {benchmark_text}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        clean_text,
        *injected_texts,
        f"{generate_prose(80, 4)} password=made-up-123",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "score", "leaks"
    ).withColumn("n_chars", lit(0).cast("long"))
    input_dtypes, docs_df, ids_by_stage = (
        docs_df.dtypes,
        docs_df.union(docs_df).coalesce(2),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = scratch.keep(stage(spark, docs_df, sample))
        ids_by_stage.append(
            sorted(doc_id for (doc_id,) in rows_of(docs_df.select("doc_id")))
        )
    assert ids_by_stage[0] == sorted([*range(9), 10, 11, 12] * 2)
    assert ids_by_stage[1] == [0, *range(3, 9), 11, 12]
    assert (
        ids_by_stage[2] == ids_by_stage[3] == ids_by_stage[4] == [0, *range(3, 9), 12]
    )
    redacted_row = bpe.decode(
        docs_df.where("doc_id = 12"), bpe.Vocabulary.load()
    ).first()
    assert (
        redacted_row.decoded
        == redacted_row.text
        == f"{generate_prose(80, 4)} password=[SECRET]"
    )
    assert redacted_row.n_chars == len(redacted_row.text)


def test_pipeline_retains_most_documents_and_removes_duplicates(spark, sample):
    result_df = corpus_pipeline.run(spark, sample)
    assert result_df.columns == [
        *Corpus(spark, sample).documents().columns,
        "token_ids",
        "n_tokens",
    ]
    assert 700 < result_df.count() == result_df.select("text").distinct().count() < 900


def test_pipeline_handles_empty_corpus(spark, sample, tmp_path):
    data_dir = copy_sample_with_overrides(
        sample, tmp_path, **{name: f"FROM {name} LIMIT 0" for name in TABLES}
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
