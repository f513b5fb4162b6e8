"""Tests for the corpus queries and pipeline on sample tables, and for the pipeline on injected and edge-case rows."""

import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spellclock.llm import queries
from spellclock.plain_sql import render_statement
from spellclock.sources.workspace import stage_as_parquet
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns


@pytest.fixture(scope="module")
def data_dir(sample_dir) -> str:
    return f"{sample_dir}/sf0.01"


def table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_overlap, queries.substring_dedup, queries.near_duplicates],
)
def test_exact_queries_match_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.register(name, table(f"{sample_dir}/sf0.001", name))
    result_df = query(spark, f"{sample_dir}/sf0.001")
    expected = connection.sql(render_statement(query.__name__)).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_personal_data_counts_rule_based_spans_and_ignores_plain_prose(spark, data_dir):
    result_pdf = (
        queries.personal_data(spark, data_dir)
        .toPandas()
        .merge(table(data_dir, "documents").to_pandas())
    )
    for row in result_pdf.itertuples():
        rule_spans = brute_force.certain_spans(row.text)
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(rule_spans)
        assert {"{}:{}:{}".format(*span) for span in rule_spans} <= set(
            row.spans.split(",")
        )
        assert not row.spans or re.search(r"\d", row.text)


def test_nearest_embeddings_meets_recall_target(spark, sample_dir):
    vectors = np.array(
        table(f"{sample_dir}/sf0.1", "embeddings")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, f"{sample_dir}/sf0.1").collect()
    }
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in brute_force.nearest(vectors, query_id, 20)
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_identifies_language_of_held_out_documents(spark, data_dir):
    result_pdf = (
        queries.document_languages(spark, data_dir)
        .toPandas()
        .merge(table(data_dir, "documents").to_pandas())
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[
        result_pdf.held_out
    ].mean() >= 0.98 and result_pdf.rejected.mean() <= 0.005


def test_page_texts_match_article_element_blocks(spark, data_dir):
    for row in (
        queries.page_texts(spark, data_dir)
        .toPandas()
        .merge(table(data_dir, "pages").to_pandas())
        .itertuples()
    ):
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        assert row.text == "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert row.n_chars == len(row.text)


def test_url_verdicts_returns_one_verdict_per_page(spark, data_dir):
    result_pdf = queries.url_verdicts(spark, data_dir).toPandas()
    assert sorted(result_pdf.page_id) == sorted(
        table(data_dir, "pages")["page_id"].to_pylist()
    )
    assert (
        set(result_pdf.verdict) == {"allow", "block"}
        and (result_pdf.verdict[result_pdf.rule.isna()] == "allow").mean() > 0.9
    )


def test_detects_held_out_toxic_documents(spark, data_dir):
    result_pdf = (
        queries.toxicity_scores(spark, data_dir)
        .toPandas()
        .merge(table(data_dir, "labels").to_pandas())
    )
    positive_rates = result_pdf[result_pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.05


def test_each_stage_drops_or_modifies_only_its_target_rows(spark, data_dir):
    sample = table(data_dir, "documents")
    words = " ".join(
        row["text"] for row in sample.to_pylist() if row["lang"] == "en"
    ).split()
    alpha_words = [word for word in reversed(words) if word.isalpha()]
    duplicate_text, contaminated_text, pii_text = (
        " ".join(alpha_words[start : start + 1500 : 5]) for start in range(3)
    )
    # The email address is synthetic.
    injected_texts = {
        -1: None,
        -2: "Съешь же ещё этих мягких французских булок " * 9,
        -4: duplicate_text,
        -3: f"{duplicate_text} the",
        -5: f"{contaminated_text} {table(data_dir, 'benchmark')['text'][0]}",
        -6: f"{pii_text} bo@example.org",
        None: " ".join(alpha_words[:60_000]),
    }
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected_texts.items(), (-6, injected_texts[-6])]
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            pa.Table.from_pylist(sample[:200].to_pylist() + rows, sample.schema)
        )
    )
    columns = docs_df.columns
    retained_ids_by_stage = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = stage_as_parquet(stage(spark, docs_df, data_dir), name)
        assert docs_df.columns == columns
        retained_ids_by_stage.append(
            sorted(
                row.doc_id or 0
                for row in docs_df.where("doc_id < 0 OR doc_id IS NULL").collect()
            )
        )
    assert retained_ids_by_stage == [
        [-6, -6, -5, -4, -3, 0],
        [-6, -5, -4, 0],
        [-6, -4, 0],
        [-6, -4, 0],
    ]
    assert_same_rows(
        docs_df.where("doc_id = -6").select("text", "n_chars"),
        [(f"{pii_text} [EMAIL]", len(pii_text) + 8)],
    )
    packed_df = corpus_pipeline.pack_for_training(spark, docs_df, data_dir)
    assert_same_rows(
        packed_df.where("piece = 0").select("doc_id"), docs_df.select("doc_id")
    )


def test_pipeline_runs_on_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "benchmark"):
        pq.write_table(table(data_dir, name)[:0], tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
