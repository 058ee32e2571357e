"""Tests for the jobs and the pipeline on empty tables, synthetic cases and the sample corpus."""

import os
import random
from collections import Counter
from hashlib import sha256

import duckdb
import pytest
from pyarrow import parquet
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    junk,
    make_edge_case_rows,
    prose,
)
from tests.llm.test_simhash import fingerprint, compute_expected_roots
from tests.llm.test_substring_dedup import compute_expected_dedup
from tests.support.compare import assert_rows
from tests.support.frames import create_df
from tiffin.llm import jobs, sql
from tiffin.llm.__main__ import main
from tiffin.runtime.session import parallel_map

EXPECTED_COLUMNS = {
    jobs.exact_dedup: "doc_id keep_id group_size kept text_sha256",
    jobs.toxicity: "doc_id held_out score predicted",
    jobs.source_mix: "doc_id text lang source n_chars copy_no",
    jobs.url_filter: "page_id host path rule verdict template purity",
    jobs.decontamination: "doc_id n_words n_hit n_items items_sha256 contaminated n_near_items",
    jobs.simhash_dedup: "doc_id fingerprint component_id",
    jobs.license_scan: "doc_id n_words n_base first_word last_word base_labels labels score",
    jobs.quality: "doc_id held_out score predicted strength cut_quantile",
    jobs.token_counts: "doc_id n_bytes n_tokens over_limit",
    jobs.substring_dedup: "doc_id n_bytes n_removed n_spans kept_sha256",
    corpus_pipeline.run: "doc_id text lang source n_chars copy_no",
}
# About 1% of labels are flipped. This is detectable in English, where the sample uses ten insults.
INSULT_PATTERN = (
    "clown|disgusting|idiot|loser|moron|pathetic|scum|stupid|trash|worthless"
)
MISLABELLED_TOXIC_FILTER = (
    f"toxic = 1 and lang = 'en' and lower(text) not rlike '{INSULT_PATTERN}'"
)
REFERENCE_QUERIES = {
    jobs.exact_dedup: sql.EXACT_DUPLICATE_GROUPS,
    jobs.url_filter: sql.MATCHING_URL_RULES,
    jobs.decontamination: sql.BENCHMARK_HITS,
    jobs.license_scan: sql.LICENSE_MENTIONS,
}


def test_empty_tables_produce_empty_results(spark, data_root, tmp_path):
    for name in "documents", "labels", "benchmark", "pages":
        schema = parquet.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        parquet.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")

    def assert_empty_result(job):
        result_df = job(spark, str(tmp_path))
        assert (result_df.columns, result_df.collect()) == (
            EXPECTED_COLUMNS[job].split(),
            [],
        )

    parallel_map(spark, assert_empty_result, EXPECTED_COLUMNS)


@pytest.mark.parametrize(
    ("job", "label"), [(jobs.quality, "quality"), (jobs.toxicity, "toxic")]
)
def test_predicts_held_out_labels(spark, data_root, job, label):
    data_dir = str(data_root / "sf0.1")
    labels_df = jobs.read_table(spark, data_dir, "labels")
    if label == "toxic":
        labels_df = labels_df.join(
            jobs.read_table(spark, data_dir, "documents"), "doc_id"
        )
        labels_df = labels_df.filter(f"not ({MISLABELLED_TOXIC_FILTER})")
    predictions_df = job(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    confusion_matrix = Counter(
        map(tuple, predictions_df.select(label, "predicted").collect())
    )
    for y_true in 0, 1:
        assert (
            confusion_matrix[y_true, 1 - y_true]
            < 0.05 * confusion_matrix[y_true, y_true]
        ), confusion_matrix


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_sql(spark, data_root, job):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    for table in "documents", "benchmark", "pages":
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(REFERENCE_QUERIES[job])
    assert_rows(job(spark, str(data_dir)).select(expected.columns), expected.fetchall())


@pytest.fixture(scope="module")
def sample(data_root):
    """Return the smallest dataset's directory and its documents as (id, text) pairs."""
    table = parquet.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    return str(data_root / "sf0.001"), [*zip(table["doc_id"], table["text"])]


def test_substring_dedup_on_sample_corpus(spark, sample):
    data_dir, rows = sample
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            n_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, kept_bytes in compute_expected_dedup(rows, 100)
    ]
    assert_rows(jobs.substring_dedup(spark, data_dir), expected)


def test_simhash_dedup_on_sample_corpus(spark, sample):
    data_dir, rows = sample
    fingerprints = sorted((doc_id, fingerprint(text)) for doc_id, text in rows)
    roots = compute_expected_roots({value for _, value in fingerprints}, 2)
    min_id_by_root = {roots[value]: doc_id for doc_id, value in reversed(fingerprints)}
    expected = [
        (n, f"{value % 2**64:016x}", min_id_by_root[roots[value]])
        for n, value in fingerprints
    ]
    assert_rows(jobs.simhash_dedup(spark, data_dir), expected)


def test_cli_counts_tokens_in_sample_corpus(spark, sample, tmp_path):
    data_dir, rows = sample
    tokenizer = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{jobs.TOKENIZER}"
    )
    counts = [
        (n, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for n, text in rows
    ]
    main(["token_counts", "--tables", data_dir, "--output", str(tmp_path / "counts")])
    expected = [(*row, row[-1] > 4096) for row in counts]
    assert_rows(spark.read.parquet(str(tmp_path / "counts")), expected)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic dataset and return its directory.

    Ids 0-99 are clean. Every other block of ids holds documents that one stage should drop.
    """
    rng = random.Random(8)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = [prose(rng, 200) for _ in range(100)]
    question = prose(rng, 15)
    texts = dict(enumerate(clean_texts)) | {100 + n: junk(rng, 100) for n in range(40)}
    texts |= {-200 - n: clean_texts[n] for n in range(5)}
    texts |= {300 + n: clean_texts[n].replace(" ", "  ", 1) for n in range(3, 8)}
    texts |= {400 + n: f"{prose(rng, 200)} {question}" for n in range(3)}
    label_rows = [(n, int(n < 100)) for n in range(140)]
    tables = {
        "documents": documents(
            spark, [(n, text, "ab"[n % 5 > 0]) for n, text in texts.items()]
        ),
        "labels": create_df(spark, "doc_id bigint, quality int", label_rows),
        "benchmark": create_df(spark, "item_id bigint, text string", [(1, question)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_its_target_documents(spark, planted):
    docs = jobs.read_table(spark, planted, "documents")
    dropped_ids_by_stage = [
        range(100, 140),
        range(-204, -199),
        range(303, 308),
        range(400, 403),
    ]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        expected = [row for row in docs.collect() if row.doc_id not in dropped_ids]
        docs = stage(spark, docs, planted)
        assert_rows(docs, expected, name)
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, planted)
    assert_rows(corpus_pipeline.run(spark, planted), mixed_df)
    assert (
        mixed_df.filter("source = 'a'").count() > 20
        and mixed_df.filter("source = 'b'").count() < 80
    )


def test_each_stage_handles_edge_case_rows(spark, planted):
    docs = documents(spark, make_edge_case_rows())

    def run_stage(named_stage):
        return [tuple(row) for row in named_stage[1](spark, docs, planted).collect()]

    filtered, exact_deduped, near_deduped, decontaminated, mixed = parallel_map(
        spark, run_stage, corpus_pipeline.STAGES
    )
    rows = [(*row, None, *CONFLICTING_COLUMNS) for row in make_edge_case_rows()]
    assert_rows(filtered, rows)
    assert_rows(decontaminated, rows)
    assert_rows(exact_deduped, {row for row in rows if row[1] is not None})
    assert_rows(
        near_deduped,
        {row for row in rows if (row[1] or "").strip() or row[0] == 10_000},
    )
    assert {row[:-1] for row in mixed} <= set(rows)
