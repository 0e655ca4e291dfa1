"""End-to-end tests for the corpus jobs on sample and edge-case datasets."""

import zlib
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tests.compare import assert_results_equal, index_by_key, pairwise_auc, collect_rows
from tests.llm.corpora import odd_corpus, write_corpus
from tests.llm.test_personal_data import find_spans_by_regex
from tests.llm.test_simhash import reference_simhash
from tests.measure import work_done
from tillwise.cli import main
from tillwise.llm import jobs, sql

ROW_PRESERVING_JOBS = {
    jobs.sentencepiece_round_trip: "documents",
    jobs.personal_data_report: "documents",
    jobs.document_shards: "documents",
    jobs.toxicity_grades: "documents",
    jobs.simhash_groups: "documents",
    jobs.quality_scores: "documents",
    jobs.url_verdicts: "pages",
    jobs.embedding_duplicates: "embeddings",
}

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def digest(text):
    return sha256(text.encode()).hexdigest()


def read_table_by_id(data_dir, name):
    return index_by_key(pq.read_table(f"{data_dir}/{name}.parquet"), "doc_id")


@pytest.mark.parametrize("job", ROW_PRESERVING_JOBS)
def test_job_preserves_row_count_on_edge_cases_without_cross_join(
    spark, odd_folder, job
):
    with work_done(spark) as metrics:
        results = collect_rows(job(spark, odd_folder))
    assert (
        len(results)
        == jobs.read_table(spark, odd_folder, ROW_PRESERVING_JOBS[job]).count()
    )
    assert not any(
        "NestedLoop" in plan or "Cartesian" in plan for plan in metrics.plans
    )


def test_job_runs_from_cli(spark, odd_folder, capsys):
    main(["url_verdicts", "--data-dir", odd_folder], jobs.JOBS_BY_SUBJECT)
    assert "example.org/es/" in capsys.readouterr().out


def test_nearest_embeddings_queries_only_valid_vectors_with_ids_divisible_by_100(
    spark, odd_folder
):
    actual = sorted(
        row[:2] for row in jobs.nearest_embeddings(spark, odd_folder).collect()
    )
    assert actual == [
        (query_id, rank) for query_id in (0, 100, 200) for rank in range(1, 11)
    ]


def test_sample_document_digests_match_reference(spark, small_shop, tokenizer_dir):
    reference = SentencePieceProcessor(model_file=str(tokenizer_dir / jobs.PIECE_MODEL))
    digest_jobs = (
        jobs.sentencepiece_round_trip,
        jobs.personal_data_report,
        jobs.simhash_groups,
        jobs.document_shards,
    )
    encoded, pii_report, groups, shards = (
        index_by_key(job(spark, small_shop), "doc_id") for job in digest_jobs
    )
    for doc_id, row in read_table_by_id(small_shop, "documents").items():
        text = row["text"] or ""
        ids, spans = reference.encode(text), find_spans_by_regex(text)
        assert encoded[doc_id]["n_tokens"] == len(ids)
        assert encoded[doc_id]["ids_sha256"] == digest(",".join(map(str, ids)))
        assert encoded[doc_id]["decoded_sha256"] == digest(reference.decode(ids))
        assert pii_report[doc_id]["base_sha256"] == digest(
            ",".join(":".join(map(str, span)) for span in spans)
        )
        assert pii_report[doc_id]["n_email"] == sum(
            kind == "email" for kind, _, _ in spans
        )
        assert groups[doc_id]["fingerprint"] == format(reference_simhash(text), "016x")
        assert shards[doc_id]["size"] == len(text.encode()) + 8
        assert shards[doc_id]["text_crc32"] == zlib.crc32(text.encode())


@pytest.mark.parametrize("folder", ["medium_shop", "odd_folder"])
def test_url_verdicts_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM read_parquet('{data_dir}/pages.parquet')"
        )
        assert_results_equal(
            jobs.url_verdicts(spark, data_dir),
            connection.sql(sql.URL_VERDICTS).to_arrow_table(),
        )


def test_held_out_accuracy_on_sample_documents(spark, large_shop):
    labels = read_table_by_id(large_shop, "labels")
    scores = [
        row
        for row in collect_rows(jobs.quality_scores(spark, large_shop))
        if row["held_out"]
    ]
    labelled_scores = [
        row | labels[row["doc_id"]] for row in scores if row["doc_id"] in labels
    ]
    assert all(zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2 for row in scores)
    assert sum(
        row["predicted"] == row["quality"] for row in labelled_scores
    ) >= 0.98 * len(labelled_scores)

    docs_df, labels_df = (
        jobs.read_table(spark, large_shop, name) for name in ("documents", "labels")
    )
    model = jobs.ToxicityModel.fit(docs_df, labels_df.where(~jobs.is_held_out()))
    predictions_df = docs_df.join(labels_df.where(jobs.is_held_out()), "doc_id").select(
        "toxic", model.assess("text").alias("found")
    )
    assert (
        pairwise_auc(
            collect_rows(predictions_df.select("toxic", "found.severity")),
            "severity",
            "toxic",
        )
        >= 0.95
    )


def test_held_out_labels_do_not_leak_into_quality_scores(spark, odd_folder, tmp_path):
    tables = odd_corpus()
    labels = tables["labels"].to_pylist()
    corrupted = [
        (
            row | {"quality": 0}
            if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
            else row
        )
        for row in labels
    ]
    corrupted_dir = write_corpus(
        tmp_path, tables | {"labels": tables["labels"].from_pylist(corrupted)}
    )
    assert_results_equal(
        jobs.quality_scores(spark, odd_folder),
        jobs.quality_scores(spark, corrupted_dir),
    )
