"""Tests for the corpus jobs and pipeline on sample tables, edge-case rows and empty tables."""

import html
import random
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from funnelwright.llm import jobs, mentions
from funnelwright.llm.mentions import looks_generated
from funnelwright.llm.personal_data import find_personal_data
from funnelwright.llm.quality import score_quality, train_quality_model, with_statistics
from funnelwright.sources import workspace
from funnelwright.sources.workspace import materialize
from tests.llm.corpus import replace_random_words, generate_words, spaced_words
from tests.llm.test_personal_data import reference_spans
from tests.support.results import in_order, rows, values
from tests.support.tables import make_df

TABLES = ("documents", "labels", "benchmark", "pages", "conversations")
SQL_JOBS = [
    jobs.near_duplicate_report,
    jobs.contamination_report,
    jobs.repeated_passage_report,
]
SQL_JOBS += [jobs.spelling_report, jobs.shared_prefix_report]
ALL_JOBS = [
    corpus_pipeline.run,
    *SQL_JOBS,
    jobs.shard_manifest,
    jobs.language_report,
    jobs.page_texts,
    jobs.mix_plan,
]
ALL_JOBS += [
    jobs.personal_data_report,
    jobs.quality_report,
    jobs.toxicity_report,
    jobs.chat_report,
]

# Matches the synthetic secrets embedded in the sample documents.
SECRET_PATTERN = re.compile('token = "([0-9a-f]{40})"', re.I)


@pytest.fixture(scope="module")
def tables(samples):
    return {
        name: pq.read_table(samples / "sf0.01" / f"{name}.parquet") for name in TABLES
    }


@pytest.fixture(scope="module")
def docs(tables):
    return {row["doc_id"]: row for row in tables["documents"].to_pylist()}


@pytest.fixture(scope="module")
def empty(tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name, table in tables.items():
        pq.write_table(table.schema.empty_table(), data_dir / f"{name}.parquet")
    return data_dir


@pytest.fixture(scope="module")
def blank(tables, tmp_path_factory):
    """Write a corpus with two rows per table, where every column except the ID is null."""
    data_dir = tmp_path_factory.mktemp("blank-corpus")
    for name, table in tables.items():
        id_rows = [{table.column_names[0]: row_id} for row_id in range(2)]
        pq.write_table(
            pa.Table.from_pylist(id_rows, table.schema), data_dir / f"{name}.parquet"
        )
    return data_dir


@pytest.fixture(scope="module")
def result(spark, samples, empty, blank):
    """Yield a function that returns a job's output rows for a data directory.

    Jobs run concurrently because a single small job leaves most cores idle.
    """
    sample_dir = samples / "sf0.01"
    pool = ThreadPoolExecutor(max_workers=5)

    def run_job(job, data_dir):
        return job(spark, str(data_dir)).toArrow().to_pylist()

    futures = {
        (job, data_dir): pool.submit(run_job, job, data_dir)
        for job in ALL_JOBS
        for data_dir in (sample_dir, empty, blank)
    }
    yield lambda job, data_dir=sample_dir: futures[job, data_dir].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_JOBS)
def test_job_matches_reference_sql(result, tables, job):
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.register(name, table)
        expected = conn.sql(jobs.get_reference_sql(job))
        assert list(result(job)[0]) == expected.columns
        assert in_order(tuple(row.values()) for row in result(job)) == in_order(
            expected.fetchall()
        )


@pytest.mark.parametrize("job", ALL_JOBS)
def test_empty_tables_produce_empty_result(result, empty, job):
    assert result(job, empty) == []


@pytest.mark.parametrize("job", ALL_JOBS)
def test_null_rows_are_reported_but_dropped_by_pipeline(result, blank, job):
    assert len(result(job, blank)) == (
        0 if job in (corpus_pipeline.run, jobs.spelling_report) else 2
    )


def test_manifest_covers_all_documents_in_balanced_shards(result, docs):
    manifest = result(jobs.shard_manifest)
    shard_sizes = Counter()
    assert sorted(row["doc_id"] for row in manifest) == sorted(docs)
    for row in manifest:
        text = docs[row["doc_id"]]["text"].encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, crc32(text))
        assert (row["law"], row["grown_shard"]) == ("bytes", None)
        shard_sizes[row["shard"]] += row["size"]
    max_doc_size = max(row["size"] for row in manifest)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 40) <= max_doc_size
        for shard in range(40)
    )


def test_identifies_language_of_held_out_documents(result, docs):
    held_out = [row for row in result(jobs.language_report) if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in docs if crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(
        row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in held_out
    ) >= 0.98 * len(held_out)


def test_extracts_article_text_from_pages(result, tables):
    def extract_article_text(page_html):
        article_html = re.search("<article>(.*)</article>", page_html, re.S)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in tables["pages"].to_pylist()
    }
    assert {row["page_id"]: row["text"] for row in result(jobs.page_texts)} == expected


def test_removes_unmarked_boilerplate_only_when_repeated_on_same_host(spark, tmp_path):
    page_template = "<article><h1>Story {0}</h1><p>All about number {0}.</p><p>Subscribe today.</p></article>"
    hosts = ["alone.example", *["site.example"] * 3]
    page_rows = [
        (page_id, f"//{host}/{page_id}", page_template.format(page_id))
        for page_id, host in enumerate(hosts)
    ]
    make_df(spark, "page_id long, url string, html string", page_rows).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = rows(
        jobs.page_texts(spark, str(tmp_path)),
        "page_id",
        F.col("text").contains("Subscribe"),
        "n_shared",
    )
    assert actual == [(0, True, 0), (1, False, 1), (2, False, 1), (3, False, 1)]


def test_mix_plan_is_within_half_a_document_of_each_source_target(result, docs):
    plan = result(jobs.mix_plan)
    sampled_sizes = Counter()
    targets = {}
    max_doc_sizes = Counter()
    for row in plan:
        doc = docs[row["doc_id"]]
        assert (
            row["size"] == len(spaced_words(doc["text"]))
            and row["taken"] <= 2 * row["size"]
        )
        sampled_sizes[doc["source"]] += row["taken"]
        targets[doc["source"]], max_doc_sizes[doc["source"]] = row["target"], max(
            max_doc_sizes[doc["source"]], row["size"]
        )
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in plan)
    )
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


def test_learned_pattern_detects_secrets_without_false_positives(result, docs):
    def get_expected_spans(text):
        secret_spans = [
            ("identifier", *match.span(1)) for match in SECRET_PATTERN.finditer(text)
        ]
        return sorted(reference_spans(text) + secret_spans, key=lambda span: span[1])

    expected = {
        doc_id: ",".join(
            ":".join(map(str, span)) for span in get_expected_spans(doc["text"])
        )
        for doc_id, doc in docs.items()
    }
    assert {
        row["doc_id"]: row["spans"] for row in result(jobs.personal_data_report)
    } == expected
    assert {
        looks_generated(secret)
        for doc in docs.values()
        for secret in SECRET_PATTERN.findall(doc["text"])
    } == {True, False}


def test_discovers_all_secrets_from_five_seeds(spark, samples, monkeypatch):
    monkeypatch.setattr(mentions, "GENERATED_FROM_CHANGES", 1000)
    docs_df = jobs.read_corpus_table(spark, str(samples / "sf0.1"), "documents")
    secrets = sorted(
        {
            secret
            for text in values(docs_df, "text")
            for secret in SECRET_PATTERN.findall(text)
        }
    )
    spans_df = find_personal_data(docs_df, seeds=secrets[:5]).selectExpr(
        "text", "inline(spans)"
    )
    discovered_df = spans_df.filter("kind = 'identifier'").selectExpr(
        "substr(text, start + 1, end - start) AS secret"
    )
    assert (
        sorted(set(values(discovered_df, "secret"))) == secrets and len(secrets) > 100
    )


def test_quality_predictions_match_labels(result, tables):
    labels = {row["doc_id"]: row["quality"] for row in tables["labels"].to_pylist()}
    scored_rows = [
        row
        for row in result(jobs.quality_report)
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == labels[row["doc_id"]] for row in scored_rows
    ) >= 0.98 * len(scored_rows)


def test_quality_predictions_match_held_out_labels(spark, samples):
    data_dir = str(samples / "sf0.1")
    held_out = jobs.is_held_out(F.col("doc_id"))
    docs_df, labels_df = (
        jobs.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    docs_df = materialize(with_statistics(docs_df).drop("text"), "statistics")
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, labels_df.filter(~held_out))
    ).filter("NOT base_failed")
    confusion = Counter(
        rows(scored_df.join(labels_df.filter(held_out), "doc_id"), "quality", "kept")
    )
    assert (
        confusion[1, True] >= 50 * confusion[1, False]
        and confusion[0, False] > 9 * confusion[0, True]
    )


def test_rerun_is_deterministic_separates_copies_and_removes_intermediates(
    spark, samples, result, tmp_path, monkeypatch
):
    rerun_session = spark.newSession()
    original_shared_folder = workspace.shared_folder
    rerun_session.conf.set("spark.sql.shuffle.partitions", 5)
    monkeypatch.setattr(
        workspace,
        "shared_folder",
        lambda session: (
            str(tmp_path)
            if session is rerun_session
            else original_shared_folder(session)
        ),
    )
    shards_df = corpus_pipeline.run(rerun_session, str(samples / "sf0.01"))
    assert [stage_dir.name.partition("-")[0] for stage_dir in tmp_path.glob("*/*")] == [
        "sharding"
    ]
    ordered_rows = rows(shards_df, "shard", "slot", "doc_id")
    assert ordered_rows == in_order(
        (row["shard"], row["slot"], row["doc_id"])
        for row in result(corpus_pipeline.run)
    )
    num_duplicates = len(ordered_rows) - len({doc_id for *_, doc_id in ordered_rows})
    assert (
        sum(first[2] == second[2] for first, second in pairwise(ordered_rows))
        < num_duplicates / 50
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    scored_df = jobs.toxicity_report(spark, data_dir).filter("held_out")
    confusion = Counter(
        rows(
            scored_df.join(jobs.read_corpus_table(spark, data_dir, "labels"), "doc_id"),
            "toxic",
            "predicted",
        )
    )
    assert confusion[1, 1] >= 0.85 * max(
        confusion[1, 1] + confusion[1, 0], confusion[1, 1] + confusion[0, 1]
    )


def test_each_stage_handles_edge_case_rows_and_preserves_input_columns(spark, tmp_path):
    rng = random.Random(13)
    base_doc = generate_words(rng, 300)
    question = generate_words(rng, 12)
    texts = {
        1: base_doc,
        2: replace_random_words(rng, base_doc, 2),
        3: generate_words(rng, 50) + question,
        4: ["123"],
        5: [],
        None: generate_words(rng, 9),
    }
    texts |= {6: generate_words(rng, 20_000)} | {
        doc_id: generate_words(rng, 1000) for doc_id in range(10, 30)
    }
    doc_rows = [
        (doc_id, " ".join(words), "xx", "web" if doc_id and doc_id > 9 else None)
        for doc_id, words in texts.items()
    ]
    doc_rows += [doc_rows[0], (7, None, None, None)]
    make_df(
        spark, "item_id long, text string", [(1, " ".join(question))]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    dummy_columns = [
        f"'rubbish' AS {name}"
        for name in "row score contaminated copies epoch target size".split()
    ]
    df = make_df(
        spark, "doc_id long, text string, lang string, source string", doc_rows
    ).selectExpr("*", *dummy_columns)
    input_dtypes, id_counts_by_stage = df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, str(tmp_path)), name)
        id_counts_by_stage.append(Counter(doc_id for (doc_id,) in rows(df, "doc_id")))

    filtered, deduped, decontaminated, mixed, sharded = id_counts_by_stage
    assert Counter(row[0] for row in doc_rows) - filtered == {4: 1, 5: 1, 7: 1}
    assert (filtered - deduped, deduped - decontaminated) == ({1: 1, 2: 1}, {3: 1})
    assert [mixed[doc_id] for doc_id in range(10, 30)] == [2] * 20 and mixed[6] == 1
    assert sharded == mixed and df.dtypes == [
        *input_dtypes,
        ("shard", "int"),
        ("slot", "bigint"),
    ]
