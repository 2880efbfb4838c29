from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    digest,
    documents,
    make_shingles,
    with_conflicting_columns,
    with_duplicate_and_null_id_rows,
    split_words,
)
from tests.llm.test_jaccard_join import brute_force_clusters
from tremorline.llm import queries
from tremorline.llm.__main__ import main
from tremorline.llm.steps import checkpoint_step
from tremorline.storage import workspace

QUERIES = [corpus_pipeline.run, *queries.QUERIES]


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    edge_case_df = documents(
        spark,
        EDGE_CASE_TEXTS,
        [None] * len(EDGE_CASE_TEXTS),
        [None] * len(EDGE_CASE_TEXTS),
    )
    docs = with_conflicting_columns(queries.read_table(spark, data_dir, "documents"))
    docs = with_duplicate_and_null_id_rows(
        docs.union(edge_case_df.withColumn("doc_id", -1 - edge_case_df.doc_id)), 1
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert not outputs or tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        docs = checkpoint_step(stage(spark, docs, data_dir))
        outputs.append(docs.collect())
    filtered, exact_deduped, near_deduped, mixed, tokenized = outputs

    retained_ids = {row.doc_id for row in filtered}
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    assert sum(
        (label["doc_id"] in retained_ids) == label["quality"] for label in labels
    ) > 0.98 * len(labels)
    normalized_texts = {
        "".join(split_words(row.text)) for row in filtered if row.doc_id is not None
    }
    assert sorted("".join(split_words(row.text)) for row in exact_deduped) == sorted(
        normalized_texts
    )
    clusters = brute_force_clusters(
        {row.doc_id: make_shingles(row.text, 5) for row in exact_deduped}, 80
    )
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        {label for _, _, label in clusters.values()}
    )
    assert len(near_deduped) < len(exact_deduped) < len(filtered)
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    decoded_digests = sorted((row.doc_id, row.decoded_sha256) for row in tokenized)
    assert decoded_digests == sorted((row.doc_id, digest(row.text)) for row in mixed)


def test_run_retains_only_final_checkpoint(
    spark, data_dir, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    tokenized = corpus_pipeline.run(spark, data_dir).collect()
    assert len(list(tmp_path.glob("*-step-*"))) == 1
    assert tokenized and all(
        row.decoded_sha256 == digest(sample[row.doc_id]["text"]) for row in tokenized
    )


def test_empty_tables_produce_empty_results(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    with ThreadPoolExecutor(6) as pool:
        results = list(
            pool.map(
                lambda query: query(spark.newSession(), str(tmp_path)).collect(),
                QUERIES,
            )
        )
    assert results == [[]] * len(QUERIES)


def test_cli_writes_complete_result(spark, data_dir, sample, tmp_path):
    main(
        ["exact_duplicates", "--tables", data_dir, "--output", str(tmp_path / "result")]
    )
    assert sorted(pq.read_table(tmp_path / "result")["doc_id"].to_pylist()) == sorted(
        sample
    )
