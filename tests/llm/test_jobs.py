"""Tests for the corpus reports on the sample datasets, and for the pipeline on synthetic cases."""

import hashlib
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from backbeat.llm import jobs
from backbeat.llm.frames import materialize
from backbeat.llm.secret_scan import RULES
from tests.llm.corpus import documents, words_of
from tests.support import roc_auc, assert_rows, frame


def read(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def test_shard_manifest_matches_stored_documents(spark, small_dir):
    encoded = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in read(small_dir)]
    manifest = jobs.shard_manifest(spark, small_dir)
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded
    ]
    assert_rows(manifest.drop("shard", "slot"), expected)
    assert_rows(manifest.select("shard").distinct(), [(shard,) for shard in range(24)])


def test_secret_report_matches_per_document_regex_scan(spark, medium_dir):
    expected = []
    for doc in read(medium_dir):
        spans = sorted(
            (match.start(), rule_index, f"{rule.kind}:{match.start()}:{match.end()}")
            for rule_index, rule in enumerate(RULES[:3])
            for match in re.finditer(rule.pattern, doc["text"] or "", re.ASCII)
            if rule.is_valid(match)
        )
        counts = [sum(rule_index == i for _, rule_index, _ in spans) for i in range(3)]
        digest = hashlib.sha256(
            ",".join(text for *_, text in spans).encode()
        ).hexdigest()
        expected.append((doc["doc_id"], *counts, digest))
    assert any(row[1] for row in expected)
    assert_rows(jobs.secret_report(spark, medium_dir).drop("spans"), expected)


def test_source_mix_allocates_budget_by_weight_within_caps(spark, small_dir):
    mix = jobs.source_mix(spark, small_dir).toPandas()
    mix["source"] = mix.doc_id.map(
        {doc["doc_id"]: doc["source"] for doc in read(small_dir)}
    )
    sources = mix.groupby("source").agg(
        {"target": "max", "source_size": "max", "taken": "sum", "size": "max"}
    )
    target_per_weight = sources.target / [
        (3, 1, 2)[rank % 3] for rank in range(len(sources))
    ]
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert target_per_weight[
        sources.target < 2 * sources.source_size
    ].min() == pytest.approx(target_per_weight.max())
    assert (mix.taken <= 2 * mix["size"]).all()
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()


def test_predicts_toxicity_of_held_out_documents(spark, medium_dir):
    scored = jobs.toxicity_scores(spark, medium_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored.doc_id
    ]
    scored["toxic"] = scored.doc_id.map(
        {row["doc_id"]: row["toxic"] for row in read(medium_dir, "labels")}
    )
    test_set = scored[scored.held_out].dropna()
    assert roc_auc(test_set.toxic, test_set.score) > 0.85
    assert (test_set.predicted == test_set.toxic).mean() > 0.92


def test_flags_document_iff_it_contains_benchmark_item(spark, medium_dir):
    items = [row["text"] for row in read(medium_dir, "benchmark")]
    expected = [
        (doc["doc_id"], any(item in doc["text"] for item in items))
        for doc in read(medium_dir)
    ]
    assert_rows(
        jobs.contamination_report(spark, medium_dir).select("doc_id", "contaminated"),
        expected,
    )


def test_language_model_outperforms_baseline_on_held_out_documents(spark, small_dir):
    scored = jobs.language_model_scores(spark, small_dir).toPandas()
    assert dict(zip(scored.doc_id, scored.n_tokens - 1)) == {
        doc["doc_id"]: len(words_of(doc["text"])) for doc in read(small_dir)
    }
    assert set(scored.train_tokens) == {scored[~scored.held_out].n_tokens.sum()}
    assert (
        0
        > scored[scored.held_out].score.sum()
        > scored[scored.held_out].base_score.sum()
    )


def test_blocks_hosts_with_low_quality_pages(spark, prose, tmp_path):
    generators = {
        "prose": lambda: f"<p>{prose.text(80)}</p>",
        "thin": lambda: f"<script>{prose.text(80)}</script><p>buy now",
        "noise": lambda: "$$$### ".join(prose.words(80)),
        "unfetched": lambda: None,
    }
    pages = [
        (f"http://{host}.test/{page}", generate())
        for host, generate in generators.items()
        for page in range(30)
    ]
    pages_df = frame(
        spark,
        [(i, *page) for i, page in enumerate(pages)],
        "page_id long, url string, html string",
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    blocked = (
        jobs.url_verdicts(spark, str(tmp_path))
        .where("verdict = 'block'")
        .groupBy("host")
        .count()
    )
    assert_rows(blocked, [("noise.test", 30), ("thin.test", 30)])


def write_inputs(
    spark, data_dir, rows: list[tuple], labels: list[tuple], items: list[str]
) -> str:
    documents(spark, rows, more="source string").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    frame(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    frame(spark, enumerate(items), "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, prose, tmp_path):
    benchmark_item = prose.text(30)
    clean = [(doc_id, prose.text(200)) for doc_id in range(150)]
    # "grimble" is a made-up placeholder for a toxic word.
    toxic = [(doc_id, f"{prose.text(100)} grimble") for doc_id in range(200, 240)]
    duplicates = [
        (300, clean[0][1]),
        (301, " ".join(prose.edited(clean[1][1].split(), 2))),
    ]
    leaks = [(400, f"{prose.text(100)} {benchmark_item}")]
    edge_cases = prose.odd_rows()
    rows = [
        (*row, prose.choice(["web", "books", None]))
        for row in clean + toxic + duplicates + leaks
    ]
    labels = [(doc_id, 0) for doc_id, _ in clean[:120]] + [
        (doc_id, 1) for doc_id, _ in toxic[:30]
    ]
    data_dir = write_inputs(
        spark,
        tmp_path,
        rows + [(*row, "web") for row in edge_cases],
        labels,
        [benchmark_item],
    )

    docs = input_docs = jobs.read_table(spark, data_dir)
    id_counts = [Counter(docs.toArrow()["doc_id"].to_pylist())]
    for name, run_stage in corpus_pipeline.STAGES:
        docs = materialize(run_stage(spark, docs, data_dir))
        id_counts.append(Counter(docs.toArrow()["doc_id"].to_pylist()))
        assert docs.columns == input_docs.columns + (
            ["slot", "shard"] if name == "sharding" else []
        )
    removed = [
        sorted(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert removed == [[doc_id for doc_id, _ in toxic], [300, 301, 9005], [400]]
    assert (
        id_counts[4].keys() <= id_counts[3].keys()
        and id_counts[4].total() > id_counts[3].total()
    )
    assert id_counts[5] == id_counts[4]


def test_pipeline_handles_empty_input(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [], []))
    assert result.isEmpty() and {"doc_id", "text", "shard", "slot"} <= set(
        result.columns
    )
