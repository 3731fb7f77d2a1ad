"""Tests for word hashing, salted joins and connected components."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, when

from backbeat.llm.components import connected_components
from backbeat.llm.frames import salted_left_join, deduplicate_by_id, with_group_totals
from backbeat.llm.words import hash_words, shingles
from tests.llm.corpus import documents, words_of
from tests.support import assert_rows, frame, largest_task_share

TEXTS = st.lists(st.none() | st.text("aAbÉé \n\x0b\x00 ", max_size=40), max_size=6)


@settings(max_examples=200)
@given(TEXTS)
def test_shingle_hashes_match_iff_words_match(texts):
    hashed = shingles(hash_words(pa.array([None, *texts], pa.string())[1:]), 3)
    ngrams = [
        [tuple(w[i : i + 3]) for i in range(max(len(w) - 2, bool(w)))]
        for w in map(words_of, texts)
    ]
    assert hashed.sizes.tolist() == [len(doc_ngrams) for doc_ngrams in ngrams]
    assert hashed.distinct().sizes.tolist() == [
        len(set(doc_ngrams)) for doc_ngrams in ngrams
    ]
    pairs = set(zip(hashed.values.tolist(), sum(ngrams, [])))
    assert len(pairs) == len(np.unique(hashed.values)) == len(set(sum(ngrams, [])))


def test_salting_distributes_hot_key_across_tasks(spark, configure):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(9000).withColumn(
        "key", when(col("id") < 3000, -1).otherwise(col("id"))
    )
    with_totals = with_group_totals(df, ["key"], {"n": count("*")}, spread_by=col("id"))
    joined = salted_left_join(
        df, df.groupBy("key").agg(count("*").alias("n")), ["key"], col("id")
    )
    for result in with_totals, joined:
        assert_rows(result.groupBy("n").count(), [(1, 6000), (3000, 3000)])
        assert largest_task_share(result) < 0.08


def test_connected_components_on_shuffled_path_and_star_graph(spark, prose):
    path = prose.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(100, 140)],
        (7000, 7000),
        (100, 999),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 140), 999]
    ]
    assert_rows(
        connected_components(frame(spark, edges, "one long, other long")), expected
    )


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d")]
    forward, backward = (
        deduplicate_by_id(documents(spark, ordering)).collect()
        for ordering in (rows, rows[::-1])
    )
    assert sorted(forward) == sorted(backward) and sorted(
        row.doc_id for row in forward
    ) == [1, 2]
