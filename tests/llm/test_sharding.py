import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarnmill.llm import queries
from tarnmill.llm.sharding import (
    assign_shards,
    communication_matrix,
    sample_hypergeometric,
    write_shards,
)
from tests.support import assert_same_rows, rows


def expected_shard_positions(n_rows, n_shards):
    return sorted((i % n_shards, i // n_shards) for i in range(n_rows))


def test_query_assigns_each_document_exactly_once(spark, sf_dir, corpus):
    result = rows(queries.shuffled_shards(spark, sf_dir))
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in corpus.items()
    ]
    assert_same_rows([(*row[:4], row[6]) for row in result], expected)
    assert sorted(row[4:6] for row in result) == expected_shard_positions(
        len(corpus), 16
    )


@pytest.mark.parametrize("copies, shards", [(0, 3), (1, 1), (1, 16), (9, 7)])
def test_handles_edge_case_rows(documents, copies, shards):
    docs = documents([(None, None), (1, ""), (1, "x" * 500_000), (2, "a")] * copies)
    sharded = assign_shards(docs.withColumn("Slot", F.lit("old")), shards)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert_same_rows([row[:-2] for row in rows(sharded)], rows(docs))
    assert sorted(row[-2:] for row in rows(sharded)) == expected_shard_positions(
        4 * copies, shards
    )


def test_shuffle_is_deterministic_per_seed_and_uncorrelated_with_input_order(spark):
    def get_assignments(seed):
        return np.array(
            sorted(rows(assign_shards(spark.range(0, 20_000, 1, 5), 4, seed=seed)))
        )

    baseline = get_assignments(1)
    assert (baseline == get_assignments(1)).all() and (
        baseline[:, 1] == get_assignments(2)[:, 1]
    ).mean() < 0.27
    row_id, shard, slot = baseline.T
    assert np.abs(np.corrcoef([row_id, shard, slot]) - np.eye(3)).max() < 0.03
    assert (shard[1:] == shard[:-1]).mean() == pytest.approx(0.25, abs=0.02)


def test_written_shards_are_plain_parquet_in_slot_order(spark, tmp_path):
    write_shards(spark.range(50), f"{tmp_path}/shards", 3)
    table = pq.read_table(tmp_path / "shards").to_pydict()
    assert sorted(zip(table["shard"], table["slot"])) == expected_shard_positions(50, 3)
    for path in tmp_path.glob("shards/*/*.parquet"):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_communication_matrix_distribution_matches_uniform_permutation():
    sizes = [3, 0, 1, 2]
    capacities = [2, 2, 2]
    trials = 4000
    rng = np.random.default_rng(0)
    samples = [communication_matrix(sizes, capacities, rng) for _ in range(trials)]
    assert all(
        list(m.sum(1)) == sizes and list(m.sum(0)) == capacities for m in samples
    )
    normalizer = math.prod(map(math.factorial, sizes + capacities)) / math.factorial(6)
    for cells, observed in Counter(tuple(matrix.ravel()) for matrix in samples).items():
        expected = trials * normalizer / math.prod(map(math.factorial, cells))
        assert abs(observed - expected) < 4 * math.sqrt(expected)


def test_hypergeometric_sampling_supports_tens_of_billions_of_rows():
    rng = np.random.default_rng(0)
    samples = [
        sample_hypergeometric(10**10, 3 * 10**10, 10**6, rng) for _ in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(250_000, abs=40)
    assert np.std(samples) == pytest.approx(math.sqrt(10**6 * 3 / 16), rel=0.06)
