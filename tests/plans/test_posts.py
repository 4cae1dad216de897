import gzip
import json
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tarnmill.plans.posts import duckdb_sql, entities, loading, queries, trends
from tarnmill.sources.table import Table
from tests.support import assert_same_rows, column, rows, run_sql

# Synthetic posts; the last few are deliberately malformed.
POSTS = [
    json.dumps(
        {
            "id": 1,
            "entities": {"hashtags": [{"text": "b"}, {"text": "a"}, {"text": "b"}]},
        }
    ),
    json.dumps(
        {
            "id": "2",
            "created_at": "2024-03-02T",
            "entities": {"hashtags": [{"text": "a"}]},
        }
    ),
    json.dumps({"id": 3, "entities": {"hashtags": [{"text": None}, {"text": "B"}]}}),
    json.dumps({"id": 4, "entities": {"hashtags": "#a"}}),
    '{"id": 5, "entities": {"hashtags": [{"text": "cut"}]}',
    None,
]


@pytest.fixture
def posts(frame):
    return entities.parse_posts(frame([(post,) for post in POSTS], "raw_status string"))


def test_hashtags_explode_to_one_row_per_element(posts):
    assert_same_rows(
        entities.hashtags(posts, entities.tweet_id()),
        [(1, "b"), (1, "a"), (1, "b"), (2, "a"), (3, None), (3, "B")],
    )


def test_first_hashtags_are_sorted_by_date_with_nulls_last(posts):
    assert rows(entities.extract_first_hashtags(posts)) == [
        (2, date(2024, 3, 2), "a"),
        (1, None, "b"),
    ]


def test_hashtag_pairs_count_each_post_once(posts):
    hashtags = entities.hashtags(posts.union(posts), entities.tweet_id())
    assert rows(trends.count_hashtag_pairs(hashtags)) == [("a", "b", 1, 2, 1)]


def test_chunked_hashtags_yield_each_pair_once(frame):
    hashtags = frame(
        [(1, tag) for tag in "gcaebfd"], "tweet_id bigint, hashtag_used string"
    )
    expected = [(*pair, 1, 1, 1) for pair in combinations("abcdefg", 2)]
    assert_same_rows(trends.count_hashtag_pairs(hashtags, chunk_tags=3), expected)


def assert_within_bounds(result, exact_counts):
    total = sum(exact_counts.values())
    estimates = {tag: count for tag, count, _ in result}
    assert {row[2] for row in result} == {total}
    assert estimates.keys() >= {
        tag for tag, count in exact_counts.items() if count >= 0.005 * total
    }
    for tag, estimate in estimates.items():
        assert (
            exact_counts[tag] >= 0.004 * total
            and abs(estimate - exact_counts[tag]) <= 0.001 * total
        )


def test_approx_frequent_hashtags_are_within_error_bounds(spark, sf_dir):
    exact_counts = dict(
        zip(*run_sql(duckdb_sql.EXACT_HASHTAG_USES_SQL, sf_dir).to_pydict().values())
    )
    assert_within_bounds(
        rows(queries.approx_frequent_hashtags(spark, sf_dir)), exact_counts
    )


def test_frequent_hashtags_are_within_error_bounds_at_high_cardinality(spark):
    tag_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 252 = 1 THEN 'out' ELSE string(id) END"
    hashtags = spark.range(200_000, numPartitions=8).selectExpr(
        f"{tag_expr} AS hashtag_used"
    )
    result = rows(trends.find_frequent_hashtags(hashtags, 0.005, 0.001))
    assert_within_bounds(result, dict(rows(hashtags.groupBy("hashtag_used").count())))


def test_invalid_files_are_quarantined_without_affecting_valid_files(
    spark, land, tmp_path
):
    # Synthetic files; all but the first are deliberately malformed.
    compressed = gzip.compress(b'[{"a": null}, null]')
    invalid_files = {
        "cut.gz": compressed[:-10],
        "twice.json": '[{}, {"a": 1, "a": 1}]',
        "latin": b'["\xe9"]',
    }
    ingested = Table.declare(spark, str(tmp_path / "posts"), loading.INGESTED_POSTS)
    quarantine = Table.declare(
        spark, str(tmp_path / "refused"), loading.FILE_QUARANTINE
    )

    stage = land({"good.json.gz": compressed, **invalid_files})
    for _ in range(2):
        statuses = loading.get_file_statuses(
            loading.load_valid_files(stage, ingested, quarantine)
        )
    expected = [
        ("good.json.gz", True, 2),
        *((name, False, 0) for name in invalid_files),
    ]
    assert_same_rows(statuses.drop("problem"), expected)
    assert sorted(column(ingested.read().select(F.to_json("document")))) == [
        "null",
        '{"a":null}',
    ]
    assert set(column(quarantine.read())) == invalid_files.keys()
