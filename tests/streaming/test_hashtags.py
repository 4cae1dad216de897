import json
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tarnmill.sources.inputs import SCHEMAS
from tarnmill.streaming.hashtags import DailyHashtags
from tarnmill.streaming.runs import ONCE
from tests.support import assert_same_rows


def post(post_id, created_at, *tags):
    """Build a synthetic post as a JSON string."""
    hashtags = [{"text": tag} for tag in tags]
    return json.dumps(
        {"id": post_id, "created_at": created_at, "entities": {"hashtags": hashtags}}
    )


@pytest.fixture
def hashtags(spark, tmp_path):
    return DailyHashtags(spark, str(tmp_path / "hashtags"))


@pytest.mark.parametrize(
    "after", [False, True], ids=["between the writes", "after both"]
)
def test_late_and_duplicate_posts_are_counted_once_after_crash(
    frame, deliver, hashtags, crash_once, after
):
    def ingest_posts(*posts):
        posts_df = frame(
            [(post_json, datetime(2024, 4, 1)) for post_json in posts],
            SCHEMAS["raw_posts"],
        )
        hashtags.start(deliver("raw_posts", posts_df), ONCE).awaitTermination()

    ingest_posts(
        post(1, "2024-03-09", "a", "a"),
        post(2, "2024-03-08", "a"),
        post(3, "never", "a"),
        "{",
    )
    crash_once(hashtags.uses, "append", after)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        ingest_posts(
            post(1, "2024-03-09", "a"),
            post(4, "2024-03-09", "a"),
            post(5, "2020-01-01", "A"),
        )
    ingest_posts(post(4, "2024-03-09", "a"))
    assert_same_rows(
        hashtags.counts.read(),
        [
            (date(2024, 3, 9), "a", 2),
            (date(2024, 3, 8), "a", 1),
            (date(2020, 1, 1), "A", 1),
        ],
    )
