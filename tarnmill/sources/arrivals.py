"""File streams that include every file, regardless of name, size or modification time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tarnmill.sources.paths import SharedPath
from tarnmill.sources.stage import Stage
from tarnmill.workspace import checkpoint

LISTING_SCHEMA = "file_url string, relative_path string, size_bytes bigint, last_modified timestamp_ntz"
FILES_PER_MANIFEST = 10_000
MANIFESTS_PER_BATCH = 10


def create_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a file stream reader that accepts files of any age.

    By default, Spark silently skips files more than a week older than the newest one it has seen,
    which can drop restored or moved files.
    """
    return spark.readStream.schema(schema).option("maxFileAge", "1000000d")


class FileArrivalStream:
    """A stream of a stage's files, backed by manifests stored under `location`.

    Spark's built-in file source skips empty files and names that start with `_` or `.`, and lists
    the whole directory in one process. Here tasks list the files and Spark streams the manifests.
    """

    def __init__(self, stage: Stage, location: str):
        self._stage = stage
        self._lists = SharedPath(stage.spark, location)
        self._lists.filesystem.mkdirs(self._lists.path)

    def discover(self) -> None:
        """Write manifests for untracked files. If interrupted, the next call adds the rest."""
        known_files = (
            self._stage.spark.read.schema(LISTING_SCHEMA)
            .parquet(self._lists.url)
            .select("file_url")
        )
        new_files = checkpoint(
            self._stage.list()
            .join(known_files, "file_url", "left_anti")
            .hint("rebalance")
        )
        if not new_files.isEmpty():
            new_files.write.option("maxRecordsPerFile", FILES_PER_MANIFEST).parquet(
                self._lists.url, "append"
            )

    def stream(self) -> DataFrame:
        """Stream each discovered file once, with the same schema as `Stage.read`."""
        reader = create_stream_reader(self._stage.spark, LISTING_SCHEMA)
        manifests = reader.option("maxFilesPerTrigger", MANIFESTS_PER_BATCH).parquet(
            self._lists.url
        )
        return self._stage.read(manifests)
