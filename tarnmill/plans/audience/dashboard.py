"""End-to-end event pipeline: staged files to typed logs, enriched events and session counts."""

from pyspark.sql import DataFrame, SparkSession

from tarnmill.plans.audience.enrichment import ENRICHED_EVENTS, Enricher
from tarnmill.plans.audience.loading import LOADED_LOGS, LOG_QUARANTINE, load_new_files
from tarnmill.plans.audience.maintenance import erase_gamer, merge_new_events
from tarnmill.sources.change_feed import ChangeFeed
from tarnmill.sources.stage import Stage
from tarnmill.sources.table import Table
from tarnmill.streaming.heatmap import LiveHeatmap


class AudienceWarehouse:
    """Manages the loaded, enriched and curated layers under one root directory.

    Each step is incremental and determines its pending work from persisted state, so `run` can be
    scheduled and safely retried after an interruption at any point.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.loaded = Table.declare(spark, f"{location}/loaded/logs", LOADED_LOGS)
        self.quarantine = Table.declare(
            spark, f"{location}/loaded/quarantine", LOG_QUARANTINE
        )
        self.enriched = Table.declare(
            spark, f"{location}/enriched/events", ENRICHED_EVENTS
        )
        self._curated = LiveHeatmap(spark, f"{location}/curated")
        self.heatmap = self._curated.counts
        self._new_logs = ChangeFeed(self.loaded, consumer="enrichment")
        self._new_events = ChangeFeed(
            self.enriched, consumer="dashboard", from_start=True
        )

    def run(self, stage: Stage, ip_locations: DataFrame) -> DataFrame:
        """Refresh all layers and return the dashboard's session counts."""
        self.load(stage)
        self.enrich(ip_locations)
        self.curate()
        return self.heatmap.read()

    def load(self, stage: Stage) -> None:
        """Load the files that have landed since the last run."""
        load_new_files(stage, self.loaded, self.quarantine)

    def enrich(self, ip_locations: DataFrame) -> None:
        """Merge the rows loaded since the last run into the enriched table."""
        self._new_logs.consume(
            lambda logs: merge_new_events(self.enriched, logs, Enricher(ip_locations))
        )

    def curate(self) -> None:
        """Update the session counts with the events merged since the last run."""
        self._new_events.maintain(self._curated.apply, self._curated.rebuild)

    def erase(self, user_login: str, ip_locations: DataFrame) -> DataFrame:
        """Process pending changes, then delete the gamer's data from all layers via `erase_gamer`."""
        self.enrich(ip_locations)
        self.curate()
        counts = erase_gamer(self.loaded, self.enriched, user_login)
        self.curate()
        return counts
