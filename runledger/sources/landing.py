"""Read the landing zone, which holds one ``<name>.parquet`` file or directory per input table."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger import schemas
from runledger.functions import times
from runledger.operators.joins import lookup
from runledger.operators.places import with_row_location
from runledger.schemas import Feed
from runledger.session import new_temp_path, materialize
from runledger.sources.listings import Listings
from runledger.sources.service import (
    ActivitySource,
    RunSource,
    landed_run_source,
    parquet_activity_source,
)
from runledger.warehouse.tables import RunTable

PAGES_TABLE = "listing_pages"


@dataclass(frozen=True)
class LandingZone:
    """Reads the input tables with their declared schemas and exposes them as sources for loads."""

    spark: SparkSession
    folder: str
    factories: ClassVar[None] = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def stream(self, name: str, schema: StructType, files_per_batch: int) -> DataFrame:
        """Stream a table's existing files, followed by new files as they arrive."""
        # Use a glob so that the path can also be a single file.
        return self._stream(self.path(f"{{{name}}}"), schema, files_per_batch)

    def replay(self, name: str, schema: StructType, num_batches: int = 3) -> DataFrame:
        """Replay the data landed so far as a stream of ``num_batches`` micro-batches.

        Each batch is a set of files. If the table has too few files to give every core one per
        batch, it is first rewritten as smaller files.
        """
        path = self.path(name)
        landed_df = self._read(name, schema)
        min_files = num_batches * max(
            self.spark.sparkContext.defaultParallelism, num_batches
        )
        if len(landed_df.inputFiles()) < min_files:
            path = new_temp_path(self.spark, name)
            rows_per_file = math.ceil(landed_df.count() / min_files)
            landed_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
            landed_df = self.spark.read.schema(schema).parquet(path)
        return self._stream(
            path, schema, math.ceil(len(landed_df.inputFiles()) / num_batches)
        )

    def _stream(self, path: str, schema: StructType, files_per_batch: int) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default, Spark skips files more than a week older than the newest one seen.
        return reader.option("maxFileAge", "36500d").parquet(path)

    def feed(self, feed: Feed) -> DataFrame:
        return self._read(feed.name, feed.schema)

    def activity_feed(self) -> DataFrame:
        return self.feed(schemas.ACTIVITY_FEED)

    def workflow_feed(self) -> DataFrame:
        return self.feed(schemas.WORKFLOW_FEED)

    def trigger_feed(self) -> DataFrame:
        return self.feed(schemas.TRIGGER_FEED)

    def stored(self, table: RunTable) -> DataFrame:
        """Read a run table written by a previous loader, with payloads as JSON strings."""
        return self._read(f"stored_{table.name}", table.text_schema)

    def pages(self) -> DataFrame:
        return self._read(PAGES_TABLE, schemas.PAGES_SCHEMA)

    def listings(self) -> Listings:
        return Listings(self._read("listings", schemas.LISTINGS_SCHEMA), self.pages())

    def requests(self) -> DataFrame:
        return self._read("load_requests", schemas.REQUESTS_SCHEMA)

    def list_resources(
        self, api_name: str, factories: DataFrame | None, now: datetime
    ) -> Listings:
        return self.listings().of(api_name)

    def run_source(self, feed: Feed) -> RunSource:
        return landed_run_source(with_row_location(self.feed(feed)))

    def activity_source(self) -> ActivitySource:
        return parquet_activity_source(self.activity_feed())


@dataclass(frozen=True)
class PointInTimeService:
    """Simulates the live service as of a past ``moment``, using data from a landing zone.

    Only factories that have a listing are visible, and a run's activities are looked up only in
    that run's factory.
    """

    landing: LandingZone
    moment: datetime

    @cached_property
    def factories(self) -> DataFrame:
        resource_group = F.min("resource_group").alias("resource_group")
        return materialize(
            self.landing.listings().passes.groupBy("factory_name").agg(resource_group)
        )

    def list_resources(
        self, api_name: str, factories: DataFrame | None, now: datetime
    ) -> Listings:
        listings = self.landing.listings().of(api_name)
        is_visible = F.col("listed_at") <= times.timestamp_lit(self.moment)
        return replace(listings, passes=listings.passes.where(is_visible))

    def run_source(self, feed: Feed) -> RunSource:
        arrived_df = with_row_location(self._arrived(feed))
        return landed_run_source(
            lookup(arrived_df, self.factories, ["factory_name"], "left_semi")
        )

    def activity_source(self) -> ActivitySource:
        return parquet_activity_source(
            self._arrived(schemas.ACTIVITY_FEED), same=["factory_name"]
        )

    def _arrived(self, feed: Feed) -> DataFrame:
        return self.landing.feed(feed).where(
            F.col("fetched_at") <= times.timestamp_lit(self.moment)
        )
