"""A work queue backed by a folder of Parquet files, with one row per message."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakehouse.operators.joins import anti_join
from wakehouse.session import configure_session
from wakehouse.sources.folders import Folder
from wakehouse.tables import FILE_MESSAGES


class MessageQueue:
    """A file-based queue. Producers append files and consumers stream them, each tracking its own offsets.

    Consumers accept any streaming DataFrame with the FILE_MESSAGES schema, so a message broker connector can
    replace this class.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self.root = Folder(spark, path)

    def publish(self, payloads: DataFrame) -> None:
        """Enqueue each `message_json` as a new message, using a new folder to avoid conflicts between producers."""
        messages = payloads.select(
            F.xxhash64("message_json", F.current_timestamp()).alias("message_id"),
            F.current_timestamp().alias("enqueued_at"),
            "message_json",
            F.lit(None).cast("int").alias("retry_count"),
        )
        messages.write.parquet(self.root.path(self.root.reserve("messages-")))

    def publish_once(self, payloads: DataFrame, key_fields: Sequence[str]) -> None:
        """Like `publish`, but skip payloads that match an already queued message on `key_fields`."""
        dedup_key = F.struct(
            *(
                F.get_json_object("message_json", f"$.{name}").alias(name)
                for name in key_fields
            )
        )
        queued_keys = self.messages().select(dedup_key.alias("identity"))
        self.publish(
            anti_join(
                payloads.withColumn("identity", dedup_key), queued_keys, ["identity"]
            )
        )

    def messages(self) -> DataFrame:
        """Return all messages published to the queue."""
        self.root.create()
        return self.spark.read.schema(FILE_MESSAGES.ddl).parquet(
            self.root.uri, recursiveFileLookup=True
        )

    def stream(self, files_per_batch: int = 1000) -> DataFrame:
        """Stream the messages, reading at most `files_per_batch` queue files per micro-batch."""
        self.root.create()
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )
        return reader.schema(FILE_MESSAGES.ddl).parquet(self.root.uri)
