"""Readers for a directory of Parquet extracts, each stored as ``<name>.parquet`` and read with an explicit schema."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.functions.calendar import month_label, utc_date
from ledgerloom.functions.validity import is_valid_number
from ledgerloom.operators.cleaning import collect_extra_fields
from ledgerloom.operators.registry import filter_registered_tokens
from ledgerloom.sources.tables import Table


@dataclass(frozen=True)
class Inputs:
    """Readers for the input tables. Only the tables that a job reads need to exist."""

    spark: SparkSession
    folder: str

    def tokens(self) -> DataFrame:
        """Read the registry of tracked tokens."""
        return self._read("tokens", schemas.TOKENS)

    def feed(self) -> DataFrame:
        """Read the flattened explorer records, one per fetched row, with all record fields as strings.

        Declared columns missing from a file are null. Undeclared columns, if any, are collected in ``extra_fields``.
        """
        path = self._path("raw_transactions")
        schema = StructType.fromDDL(schemas.to_ddl(schemas.FEED))
        for field in _infer_parquet_schema(self.spark, path):
            if field.name.lower() not in schemas.FEED:
                schema.add(field)
        return collect_extra_fields(
            self.spark.read.schema(schema).parquet(path), schemas.FEED
        )

    def pages(self) -> DataFrame:
        """Read the explorer responses and their requested block ranges."""
        return self._read("explorer_pages", schemas.PAGES)

    def fetch_requests(self) -> DataFrame:
        """Read the block ranges to reload."""
        return self._read("fetch_requests", schemas.FETCH_REQUESTS)

    def cursors(self) -> DataFrame:
        """Read the ingestion cursors from previous loads. The result is empty if the table does not exist."""
        return Table(self.spark, self._path("ingest_cursors"), schemas.CURSORS).read()

    def contract_creations(self) -> DataFrame:
        """Read the lookup table that maps each contract to its creation transaction."""
        return self._read("contract_creations", schemas.CONTRACT_CREATIONS)

    def creation_txs(self) -> DataFrame:
        """Read the lookup table that maps each transaction to its hexadecimal block number."""
        return self._read("creation_txs", schemas.CREATION_TXS)

    def address_labels(self) -> DataFrame:
        """Read the analyst-assigned labels, which cover a subset of wallets."""
        return self._read("address_labels", schemas.ADDRESS_LABELS)

    def bronze(self) -> DataFrame:
        """Read previously loaded calls with the bronze schema. ``month`` is null if the timestamp is invalid."""
        epoch_seconds = F.when(
            is_valid_number("epoch_s"), F.col("epoch_s").try_cast("long")
        )
        return self._read("bronze_calls", schemas.BRONZE).withColumn(
            "month", month_label(utc_date(epoch_seconds))
        )

    def transfers(self) -> DataFrame:
        """Read the decoded transfers of registered and unregistered tokens with the silver schema."""
        return self._read("token_transfers", schemas.SILVER_TRANSFERS).withColumn(
            "month", month_label(utc_date())
        )

    def listed_transfers(self) -> DataFrame:
        """Read the transfers of registered tokens only."""
        return filter_registered_tokens(self.transfers(), self.tokens())

    def _read(self, name: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def _infer_parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Merge the schemas of all readable Parquet files in a directory. A corrupt file still fails jobs that scan it."""
    try:
        return (
            spark.read.options(mergeSchema=True, ignoreCorruptFiles=True)
            .parquet(path)
            .schema
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return StructType()
