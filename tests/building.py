"""Test data builders and Spark test helpers. All addresses, hashes and transactions are synthetic."""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.sources.inputs import Inputs

TRANSFER = "transfer(address to, uint256 value)"
APPROVE = "approve(address spender, uint256 value)"

_INPUT_SCHEMAS = {
    "tokens": schemas.TOKENS,
    "raw_transactions": schemas.FEED,
    "explorer_pages": schemas.PAGES,
    "fetch_requests": schemas.FETCH_REQUESTS,
    "ingest_cursors": schemas.CURSORS,
    "contract_creations": schemas.CONTRACT_CREATIONS,
    "creation_txs": schemas.CREATION_TXS,
    "address_labels": schemas.ADDRESS_LABELS,
    "bronze_calls": schemas.BRONZE_FROM_FEED,
    "token_transfers": schemas.TRANSFERS,
}

_id_sequence = count(1)


class Extract(Inputs):
    """A directory of input tables populated by a test."""

    def write(self, **tables: Iterable[dict]) -> "Extract":
        """Write the given tables and create any other missing input table as empty."""
        for name, schema in _INPUT_SCHEMAS.items():
            path = Path(self.folder) / f"{name}.parquet"
            if name in tables or not path.exists():
                _write_parquet(path, schemas.to_ddl(schema), tables.get(name, []))
        return self

    def table(
        self, schema: schemas.Schema | str, rows: Iterable[dict | tuple]
    ) -> DataFrame:
        """Return the rows as a Parquet-backed DataFrame, like real input."""
        ddl = schema if isinstance(schema, str) else schemas.to_ddl(schema)
        path = Path(self.folder) / "tables" / f"{next(_id_sequence)}.parquet"
        _write_parquet(path, ddl, rows)
        return self.spark.read.schema(ddl).parquet(str(path))


def address(number: int) -> str:
    return f"0x{number:040x}"


CONTRACT_ADDRESS = address(0xC0)


def make_calldata(*words: int | str) -> str:
    """Build calldata from a selector and ABI words. Integers are padded to 32 bytes; strings are used unchanged."""
    return "0xa9059cbb" + "".join(
        f"{word:064x}" if isinstance(word, int) else word for word in words
    )


def epoch(timestamp: str) -> int:
    return int(datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp())


def token(
    symbol: str = "AAA", supply: int = 10**9, decimals: int | None = 0, **overrides
) -> dict:
    return {
        "token": symbol,
        "address": CONTRACT_ADDRESS,
        "supply": Decimal(supply),
        "decimals": decimals,
    } | overrides


def make_cursor(
    min_block: int, max_block: int, symbol: str = "AAA", **overrides
) -> dict:
    defaults = {"initialized": True, "history_status": "unfilled", "creation_block": 0}
    return (
        {
            "token": symbol,
            "min_ingested_block": min_block,
            "max_ingested_block": max_block,
        }
        | defaults
        | overrides
    )


def make_call(
    block: int | str | None = 100, day: str = "2024-01-15", **overrides
) -> dict:
    """Build a raw call row: by default a successful transfer of 5 base units from address 1 to address 2."""
    ingest_seq = next(_id_sequence)
    return {
        "ingest_seq": ingest_seq,
        "token": "AAA",
        "tx_hash": f"0x{ingest_seq:064x}",
        "block_number": None if block is None else str(block),
        "block_hash": "0xB10C",
        "epoch_s": str(epoch(day)),
        "from_addr": address(1),
        "to_addr": CONTRACT_ADDRESS,
        "value": "0",
        "input": make_calldata(2, 5),
        "method_id": "0xa9059cbb",
        "function_name": TRANSFER,
        "is_error": "0",
        "load_kind": "init",
        "month": day[:7],
    } | overrides


def make_transfer(
    timestamp: str, sender: str, receiver: str | None, amount: int | None, **overrides
) -> dict:
    """Build a decoded transfer row for a token with zero decimals."""
    return {
        "token": "AAA",
        "tx_hash": f"0x{next(_id_sequence):064x}",
        "block_number": epoch(timestamp) // 2,
        "epoch_s": epoch(timestamp),
        "caller": sender,
        "from_addr": sender,
        "to_addr": receiver,
        "value": None if amount is None else float(amount),
        "amount_raw": None if amount is None else Decimal(amount),
        "month": timestamp[:7],
    } | overrides


def make_explorer_record(row: Mapping, **extra_fields) -> dict:
    """Map a raw call row to the explorer's field names."""
    return {
        field: row[name]
        for name, field in schemas.EXPLORER_FIELDS.items()
        if name in row
    } | extra_fields


def make_success_body(*records) -> str:
    return json.dumps({"status": "1", "message": "OK", "result": list(records)})


def page(body: str | None, start: int = 0, end: int = 999, **overrides) -> dict:
    request = {
        "token": "AAA",
        "start_block": start,
        "end_block": end,
        "sort_order": "asc",
    }
    response = {
        "page_id": next(_id_sequence),
        "fetched_at": datetime(2024, 3, 1, 23, tzinfo=UTC),
        "body": body,
    }
    return request | response | overrides


def list_data_files(table_dir: str) -> set[Path]:
    """Return a table's data files. Every write produces new file names."""
    return {
        path for path in Path(table_dir).rglob("part-*") if "_staging" not in path.parts
    }


def capture_executed_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Run ``action`` and return the physical plan, as text, of every query it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(index) for index in range(executions.size())]

    last_id = max(
        (execution.executionId() for execution in list_executions()[-1:]), default=-1
    )
    action()
    return [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_id
    ]


def count_scans(table_dir: str, plans: Iterable[str]) -> int:
    """Count Parquet scans of a directory. Plans that read a cache are skipped, as they show the cache's own scan."""
    scan_pattern = (
        rf"(\(\d+\)) Scan parquet *\n(?:.+\n)*?Location: .*{re.escape(table_dir)}\]"
    )
    uncached_plans = (plan for plan in plans if "InMemoryRelation" not in plan)
    return sum(
        node in plan.partition("== Initial Plan ==")[0]
        for plan in uncached_plans
        for node in re.findall(scan_pattern, plan)
    )


@contextmanager
def configured(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _write_parquet(path: Path, ddl: str, rows: Iterable[dict | tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
