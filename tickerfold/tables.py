"""Schema and key definitions for stored tables that are not specific to a single dataset."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

Columns = dict[str, str]


def columns(**names_by_type: str) -> Columns:
    """Declare columns by type: ``columns(string="symbol period", int="year")``."""
    return {
        name: data_type
        for data_type, names in names_by_type.items()
        for name in names.split()
    }


def to_ddl(schema: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


# Columns that identify a row's source, in sort precedence order. Fetched rows have a request and a position in the
# response, staged rows have a file and a row number, and landed rows have an ingest_seq. Columns for other source
# types are null, except that a staged row may also have a response_id.
ORIGIN_COLUMNS: Columns = {
    "requested_symbol": "string",
    "request_seq": "int",
    "file_name": "string",
    "row_no": "int",
    "response_id": "bigint",
    "position": "int",
    "ingest_seq": "bigint",
}
LINEAGE_COLUMNS: Columns = ORIGIN_COLUMNS | {"fetched_at": "timestamp"}

KEY_YEAR = "key_year"
BUCKET, BUCKET_OF = "bucket", "-of-"

# A typed table and its quarantine are two partitions of one directory. Rejected rows are identified by their lineage.
STATE = "state"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
VALIDATION_EXPRS = (
    f"IF(symbol IS NULL, '{QUARANTINED}', '{ACCEPTED}') AS {STATE}",
    f"IF(symbol IS NULL, to_json(struct({', '.join(LINEAGE_COLUMNS)}), map('timeZone', 'UTC')), NULL) AS reject_id",
)


def get_arrival_order_columns(column_names: Iterable[str]) -> list[str]:
    """Return the origin columns present in ``column_names``. Sorting by them puts the earliest arrival first."""
    available_columns = set(column_names)
    order_columns = [name for name in ORIGIN_COLUMNS if name in available_columns]
    if not order_columns:
        raise ValueError(
            f"Rows need at least one of {list(ORIGIN_COLUMNS)} to tell which arrived first."
        )
    return order_columns


@dataclass(frozen=True, eq=False)
class Table:
    """The schema, key and physical layout of a stored table.

    ``key`` holds SQL expressions over the columns, compared with null-safe equality. A table with a ``version``
    column is updated by appending: readers see only the row with the highest version for each key.

    Partition values must be derivable from the key. Below the ``partition_by`` columns, a table is partitioned by year
    if ``day`` (an expression for the key's date) is set, or by a hash bucket of the ``bucket_by`` expression. Neither
    derived partition column is exposed to readers.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    version: str | None = None
    file_format: str = "parquet"
    day: str | None = None
    bucket_by: str | None = None
    state: str | None = None
    write_options: Mapping[str, object] = field(default_factory=dict)
    rebalance: bool = True

    @property
    def folder(self) -> str:
        """The table's directory, relative to the store root."""
        return f"{self.name}/{STATE}={self.state}" if self.state else self.name

    @property
    def levels(self) -> Columns:
        """The partition columns in directory order, outermost first."""
        derived_columns = (
            {BUCKET: "string"}
            if self.bucket_by
            else {KEY_YEAR: "int"} if self.day else {}
        )
        return {
            name: self.columns[name] for name in self.partition_by
        } | derived_columns

    @property
    def label(self) -> str:
        """The SQL expression that builds a partition label from `levels`, such as ``income/2024``."""
        return f"array_join(array({', '.join(f'string({name})' for name in self.levels) or 'string(NULL)'}), '/', '')"

    @property
    def year(self) -> str:
        """The SQL expression for the year of a row's key, which is 0 if the date is null."""
        return f"greatest(year({self.day}), 0)"

    def bucket(self, n_buckets: int) -> str:
        """Return the bucket column expression. Values such as ``3-of-8`` record the bucket count in directory names."""
        return f"concat(pmod(xxhash64({self.bucket_by}), {n_buckets}), '{BUCKET_OF}{n_buckets}') AS {BUCKET}"

    def with_columns(self, **extra_columns: str) -> Table:
        """Return a copy with additional columns, which are not visible to readers using the original definition."""
        return replace(self, columns=self.columns | extra_columns)

    @property
    def clustered(self) -> Table:
        """A copy that skips the rebalance shuffle on write, for rows that have already been shuffled by year."""
        return replace(self, rebalance=False)

    @property
    def quarantine(self) -> Table:
        """The table of a typed table's deduplicated rejected rows. Rows need the `VALIDATION_EXPRS` columns."""
        reject_table = self.with_columns(reject_id="string")
        date_expr = f"IF(reject_id IS NULL, {self.day}, NULL)"
        return replace(
            reject_table, key=(*self.key, "reject_id"), day=date_expr, state=QUARANTINED
        )

    @property
    def intake(self) -> Table:
        """A typed table and its `quarantine` combined as one table, so a single write populates both."""
        return replace(
            self.quarantine.with_columns(**{STATE: "string"}),
            partition_by=(STATE,),
            state=None,
        )


FACT_KEY = ("symbol", "date", "metric_type")

FINANCIAL_METRICS = Table(
    "financial_metrics",
    columns(
        string="symbol period reportedcurrency data_source",
        date="date",
        int="fiscalyear fiscalquarter",
    )
    | {"metric_values": "map<string,double>", "attributes": "map<string,string>"}
    | LINEAGE_COLUMNS
    | {"metric_type": "string"},
    key=FACT_KEY,
    partition_by=("metric_type",),
    sort_by=("symbol", "date"),
    day="date",
)

TEXT_METRICS = Table(
    "text_metrics",
    columns(
        string="symbol period title content",
        date="date",
        int="fiscalyear fiscalquarter",
    )
    | {"metadata": "map<string,string>", "is_undated": "boolean"}
    | LINEAGE_COLUMNS
    | {"metric_type": "string"},
    key=FACT_KEY,
    partition_by=("metric_type",),
    sort_by=("symbol", "date"),
    day="date",
)

STOCK_PEERS = Table(
    "stock_peers",
    columns(
        string="symbol peer_symbol company_name",
        timestamp="updated_at",
        bigint="response_id",
    ),
    key=("symbol", "peer_symbol"),
    bucket_by="symbol",
)

REQUEST_KEY = ("symbol", "data_source", "year", "quarter", "period")

FETCH_LOG = Table(
    "api_responses",
    columns(
        bigint="response_id",
        timestamp="fetched_at",
        string="data_source symbol period body outcome error",
        int="request_seq year quarter status",
    ),
)
