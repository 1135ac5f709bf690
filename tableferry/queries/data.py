"""Input schemas, table readers and the billing migration used by the built-in jobs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.loading.ledger import Ledger
from tableferry.loading.migration import Migration
from tableferry.operators.constraints import Constraint
from tableferry.sources import FileSource, FrameSource
from tableferry.targets import BatchLabel, FolderTarget
from tableferry.workspace import output_folder

SCHEMAS = {
    "src_accounts": """account_id bigint, parent_id bigint, member_no bigint, branch_no int,
        holder_name string, age int, opened_on string, is_active string, paperless int,
        credit_limit decimal(14,4), risk_score double,
        address struct<street: string, town: string, postcode: string>, tag_list array<string>,
        notes string, arrived_at timestamp_ntz""",
    "src_postings": """posting_id bigint, account_id bigint, booked_on string,
        amount decimal(14,2), units int, channel string, cleared string, memo string,
        arrived_at timestamp_ntz""",
    "src_logins": """account_id bigint, logged_at timestamp_ntz, terminal string, outcome string,
        attempts smallint""",
    "dst_accounts": """account_id bigint, holder_name string, credit_limit decimal(14,4),
        branch_no int""",
    "catalog_tables": """rel_id bigint, db_id bigint, schema_name string, table_name string,
        rel_kind string""",
    "catalog_columns": """rel_id bigint, column_no int, column_name string, data_type string,
        is_required boolean, is_dropped boolean, wrapper_options array<string>,
        column_comment string""",
    "catalog_keys": """key_id bigint, rel_id bigint, key_kind string, column_nos array<int>,
        ref_rel_id bigint""",
    "copy_rules": """source_id bigint, target_id bigint, key_column string, priority decimal(8,2),
        shards int, truncate_first boolean, row_filter string, batch_size int""",
    "copy_stages": "stage_id bigint, created_at timestamp_ntz",
    "copy_jobs": """job_id bigint, stage_id bigint, target_id bigint, shard int, lastseq bigint,
        rows_done bigint, rows_total bigint, elapsed_s decimal(18,6), started_at timestamp_ntz,
        job_state string""",
    "copy_tasks": """job_id bigint, source_id bigint, target_id bigint, key_column string,
        truncate_first boolean, row_filter string, batch_size int""",
    "copy_commits": """commit_id bigint, job_id bigint, step string, committed_at timestamp_ntz,
        n_rows bigint, last_key bigint, elapsed_s decimal(18,6), error_code string,
        error_text string""",
}

BILLING_SOURCES = ("src_accounts", "src_postings", "src_logins")

# Default schemas for the billing system's target tables.
ACCOUNTS_SCHEMA = SCHEMAS["dst_accounts"]
POSTINGS_SCHEMA = "posting_id bigint, account_id bigint, amount decimal(14,2)"


def create_table_source(data_dir: str, name: str, **options) -> FileSource:
    return FileSource(f"{data_dir}/{name}.parquet", schema=SCHEMAS.get(name), **options)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return create_table_source(data_dir, name).read(spark)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_with_inferred_schemas(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Return the given tables keyed by name, using inferred rather than declared schemas."""
    return {
        name: replace(create_table_source(data_dir, name), schema=None).read(spark)
        for name in names
    }


class BillingMigration(Migration):
    """A migration of the billing sources with its ledger and targets in a new working directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self.folder = output_folder(spark, "migration")
        sources = {
            name: create_table_source(data_dir, name) for name in BILLING_SOURCES
        }
        super().__init__(Ledger(spark, self.folder / "ledger"), sources, {})

    def add_target(
        self,
        name: str,
        schema: StructType | str,
        constraints: Iterable[Constraint] = (),
    ) -> FolderTarget:
        """Create an empty target."""
        target = FolderTarget(
            self._spark, self.folder / "targets" / name, schema, constraints
        )
        self.tables.targets[name] = target.create()
        return target

    def add_stale_accounts(self, name: str) -> FolderTarget:
        """Create a target seeded with the stale accounts from earlier loads."""
        target = self.add_target(name, ACCOUNTS_SCHEMA)
        target.append(self._read("dst_accounts"), BatchLabel("earlier_loads", 1))
        return target

    def set_templates(self, source_name: str, **templates: str) -> None:
        """Attach conversion templates to columns of a source."""
        self.tables.sources[source_name] = create_table_source(
            self._data_dir, source_name, templates=templates
        )

    def see_source_as_of(self, source_name: str, cutoff_date: str | None) -> None:
        """Limit later runs to rows that arrived before ``cutoff_date``; None removes the limit."""
        source_df = self._read(source_name)
        snapshot_df = (
            source_df
            if cutoff_date is None
            else source_df.filter(f"arrived_at < TIMESTAMP_NTZ '{cutoff_date}'")
        )
        self.tables.sources[source_name] = FrameSource(snapshot_df)

    def batch_size_for(self, source_name: str, n_batches: int) -> int:
        """Return the batch size needed to copy the whole source in ``n_batches`` batches."""
        return max(1, -(-self._read(source_name).count() // n_batches))

    def _read(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)
