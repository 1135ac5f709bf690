"""Test loads that use files and catalog tables as sources and targets."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.types import StructType

from tableferry import (
    CatalogSource,
    CatalogTarget,
    FileSource,
    JobsFailed,
    Rule,
    UnknownTable,
    delimited_source,
)
from tableferry.loading import mirror
from tableferry.operators.frames import create_literal_df
from tableferry.paths import generate_unique_name
from tableferry.sources import write_delimited
from tests.awkward_tables import TEXT_VALUES
from tests.workbench import keys, collect_sorted_rows


def create_namespace(spark) -> str:
    name = generate_unique_name("space")
    spark.sql(f"CREATE NAMESPACE {name}")
    return name


class TestFiles:
    def test_delimited_round_trip_preserves_all_values(self, spark, tmp_path):
        timestamps = (None, datetime.min, datetime(2024, 3, 10, 2, 30), datetime.max)
        rows = [
            (text, Decimal("-0.01"), ts) for text in TEXT_VALUES for ts in timestamps
        ]
        special_chars = '", \\\n\r\0\x1a\x85a'
        rows += [
            ("".join(chars), None, None) for chars in product(special_chars, repeat=3)
        ]
        rows.append((None, None, None))
        df = create_literal_df(
            spark, rows, "memo string, amount decimal(14,2), at timestamp_ntz"
        )
        write_delimited(df, tmp_path / "extract", rows_per_file=10)
        actual_df = delimited_source(tmp_path / "extract", df.schema).read(spark)
        assert actual_df.count() == len(rows) and actual_df.exceptAll(df).isEmpty()

    # These extracts are intentionally malformed.
    @pytest.mark.parametrize(
        "text", ["id,age\n1,2\n3,old\n", "id,age\n1,2,3\n", "age,id\n1,2\n"]
    )
    def test_malformed_record_or_mismatched_header_fails_load(
        self, bench, tmp_path, text
    ):
        (tmp_path / "extract.csv").write_text(text)
        bench.tables.sources["old"] = delimited_source(
            tmp_path / "extract.csv", "id int, age int"
        )
        target = bench.target("new", "id int, age int")
        with pytest.raises(JobsFailed):
            bench.load([Rule("old", "new")])
        assert collect_sorted_rows(target.read()) == []

    @pytest.mark.parametrize("file_format", ["json", "orc"])
    def test_each_copy_discovers_new_files(self, bench, tmp_path, file_format):
        bench.tables.sources["old"] = FileSource(tmp_path / "old", file_format)
        target = bench.target("new", "id int")
        stage = bench.plan([Rule("old", "new", key="id")])
        for start in (1, 4):
            bench.spark.range(start, start + 3).write.save(
                f"{tmp_path}/old", file_format, "append"
            )
            bench.copy(*stage.job_ids)
        assert collect_sorted_rows(target.read()) == keys(range(1, 7))

    def test_missing_source_fails_before_target_is_truncated(self, bench, tmp_path):
        bench.source("old", "id int", keys(1))
        target = bench.target("new", "id int")
        bench.load([Rule("old", "new")])
        bench.tables.sources["old"] = FileSource(tmp_path / "nowhere")
        with pytest.raises(JobsFailed, match="unknown_table"):
            bench.load([Rule("old", "new")])
        assert collect_sorted_rows(target.read()) == keys(1)


class TestCatalog:
    def test_missing_tables_are_rejected(self, bench):
        with pytest.raises(UnknownTable):
            CatalogSource("nowhere").read(bench.spark)
        bench.source("old", "id int")
        bench.tables.targets["new"] = CatalogTarget(bench.spark, "nowhere")
        with pytest.raises(UnknownTable):
            bench.plan([Rule("old", "new")])

    def test_failed_insert_writes_no_rows_and_reports_cause(self, bench):
        table = f"{create_namespace(bench.spark)}.codes"
        bench.spark.sql(f"CREATE TABLE {table} (code varchar(3), id int) USING parquet")
        bench.source(
            "old", "id int, code string", [(1, "abc  "), (2, "abcd")], snapshot=True
        )
        target = bench.tables.targets["new"] = CatalogTarget(bench.spark, table)
        with pytest.raises(JobsFailed, match="overflow"):
            bench.load([Rule("old", "new")])
        assert collect_sorted_rows(target.read()) == []
        bench.load([Rule("old", "new", condition="id = 1")])
        assert collect_sorted_rows(target.read()) == [("abc", 1)]

    def test_mirror_uses_keys_and_column_comments_and_is_idempotent(self, bench):
        spark = bench.spark
        source_ns = create_namespace(bench.spark)
        target_ns = create_namespace(bench.spark)
        schema = (
            StructType()
            .add("size", "integer", metadata={"comment": "%s * 10"})
            .add(
                "id",
                "integer",
                metadata={"key": True, "comment": "given by the old system"},
            )
        )
        create_literal_df(spark, [(5, 0), (5, 1)], schema).write.saveAsTable(
            f"{source_ns}.boxes"
        )
        spark.sql(f"CREATE TABLE {source_ns}.unwanted (id int) USING parquet")
        spark.sql(f"CREATE TABLE {target_ns}.boxes (id bigint, size int) USING parquet")

        keys_by_table = mirror.discover_namespace_keys(spark, source_ns)
        assert (
            keys_by_table
            == mirror.get_declared_keys(spark, source_ns)
            == {"boxes": "id"}
        )
        for _ in range(2):
            stage = mirror.mirror_namespace(
                bench.ledger, source_ns, target_ns, keys_by_table, True
            )
        assert [(job.rule.target, job.lastseq) for job in stage.jobs] == [("boxes", 1)]
        assert collect_sorted_rows(spark.table(f"{target_ns}.boxes")) == [
            (0, 50),
            (1, 50),
        ]
