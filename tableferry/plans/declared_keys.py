"""Build constraints from the keys declared in a catalog, so rules do not have to repeat them."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tableferry.errors import InvalidConfig
from tableferry.operators.constraints import Constraint, ForeignKey, NotNull, Unique
from tableferry.operators.frames import create_literal_df
from tableferry.plans.validation import filter_active_columns

# The catalog's key type codes, in validation order.
PRIMARY, UNIQUE, FOREIGN = KINDS = ("p", "u", "f")


class DeclaredConstraint(NamedTuple):
    """A constraint and the ``kind`` of key that it enforces."""

    kind: str
    constraint: Constraint


def build_declared_constraints(
    keys_df: DataFrame, columns_df: DataFrame, target_names: Mapping[int, str]
) -> dict[int, list[DeclaredConstraint]]:
    """Build the constraints for each relation in ``target_names``.

    A primary key becomes not-null and unique constraints. A foreign key references the primary key
    of its parent, which must also be a target: a key that cannot be checked raises
    ``InvalidConfig`` instead of being skipped. Keys that include a dropped column are ignored.
    """
    target_ids_df = create_literal_df(
        keys_df.sparkSession, ((rel_id,) for rel_id in target_names), "rel_id bigint"
    )
    key_rows = (
        keys_df.join(target_ids_df, "rel_id", "left_semi")
        .selectExpr("*", "posexplode(column_nos) AS (place, column_no)")
        .join(filter_active_columns(columns_df), ["rel_id", "column_no"])
        .groupBy(keys_df.columns)
        .agg(
            F.expr(
                "array_sort(collect_list(struct(place, column_name))).column_name AS names"
            )
        )
        .filter("size(names) = size(column_nos)")
        .collect()
    )
    primary_keys = {
        row.rel_id: row.names for row in key_rows if row.key_kind == PRIMARY
    }

    def build_constraints(row: Row) -> list[Constraint]:
        name = f"key_{row.key_id}"
        if row.key_kind != FOREIGN:
            required_cols = row.names if row.key_kind == PRIMARY else ()
            not_null = [
                NotNull(f"{name}_{col_name}", col_name) for col_name in required_cols
            ]
            return [*not_null, Unique(name, row.names)]
        if len(parent_key := primary_keys.get(row.ref_rel_id, ())) != len(row.names):
            raise InvalidConfig(
                f"key {row.key_id} refers to no primary key of these targets"
            )
        return [ForeignKey(name, row.names, target_names[row.ref_rel_id], parent_key)]

    constraints = {rel_id: [] for rel_id in target_names}
    for row in sorted(
        key_rows, key=lambda row: (KINDS.index(row.key_kind), row.key_id)
    ):
        constraints[row.rel_id] += [
            DeclaredConstraint(row.key_kind, c) for c in build_constraints(row)
        ]
    return constraints
