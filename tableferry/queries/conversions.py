"""One job for each step that conforms rows to the target schema: align, convert and cast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.functions.conversions import ascii_lower_sql
from tableferry.functions.names import concat_flagged_names
from tableferry.operators import columns
from tableferry.operators.frames import as_schema
from tableferry.queries.data import read_table


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the postings to a review table schema that has one column missing from the source."""
    review_schema = as_schema(
        """arrived_at timestamp_ntz NOT NULL, amount decimal(14,2), reviewed_by string,
        channel string, posting_id bigint NOT NULL"""
    )
    return columns.align_columns(
        read_table(spark, data_dir, "src_postings"), review_schema
    )


ALIGN_COLUMNS_SQL = """
SELECT arrived_at, amount, CAST(NULL AS varchar) AS reviewed_by, channel, posting_id
FROM src_postings
"""


def convert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the postings with templates, two of which read a column that another one converts."""
    templates = {
        "channel": f"nullif({ascii_lower_sql('trim(%I)')}, '')",
        "amount": "IF(channel = 'WIRE', -%s, %s)",
        "units": "IF(amount < 0, NULL, %I)",
    }
    converted_df = columns.convert_columns(
        read_table(spark, data_dir, "src_postings"), templates
    )
    return converted_df.select("posting_id", *templates)


CONVERT_COLUMNS_SQL = f"""
SELECT posting_id, nullif({ascii_lower_sql("trim(p.channel, ' ')")}, '') AS channel,
       CASE WHEN p.channel = 'WIRE' THEN -p.amount ELSE p.amount END AS amount,
       CASE WHEN p.amount < 0 THEN NULL ELSE units END AS units
FROM src_postings p
"""


def assignment_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the accounts to narrower types and list the columns that overflow in each row."""
    narrow_schema = as_schema(
        """account_id bigint, age smallint, credit_limit decimal(8,2), risk_score smallint,
        holder_name varchar(30)"""
    )
    cast_df = columns.assignment_cast(
        read_table(spark, data_dir, "src_accounts"), narrow_schema
    )
    overflow_columns = concat_flagged_names(columns.get_overflow_flags(cast_df))
    return cast_df.select(*narrow_schema.names, overflow_columns.alias("misfits"))


ASSIGNMENT_CAST_SQL = """
WITH coerced AS (
    SELECT *, try_cast(age AS smallint) AS new_age,
           try_cast(round(credit_limit, 2) AS decimal(8,2)) AS new_limit,
           CASE WHEN abs(risk_score) < 40000
                THEN try_cast(round_even(risk_score, 0) AS smallint) END AS new_score,
           CASE WHEN length(rtrim(holder_name, ' ')) <= 30
                THEN left(holder_name, 30) END AS new_name
    FROM src_accounts
)
SELECT account_id, new_age AS age, new_limit AS credit_limit, new_score AS risk_score,
       new_name AS holder_name,
       nullif(concat_ws(',',
           IF(c.age IS NOT NULL AND new_age IS NULL, 'age', NULL),
           IF(c.credit_limit IS NOT NULL AND new_limit IS NULL, 'credit_limit', NULL),
           IF(c.holder_name IS NOT NULL AND new_name IS NULL, 'holder_name', NULL),
           IF(c.risk_score IS NOT NULL AND new_score IS NULL, 'risk_score', NULL)), '') AS misfits
FROM coerced c
"""
