"""What was known about a loan's borrower on the day it was issued.

A loan's records are turned into changes of its borrower's totals, each at the time
the record landed. Running sums of the changes then give the totals as they were known at
any time, so no loan meets its borrower's other loans one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.parsing import issue_month
from riskframe.operators.ordering import running_by_group
from riskframe.sources.sinks import write_stage

#: Stands for borrowers whose identity was masked, so it has no history.
UNKNOWN_BORROWER = 4000000000001
TOTALS = ["loans", "defaults", "funded"]


def borrower_history(records: DataFrame, unknown: int = UNKNOWN_BORROWER) -> DataFrame:
    """(loan_id, borrower_id, as_of, prior_loans, prior_defaults, prior_funded) of every loan.

    A loan is described by its latest record, and as_of is the first day of its issue
    month. Its history is made of the borrower's other loans, each by the latest
    record that had landed before as_of; later corrections don't count. The three figures
    are null for the ``unknown`` borrower and without a readable issue month. Records with
    equal loan_id and loaded_at are copies.
    """
    loan = Window.partitionBy("loan_id")
    once = records.groupBy("loan_id", "loaded_at").agg(F.first(F.struct(
        "borrower_id", "issue_d", F.col("loan_status").eqNullSafe("Charged Off").cast("bigint").alias("defaults"),
        F.coalesce("funded_amnt", F.lit(0.0)).alias("funded"))).alias("r")).select("loan_id", "loaded_at", "r.*")
    latest = once.withColumns({"owner": F.max_by("borrower_id", "loaded_at").over(loan),
                               "issued": F.max_by("issue_d", "loaded_at").over(loan)})
    known, _ = write_stage(latest.withColumn("as_of", F.to_date(F.concat(issue_month("issued"), F.lit("-01")))), "loan_records")

    one_loan = Window.partitionBy("borrower_id", "loan_id").orderBy("loaded_at")
    changes = known.where(F.col("borrower_id") != unknown).select(
        "borrower_id", F.col("loaded_at").alias("at"), (F.row_number().over(one_loan) == 1).cast("bigint").alias("loans"),
        *((F.col(name) - F.lag(name, 1, 0).over(one_loan)).alias(name) for name in ("defaults", "funded")))
    loans = known.groupBy("loan_id").agg(
        F.first("owner").alias("borrower_id"), F.first("as_of").alias("as_of"),
        F.expr("max_by(struct(1L AS loans, defaults, funded), loaded_at) "
               "FILTER (WHERE borrower_id = owner AND loaded_at < as_of)").alias("own"))
    dated = loans.withColumn("at", F.when(F.col("borrower_id") != unknown, F.col("as_of").cast("timestamp_ntz")))
    asked = dated.where("at is not null").select("borrower_id", "at", F.lit(0).alias("loans"), F.lit(0).alias("defaults"),
                                                 F.lit(0.0).alias("funded"))
    events = changes.unionByName(asked).groupBy("borrower_id", "at").agg(*(F.sum(name).alias(name) for name in TOTALS))
    before = running_by_group(events, ["borrower_id"], "at", TOTALS).select(
        "borrower_id", "at", *((F.col(f"cum_{name}") - F.col(name)).alias(name) for name in TOTALS))
    return dated.join(before, ["borrower_id", "at"], "left").select(
        "loan_id", "borrower_id", "as_of",
        *((F.col(name) - F.coalesce(f"own.{name}", F.lit(0))).alias(f"prior_{name}") for name in TOTALS))
