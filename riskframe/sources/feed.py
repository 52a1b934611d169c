"""Parser for raw application files delivered line by line.

Each file starts with a header of 17 field names; other lines are
comma-separated with double-quoted fields that may hold commas and ``""``.
Parsing is built from Spark string functions (a quote-aware split, then
per-field unquoting and typed validation), so it runs in the JVM for batch
and streaming input alike. Malformed lines are kept with a reason instead of
being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.sources.loans import NULL_TOKENS

# Field names of the application files, in file order.
FEED_FIELDS = ["loan_id", "loan_amnt", "term", "int_rate", "installment", "grade", "emp_title",
               "emp_length", "home_ownership", "annual_inc", "verification_status", "purpose", "issue_d",
               "dti", "fico_range_low", "fico_range_high", "received_at"]
FEED_HEADER = ",".join(FEED_FIELDS)

DECIMAL_FIELDS = ["loan_amnt", "installment", "annual_inc", "dti"]
INT_FIELDS = ["fico_range_low", "fico_range_high"]

# Commas outside double quotes (after an even number of quotes) become this character, which text files don't hold.
_SEPARATOR = "\x01"
_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
_INTEGER = r"^\s*[+-]?\d+\s*$"
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

ACCEPTED_COLUMNS = ["file_name", "line_no", "loan_id", "loan_amnt", "term", "int_rate", "installment",
                    "grade", "emp_title", "emp_length", "home_ownership", "annual_inc",
                    "verification_status", "purpose", "issue_d", "dti", "fico_range_low",
                    "fico_range_high", "received_at"]


def _separated(line: Column) -> Column:
    """The line with its field separators marked, in time proportional to its length."""
    parts = F.transform(F.split(line, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.replace(part, F.lit(","), F.lit(_SEPARATOR))).otherwise(part))
    return F.array_join(parts, '"')


def _field(i: int) -> Column:
    raw = F.get(F.col("__fields"), i)
    quoted = raw.rlike('(?s)^".*"$') & (F.length(raw) >= 2)
    inner = F.regexp_replace(F.substr(raw, F.lit(2)), '"$', "")
    inner = F.regexp_replace(inner, '""', '"')
    val = F.when(quoted, inner).otherwise(raw)
    return F.when(val.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(val)


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """All non-header, non-blank lines with typed fields and a ``reject_reason``.

    ``reject_reason`` is null for an accepted line, otherwise the first
    problem found: a wrong field count or the name of a field that does not
    parse as its type.
    """
    body = lines.where((F.col("line_no") != 1) & (F.trim(F.col("line")) != ""))
    split = body.withColumn("__fields", F.split(_separated(F.col("line")), _SEPARATOR, -1))
    texts = split.select("file_name", "line_no", "line", F.size("__fields").alias("__n"),
                         *[_field(i).alias(f"__{name}") for i, name in enumerate(FEED_FIELDS)])
    typed = {
        "loan_id": F.col("__loan_id").try_cast("bigint"),
        "received_at": F.when(F.col("__received_at").rlike(_TIMESTAMP),
                              F.try_to_timestamp(F.col("__received_at"), F.lit("yyyy-MM-dd HH:mm:ss"))),
    }
    for name in DECIMAL_FIELDS:
        typed[name] = F.when(F.col(f"__{name}").rlike(_DECIMAL), F.col(f"__{name}").try_cast("double"))
    for name in INT_FIELDS:
        typed[name] = F.when(F.col(f"__{name}").rlike(_INTEGER), F.col(f"__{name}").try_cast("int"))
    checks = [(F.col("__n") != len(FEED_FIELDS),
               F.concat(F.lit("field count "), F.col("__n").cast("string")))]
    for name in ["loan_id"] + DECIMAL_FIELDS + INT_FIELDS + ["received_at"]:
        checks.append((F.col(f"__{name}").isNotNull() & typed[name].isNull(), F.lit(f"bad {name}")))
    reason = None
    for cond, text in checks:
        reason = F.when(cond, text) if reason is None else reason.when(cond, text)
    cols = [F.col("file_name"), F.col("line_no").cast("int").alias("line_no")]
    for name in FEED_FIELDS:
        cols.append((typed[name] if name in typed else F.col(f"__{name}")).alias(name))
    return texts.select(*cols, F.col("line"), reason.alias("reject_reason"))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("reject_reason").alias("reason"))
