"""Reference SQL (DuckDB dialect) for the loan-book jobs.

Each ``*_SQL`` constant states in plain SQL what one job returns, over the
input tables registered as views under their own names (``loan_book``,
``loan_scores``, ``scorecard_coefficients``, ``bin_edges``,
``portfolio_slices``). The test suite runs them with DuckDB and compares
the Spark jobs against them. They restate the rules; they are not how the
jobs run.
"""

# Text columns of the raw book, with the export's missing-value tokens as NULL.
_NULLS = "('', 'n/a', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None')"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN {_NULLS} THEN NULL ELSE {c} END AS {c}"


_TEXT = ["term", "int_rate", "grade", "emp_length", "home_ownership", "verification_status",
         "loan_status", "purpose", "issue_d"]
_NUM = ["loan_amnt", "funded_amnt", "installment", "annual_inc", "dti", "delinq_2yrs", "fico_range_low",
        "fico_range_high", "open_acc", "pub_rec", "revol_bal", "revol_util", "total_acc", "out_prncp",
        "total_pymnt", "last_pymnt_amnt"]
_KEY = ["loan_amnt", "funded_amnt", "term", "int_rate", "installment", "grade", "emp_length",
        "home_ownership", "annual_inc", "verification_status", "loan_status", "dti", "delinq_2yrs",
        "fico_range_low", "fico_range_high", "open_acc", "pub_rec", "revol_bal", "revol_util", "total_acc",
        "out_prncp", "total_pymnt", "last_pymnt_amnt"]


def _mode(c: str) -> str:
    return (f"(SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM kept WHERE {c} IS NOT NULL GROUP BY 1) "
            f"ORDER BY n DESC, v ASC LIMIT 1)")


def _fill(c: str) -> str:
    if c in _NUM:
        return f"coalesce(CAST({c} AS DOUBLE), (SELECT median(CAST({c} AS DOUBLE)) FROM kept)) AS {c}"
    return f"coalesce({c}, {_mode(c)}) AS {c}"


RAW_BOOK_CTE = (
    "raw AS (SELECT loan_id, loaded_at, " + ", ".join(_NUM) + ", " + ", ".join(_tok(c) for c in _TEXT)
    + " FROM loan_book)")

CLEANED_BOOK_CTE = (
    RAW_BOOK_CTE + ",\n"
    "kept AS (SELECT * FROM raw WHERE loan_status IN ('Fully Paid', 'Charged Off')),\n"
    "cleaned AS (SELECT loan_id, " + ", ".join(_fill(c) for c in _KEY)
    + ", purpose, issue_d, CAST(CASE WHEN loan_status = 'Charged Off' THEN 1 ELSE 0 END AS INTEGER) AS bad_loan"
    " FROM kept)")

FEATURES_CTE = (
    CLEANED_BOOK_CTE + ",\n"
    "cap AS (SELECT quantile_cont(dti, 0.99) AS c FROM cleaned),\n"
    "features AS (SELECT loan_id, loan_amnt, funded_amnt,"
    " TRY_CAST(regexp_extract(term, '(\\d+)', 1) AS DOUBLE) AS term,"
    " CAST(trim(replace(int_rate, '%', '')) AS DOUBLE) AS int_rate,"
    " installment, grade, emp_length, home_ownership, annual_inc, verification_status, loan_status,"
    " CASE WHEN dti > (SELECT c FROM cap) THEN (SELECT c FROM cap) ELSE dti END AS dti,"
    " delinq_2yrs, fico_range_low, fico_range_high, open_acc, pub_rec, revol_bal, revol_util, total_acc,"
    " out_prncp, total_pymnt, last_pymnt_amnt, purpose, issue_d, bad_loan,"
    " CASE WHEN annual_inc = 0 OR annual_inc IS NULL OR installment IS NULL THEN 0.0"
    "      ELSE installment / (annual_inc / 12.0) END AS payment_to_income,"
    " CASE WHEN delinq_2yrs > 0 THEN 1 ELSE 0 END AS delinq_flag,"
    " (fico_range_low + fico_range_high) / 2.0 AS fico_midpoint,"
    " CASE WHEN annual_inc = 0 OR annual_inc IS NULL OR loan_amnt IS NULL THEN 0.0"
    "      ELSE loan_amnt / annual_inc END AS loan_to_income,"
    " CASE WHEN trim(emp_length) IS NULL THEN 0"
    "      WHEN starts_with(trim(emp_length), '< 1') OR starts_with(trim(emp_length), '<1') THEN 0"
    "      WHEN starts_with(trim(emp_length), '10') THEN 10"
    "      ELSE coalesce(TRY_CAST(regexp_extract(trim(emp_length), '(\\d+)', 1) AS INTEGER), 0) END"
    "      AS emp_length_numeric,"
    " ln(1 + annual_inc) AS annual_inc_log"
    " FROM cleaned)")


def _coef(feature: str) -> str:
    return (f"coalesce((SELECT max(coefficient) FROM scorecard_coefficients "
            f"WHERE model_version = 'frozen_v1' AND feature = '{feature}'), 0.0)")


SCORED_BOOK_CTE = (
    FEATURES_CTE + ",\n"
    "probs AS (SELECT *, 1.0 / (1.0 + exp(-(" + _coef("intercept") + " + " + _coef("int_rate") + " * int_rate + "
    + _coef("loan_to_income") + " * loan_to_income + " + _coef("term") + " * term))) AS predicted_proba FROM features),\n"
    "raws AS (SELECT *, 600.0 + 20.0 * log2(((1.0 - least(greatest(predicted_proba, 1e-6), 1 - 1e-6))"
    " / least(greatest(predicted_proba, 1e-6), 1 - 1e-6)) * 19.0) AS raw_score FROM probs),\n"
    "bounds AS (SELECT min(raw_score) AS m, max(raw_score) AS mx FROM raws),\n"
    "scored0 AS (SELECT *, CAST(CASE WHEN (SELECT mx FROM bounds) = (SELECT m FROM bounds) THEN 300"
    " ELSE round_even(300.0 + 600.0 * (raw_score - (SELECT m FROM bounds))"
    " / ((SELECT mx FROM bounds) - (SELECT m FROM bounds)), 0) END AS INTEGER) AS credit_score FROM raws),\n"
    "scored AS (SELECT *, CASE WHEN credit_score BETWEEN 800 AND 900 THEN 'Super Prime'"
    " WHEN credit_score BETWEEN 720 AND 799 THEN 'Prime' WHEN credit_score BETWEEN 660 AND 719 THEN 'Near Prime'"
    " WHEN credit_score BETWEEN 600 AND 659 THEN 'Subprime' ELSE 'Deep Subprime' END AS risk_tier FROM scored0)")


def with_book(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


CLEAN_LOANS_SQL = with_book(CLEANED_BOOK_CTE, "SELECT * FROM cleaned")
ENGINEER_FEATURES_SQL = with_book(FEATURES_CTE, "SELECT * FROM features")
SCORE_BOOK_FROZEN_SQL = with_book(SCORED_BOOK_CTE, "SELECT * FROM scored")

STATUS_MIX_SQL = with_book(RAW_BOOK_CTE, """
SELECT loan_status, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM raw WHERE loan_status IS NOT NULL GROUP BY loan_status ORDER BY count DESC, loan_status""")

CLASS_BALANCE_SQL = with_book(CLEANED_BOOK_CTE, """
SELECT bad_loan, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM cleaned GROUP BY bad_loan ORDER BY bad_loan""")

PARSE_LOAN_FIELDS_SQL = with_book(RAW_BOOK_CTE, """
SELECT loan_id, loaded_at,
  TRY_CAST(trim(replace(int_rate, '%', '')) AS DOUBLE) AS int_rate_pct,
  TRY_CAST(regexp_extract(term, '(\\d+)', 1) AS DOUBLE) AS term_months,
  CASE WHEN trim(emp_length) IS NULL THEN 0
       WHEN starts_with(trim(emp_length), '< 1') OR starts_with(trim(emp_length), '<1') THEN 0
       WHEN starts_with(trim(emp_length), '10') THEN 10
       ELSE coalesce(TRY_CAST(regexp_extract(trim(emp_length), '(\\d+)', 1) AS INTEGER), 0) END AS emp_length_years,
  CASE WHEN regexp_matches(issue_d, '^[A-Za-z]{3}-[0-9]{4}$')
            AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                              lower(substr(issue_d, 1, 3))) IS NOT NULL
       THEN substr(issue_d, 5, 4) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul',
            'aug','sep','oct','nov','dec'], lower(substr(issue_d, 1, 3))) AS VARCHAR), 2, '0')
       WHEN regexp_matches(issue_d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(issue_d AS DATE) IS NOT NULL
       THEN strftime(CAST(issue_d AS DATE), '%Y-%m') END AS issue_month
FROM raw""")

DEFAULT_BY_INCOME_BAND_SQL = with_book(CLEANED_BOOK_CTE, """
SELECT income_band, total_loans, defaults,
       CAST(round(CAST(100 * defaults AS DECIMAL(38, 10)) / total_loans, 2) AS DOUBLE) AS default_rate_pct
FROM (
  SELECT CASE WHEN annual_inc < 25000 THEN '< 25k'
              WHEN annual_inc BETWEEN 25000 AND 49999 THEN '25k - 50k'
              WHEN annual_inc BETWEEN 50000 AND 74999 THEN '50k - 75k'
              WHEN annual_inc BETWEEN 75000 AND 99999 THEN '75k - 100k'
              ELSE '100k+' END AS income_band,
         count(*) AS total_loans, CAST(sum(bad_loan) AS BIGINT) AS defaults, min(annual_inc) AS lo
  FROM cleaned GROUP BY 1)
ORDER BY lo""")

DEFAULT_BY_PURPOSE_SQL = with_book(CLEANED_BOOK_CTE, """
SELECT purpose, count(*) AS total_loans, CAST(sum(bad_loan) AS BIGINT) AS defaults,
       CAST(round(CAST(100 * sum(bad_loan) AS DECIMAL(38, 10)) / count(*), 2) AS DOUBLE) AS default_rate_pct
FROM cleaned GROUP BY purpose ORDER BY total_loans DESC""")

_ISSUE_MONTH = """CASE WHEN regexp_matches(issue_d, '^[A-Za-z]{3}-[0-9]{4}$')
            AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                              lower(substr(issue_d, 1, 3))) IS NOT NULL
       THEN substr(issue_d, 5, 4) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul',
            'aug','sep','oct','nov','dec'], lower(substr(issue_d, 1, 3))) AS VARCHAR), 2, '0')
       WHEN regexp_matches(issue_d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(issue_d AS DATE) IS NOT NULL
       THEN strftime(CAST(issue_d AS DATE), '%Y-%m') END"""

MONTHLY_DEFAULT_TREND_SQL = with_book(CLEANED_BOOK_CTE, f"""
SELECT issue_month, count(*) AS total_loans, CAST(sum(bad_loan) AS BIGINT) AS defaults,
       CAST(round(CAST(100 * sum(bad_loan) AS DECIMAL(38, 10)) / count(*), 2) AS DOUBLE) AS default_rate_pct
FROM (SELECT {_ISSUE_MONTH} AS issue_month, bad_loan FROM cleaned)
WHERE issue_month IS NOT NULL GROUP BY issue_month ORDER BY issue_month""")

SCORE_BY_EMP_LENGTH_SQL = with_book(CLEANED_BOOK_CTE, """
SELECT c.emp_length, count(*) AS total_loans,
       CAST(round(CAST(sum(s.credit_score) AS DECIMAL(38, 10)) / count(s.credit_score), 1) AS DOUBLE) AS avg_credit_score,
       CAST(round(100 * CAST(sum(s.predicted_proba) AS DECIMAL(38, 10)) / count(s.predicted_proba), 2) AS DOUBLE)
         AS avg_default_prob_pct
FROM loan_scores s JOIN cleaned c ON s.loan_id = c.loan_id
GROUP BY c.emp_length ORDER BY avg_credit_score DESC""")

TIER_CONCENTRATION_SQL = """
SELECT risk_tier, count(*) AS tier_count,
       CAST(round(CAST(100 * count(*) AS DECIMAL(38, 10)) / sum(count(*)) OVER (), 2) AS DOUBLE) AS pct_of_total
FROM loan_scores GROUP BY risk_tier ORDER BY min(credit_score) DESC NULLS FIRST"""

INTEGRITY_CHECK_SQL = with_book(
    RAW_BOOK_CTE + ",\nbook AS (SELECT loan_id FROM raw WHERE loan_status IN ('Fully Paid', 'Charged Off'))", """
SELECT * FROM (VALUES
  ('loan_id_duplicates', (SELECT count(*) - count(DISTINCT loan_id) FROM book)),
  ('score_id_duplicates', (SELECT count(*) - count(DISTINCT score_id) FROM loan_scores)),
  ('score_null_loan_id', (SELECT count(*) FROM loan_scores WHERE loan_id IS NULL)),
  ('score_null_credit_score', (SELECT count(*) FROM loan_scores WHERE credit_score IS NULL)),
  ('score_null_risk_tier', (SELECT count(*) FROM loan_scores WHERE risk_tier IS NULL)),
  ('score_null_predicted_proba', (SELECT count(*) FROM loan_scores WHERE predicted_proba IS NULL)),
  ('risk_tier_too_long', (SELECT count(*) FROM loan_scores WHERE length(risk_tier) > 20)),
  ('orphan_scores', (SELECT count(*) FROM loan_scores s WHERE s.loan_id IS NOT NULL
                     AND NOT EXISTS (SELECT 1 FROM book b WHERE b.loan_id = s.loan_id)))
) AS t("check", violations)""")

MODEL_COEFFICIENTS_SQL = """
WITH c AS (SELECT DISTINCT model_version, feature, coefficient FROM scorecard_coefficients)
SELECT model_version, feature, coefficient,
       CAST(CASE WHEN feature = 'intercept' THEN 0 ELSE
         row_number() OVER (PARTITION BY model_version, feature = 'intercept' ORDER BY coefficient, feature) END
         AS INTEGER) AS rank,
       (SELECT max(i.coefficient) FROM c i WHERE i.model_version = c.model_version AND i.feature = 'intercept')
         AS intercept
FROM c ORDER BY model_version, rank"""

# Reports over the scored book (dashboard rounding: half to even on doubles).
_SB = SCORED_BOOK_CTE

KPI_SUMMARY_SQL = with_book(_SB, """
SELECT count(*) AS total_loans, CAST(sum(bad_loan) AS BIGINT) AS total_defaults,
       round_even(100.0 * sum(bad_loan) / count(*), 2) AS default_rate_pct,
       round_even(avg(credit_score), 1) AS avg_credit_score,
       round_even(CAST(median(credit_score) AS DOUBLE), 1) AS median_credit_score,
       round_even(100.0 * count_if(credit_score >= 660) / count(*), 1) AS approval_rate_pct,
       round_even(avg(loan_amnt), 0) AS avg_loan_amount,
       round_even(avg(int_rate), 2) AS avg_interest_rate
FROM scored""")

_TIER_ORDER = ("CASE risk_tier WHEN 'Super Prime' THEN 1 WHEN 'Prime' THEN 2 WHEN 'Near Prime' THEN 3 "
               "WHEN 'Subprime' THEN 4 WHEN 'Deep Subprime' THEN 5 ELSE 99 END")

RISK_TIER_SUMMARY_SQL = with_book(_SB, f"""
SELECT risk_tier, count(*) AS count, CAST(sum(bad_loan) AS BIGINT) AS defaults,
       round_even(avg(credit_score), 0) AS avg_credit_score, min(credit_score) AS min_score,
       max(credit_score) AS max_score, avg(loan_amnt) AS avg_loan_amount,
       round_even(100.0 * sum(bad_loan) / count(*), 2) AS default_rate_pct,
       round_even(100.0 * count(*) / sum(count(*)) OVER (), 1) AS portfolio_share_pct
FROM scored WHERE risk_tier IS NOT NULL GROUP BY risk_tier ORDER BY {_TIER_ORDER.replace('risk_tier', 'risk_tier')}""")

SCORE_DISTRIBUTION_SQL = with_book(_SB, """
SELECT CAST(300 + 20 * k AS VARCHAR) || '-' || CAST(319 + 20 * k AS VARCHAR) AS score_range,
       count(*) AS count, CAST(sum(bad_loan) AS BIGINT) AS defaults,
       round_even(100.0 * sum(bad_loan) / count(*), 2) AS default_rate_pct
FROM (SELECT CAST(floor((credit_score - 300) / 20) AS INTEGER) AS k, bad_loan FROM scored
      WHERE credit_score >= 300 AND credit_score < 900)
GROUP BY k ORDER BY k""")

GRADE_ANALYSIS_SQL = with_book(_SB, """
SELECT grade, count(*) AS count, CAST(sum(bad_loan) AS BIGINT) AS defaults,
       round_even(avg(credit_score), 0) AS avg_credit_score, avg(int_rate) AS avg_interest_rate,
       avg(loan_amnt) AS avg_loan_amount, round_even(100.0 * sum(bad_loan) / count(*), 2) AS default_rate_pct
FROM scored WHERE grade IS NOT NULL GROUP BY grade ORDER BY grade""")

HOME_OWNERSHIP_ANALYSIS_SQL = with_book(_SB, """
SELECT home_ownership, count(*) AS count, CAST(sum(bad_loan) AS BIGINT) AS defaults,
       round_even(avg(credit_score), 0) AS avg_credit_score,
       round_even(100.0 * sum(bad_loan) / count(*), 2) AS default_rate_pct,
       round_even(100.0 * count(*) / sum(count(*)) OVER (), 1) AS portfolio_share_pct
FROM scored WHERE home_ownership IS NOT NULL GROUP BY home_ownership ORDER BY count DESC""")

TIER_OUTCOME_COUNTS_SQL = with_book(_SB, """
SELECT risk_tier, CAST(count_if(bad_loan = 0) AS BIGINT) AS paid, CAST(count_if(bad_loan = 1) AS BIGINT) AS charged_off
FROM scored GROUP BY risk_tier""")

DEFAULT_BY_SCORE_BAND_SQL = with_book(_SB, """
SELECT score_band, count(*) AS loans, CAST(sum(bad_loan) AS BIGINT) AS defaults,
       sum(bad_loan) / count(*) AS default_rate
FROM (SELECT CASE WHEN credit_score > 299 AND credit_score <= 599 THEN '300-599'
                  WHEN credit_score > 599 AND credit_score <= 659 THEN '600-659'
                  WHEN credit_score > 659 AND credit_score <= 719 THEN '660-719'
                  WHEN credit_score > 719 AND credit_score <= 799 THEN '720-799'
                  WHEN credit_score > 799 AND credit_score <= 901 THEN '800-900' END AS score_band, bad_loan
      FROM scored)
WHERE score_band IS NOT NULL GROUP BY score_band ORDER BY score_band""")

_TIERS = """(VALUES (1, 'Super Prime'), (2, 'Prime'), (3, 'Near Prime'), (4, 'Subprime'), (5, 'Deep Subprime'))
  AS t(r, risk_tier)"""

TIER_STATS_SQL = with_book(_SB, f"""
SELECT t.risk_tier, coalesce(a.count, 0) AS count, a.defaults, a.default_rate_pct, a.avg_score
FROM {_TIERS} LEFT JOIN (
  SELECT risk_tier, count(*) AS count, CAST(sum(bad_loan) AS BIGINT) AS defaults,
         round_even(100.0 * sum(bad_loan) / count(*), 2) AS default_rate_pct,
         CAST(round_even(avg(credit_score), 0) AS INTEGER) AS avg_score
  FROM scored GROUP BY risk_tier) a ON a.risk_tier = t.risk_tier
ORDER BY t.r""")

TIER_COUNTS_SQL = with_book(_SB, f"""
SELECT t.risk_tier, coalesce(a.count, 0) AS count,
       coalesce(100.0 * coalesce(a.count, 0) / (SELECT count(*) FROM scored), 0.0) AS share_pct
FROM {_TIERS} LEFT JOIN (SELECT risk_tier, count(*) AS count FROM scored GROUP BY risk_tier) a
  ON a.risk_tier = t.risk_tier
ORDER BY t.r""")

CUTOFF_SWEEP_SQL = with_book(_SB, """
SELECT CAST(c.cutoff AS INTEGER) AS cutoff,
       100.0 * count_if(s.credit_score >= c.cutoff) / count(*) AS approval_rate,
       coalesce(100.0 * count_if(s.credit_score >= c.cutoff AND s.bad_loan = 1)
                / nullif(count_if(s.credit_score >= c.cutoff), 0), 0.0) AS default_rate
FROM range(500, 841, 20) AS c(cutoff), scored s
GROUP BY c.cutoff ORDER BY c.cutoff""")

APPROVAL_RATE_SQL = with_book(_SB, """
SELECT CAST(count_if(credit_score >= 660) AS BIGINT) AS approved, count(*) AS loans,
       100.0 * count_if(credit_score >= 660) / nullif(count(*), 0) AS approval_rate_pct
FROM scored""")

PREDICT_LABEL_SQL = with_book(_SB, """
SELECT loan_id, bad_loan, predicted_proba, CAST(CASE WHEN predicted_proba > 0.5 THEN 1 ELSE 0 END AS INTEGER)
  AS prediction FROM scored""")

CONFUSION_MATRIX_SQL = with_book(_SB, """
SELECT g.actual, g.predicted, count(s.loan_id) AS count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS g(actual, predicted)
LEFT JOIN scored s ON s.bad_loan = g.actual AND (CASE WHEN s.predicted_proba > 0.5 THEN 1 ELSE 0 END) = g.predicted
GROUP BY g.actual, g.predicted ORDER BY g.actual, g.predicted""")

_P12 = "round(predicted_proba, 12)"

ROC_AUC_SQL = with_book(_SB, f""",
v AS (SELECT {_P12} AS p, count_if(bad_loan = 0) AS g, count_if(bad_loan = 1) AS b FROM scored GROUP BY 1),
c AS (SELECT p, g, b, sum(g) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM v)
SELECT sum(b * (coalesce(below, 0) + g / 2.0)) / (sum(b) * sum(g)) AS auc FROM c""")

GINI_SQL = with_book(_SB, f""",
v AS (SELECT {_P12} AS p, count_if(bad_loan = 0) AS g, count_if(bad_loan = 1) AS b FROM scored GROUP BY 1),
c AS (SELECT p, g, b, sum(g) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM v),
a AS (SELECT sum(b * (coalesce(below, 0) + g / 2.0)) / (sum(b) * sum(g)) AS auc FROM c)
SELECT auc, 2 * auc - 1 AS gini FROM a""")

KS_EXACT_SQL = with_book(_SB, f""",
v AS (SELECT {_P12} AS p, count_if(bad_loan = 0) AS g, count_if(bad_loan = 1) AS b FROM scored GROUP BY 1),
c AS (SELECT p, abs(sum(b) OVER (ORDER BY p) / sum(b) OVER () - sum(g) OVER (ORDER BY p) / sum(g) OVER ()) AS gap
      FROM v)
SELECT max(gap) AS ks, arg_min(p, -gap) AS ks_at FROM c""")

KS_CURVE_SQL = with_book(_SB, f""",
grid AS (SELECT CAST(i AS INTEGER) AS i, i / 199.0 AS threshold FROM range(0, 200) AS r(i)),
c AS (SELECT g.i, g.threshold,
             count_if(s.bad_loan = 1 AND {_P12.replace('predicted_proba', 's.predicted_proba')} <= g.threshold)
               / (SELECT count_if(bad_loan = 1) FROM scored) AS cdf_bad,
             count_if(s.bad_loan = 0 AND {_P12.replace('predicted_proba', 's.predicted_proba')} <= g.threshold)
               / (SELECT count_if(bad_loan = 0) FROM scored) AS cdf_good
      FROM grid g, scored s GROUP BY g.i, g.threshold),
d AS (SELECT *, abs(cdf_bad - cdf_good) AS gap FROM c)
SELECT i, threshold, cdf_bad, cdf_good, gap,
       i = (SELECT min(i) FROM d WHERE gap = (SELECT max(gap) FROM d)) AS is_max
FROM d ORDER BY i""")

DECILE_TABLE_SQL = with_book(_SB, """,
o AS (SELECT credit_score, bad_loan, row_number() OVER (ORDER BY credit_score DESC, loan_id ASC, bad_loan ASC) - 1 AS i,
             count(*) OVER () AS n FROM scored),
d AS (SELECT CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(10.0 * i / (n - 1)) AS INTEGER)) END AS INTEGER)
             AS decile, credit_score, bad_loan FROM o),
a AS (SELECT decile, count(*) AS count, CAST(sum(bad_loan) AS BIGINT) AS bads, min(credit_score) AS min_score,
             max(credit_score) AS max_score FROM d GROUP BY decile)
SELECT decile, count, bads, min_score, max_score, round_even(100.0 * bads / count, 2) AS bad_rate,
       CAST(sum(bads) OVER (ORDER BY decile) AS BIGINT) AS cum_bads,
       round_even(100.0 * sum(bads) OVER (ORDER BY decile) / nullif(sum(bads) OVER (), 0), 2) AS cum_bad_rate
FROM a ORDER BY decile""")

DECILE_ANALYSIS_SQL = with_book(_SB, """,
o AS (SELECT credit_score, bad_loan, row_number() OVER (ORDER BY credit_score DESC, loan_id ASC, bad_loan ASC) - 1 AS i,
             count(*) OVER () AS n FROM scored),
d AS (SELECT CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil(10.0 * i / (n - 1)) AS INTEGER)) END AS INTEGER)
             AS decile, credit_score, bad_loan FROM o),
a AS (SELECT decile, count(*) AS count, CAST(sum(bad_loan) AS BIGINT) AS defaults, min(credit_score) AS min_score,
             max(credit_score) AS max_score, avg(credit_score) AS avg_score FROM d GROUP BY decile)
SELECT decile, count, defaults, min_score, max_score, round_even(avg_score, 0) AS avg_score,
       round_even(100.0 * defaults / count, 2) AS bad_rate_pct,
       CAST(sum(defaults) OVER (ORDER BY decile) AS BIGINT) AS cum_defaults,
       round_even(100.0 * sum(defaults) OVER (ORDER BY decile) / nullif(sum(defaults) OVER (), 0), 2)
         AS cum_bad_capture_pct
FROM a ORDER BY decile""")

SLICE_MEASURES_SQL = with_book(_SB, """
SELECT p.slice_id, p.slice_name, count(s.loan_id) AS loans,
       coalesce(sum(s.bad_loan) / nullif(count(s.loan_id), 0), 0.0) AS default_rate,
       coalesce(count_if(s.credit_score >= 660) / nullif(count(s.loan_id), 0), 0.0) AS approval_rate,
       avg(s.credit_score) AS avg_credit_score, avg(s.predicted_proba) AS avg_predicted_proba
FROM portfolio_slices p LEFT JOIN scored s
  ON (p.risk_tiers IS NULL OR list_contains(p.risk_tiers, s.risk_tier))
 AND (p.grades IS NULL OR list_contains(p.grades, s.grade))
 AND (p.home_ownership IS NULL OR list_contains(p.home_ownership, s.home_ownership))
 AND (p.terms IS NULL OR list_contains(p.terms, CAST(s.term AS INTEGER)))
GROUP BY p.slice_id, p.slice_name ORDER BY p.slice_id""")

CAP_VALUES_SQL = with_book(CLEANED_BOOK_CTE, """
SELECT 'dti' AS feature, quantile_cont(dti, 0.99) AS cap,
       CAST(count_if(dti > (SELECT quantile_cont(dti, 0.99) FROM cleaned)) AS BIGINT) AS capped_rows,
       count(dti) AS non_null
FROM cleaned""")

RATE_BY_CATEGORY_SQL = with_book(CLEANED_BOOK_CTE, """
SELECT column_name, value, count(*) AS loans, avg(bad_loan) AS default_rate FROM (
  SELECT 'grade' AS column_name, grade AS value, bad_loan FROM cleaned
  UNION ALL SELECT 'home_ownership', home_ownership, bad_loan FROM cleaned
  UNION ALL SELECT 'verification_status', verification_status, bad_loan FROM cleaned
  UNION ALL SELECT 'term', term, bad_loan FROM cleaned)
WHERE value IS NOT NULL GROUP BY column_name, value ORDER BY column_name, default_rate DESC, value""")

BINNING_ROWS_CTE = FEATURES_CTE + """,
edges AS (SELECT DISTINCT feature, bin_index, lower, upper FROM bin_edges),
vals AS (
  SELECT 'int_rate' AS feature, int_rate AS x, bad_loan FROM features
  UNION ALL SELECT 'loan_to_income', loan_to_income, bad_loan FROM features
  UNION ALL SELECT 'fico_midpoint', fico_midpoint, bad_loan FROM features
  UNION ALL SELECT 'dti', dti, bad_loan FROM features
  UNION ALL SELECT 'annual_inc_log', annual_inc_log, bad_loan FROM features
  UNION ALL SELECT 'payment_to_income', payment_to_income, bad_loan FROM features
  UNION ALL SELECT 'revol_util', revol_util, bad_loan FROM features
  UNION ALL SELECT 'emp_length_numeric', CAST(emp_length_numeric AS DOUBLE), bad_loan FROM features
  UNION ALL SELECT 'term', term, bad_loan FROM features),
binned AS (
  SELECT v.feature, coalesce(e.bin_index, CASE WHEN v.x IS NULL THEN 0 END) AS bin_index, v.bad_loan
  FROM vals v LEFT JOIN edges e ON e.feature = v.feature AND v.x IS NOT NULL
   AND (e.lower IS NULL OR v.x >= e.lower) AND (e.upper IS NULL OR v.x < e.upper)
  WHERE v.feature IN (SELECT feature FROM edges)),
grid AS (SELECT feature, bin_index, lower, upper FROM edges
         UNION ALL SELECT DISTINCT feature, 0, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM edges),
counts AS (SELECT g.feature, g.bin_index, g.lower, g.upper, count(b.bad_loan) AS count,
                  CAST(coalesce(sum(CASE WHEN b.bad_loan = 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS goods,
                  CAST(coalesce(sum(CASE WHEN b.bad_loan = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS bads
           FROM grid g LEFT JOIN binned b ON b.feature = g.feature AND b.bin_index = g.bin_index
           GROUP BY 1, 2, 3, 4),
tot AS (SELECT DISTINCT feature, (SELECT count_if(bad_loan = 0) FROM features) AS G,
            (SELECT count_if(bad_loan = 1) FROM features) AS B FROM edges),
n AS (SELECT count(*) AS n FROM features),
rows AS (
  SELECT c.feature, c.bin_index, c.lower, c.upper, c.count, c.count / (SELECT n FROM n) AS share, c.goods, c.bads,
         CASE WHEN c.count > 0 THEN c.bads / c.count END AS event_rate,
         CASE WHEN c.goods > 0 AND c.bads > 0 THEN ln((c.goods / t.G) / (c.bads / t.B)) END AS woe,
         CASE WHEN c.goods > 0 AND c.bads > 0 THEN (c.goods / t.G - c.bads / t.B) * ln((c.goods / t.G) / (c.bads / t.B)) END AS iv
  FROM counts c JOIN tot t ON t.feature = c.feature)"""

BINNING_TABLE_SQL = with_book(BINNING_ROWS_CTE, """
SELECT feature, CAST(bin_index AS INTEGER) AS bin_index, lower, upper, count, share, goods, bads, event_rate, woe, iv
FROM rows
UNION ALL
SELECT feature, -1, NULL, NULL, CAST(sum(count) AS BIGINT), sum(share), CAST(sum(goods) AS BIGINT),
       CAST(sum(bads) AS BIGINT), (SELECT count_if(bad_loan = 1) FROM features) / (SELECT n FROM n), NULL, coalesce(sum(iv), 0.0)
FROM rows GROUP BY feature""")

INFORMATION_VALUE_SQL = with_book(BINNING_ROWS_CTE, """
SELECT feature, coalesce(sum(iv), 0.0) AS iv FROM rows GROUP BY feature ORDER BY iv DESC, feature""")

QUERY_SQL = {
    "clean_loans": CLEAN_LOANS_SQL,
    "engineer_features": ENGINEER_FEATURES_SQL,
    "score_book_frozen": SCORE_BOOK_FROZEN_SQL,
    "status_mix": STATUS_MIX_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "parse_loan_fields": PARSE_LOAN_FIELDS_SQL,
    "default_by_income_band": DEFAULT_BY_INCOME_BAND_SQL,
    "default_by_purpose": DEFAULT_BY_PURPOSE_SQL,
    "monthly_default_trend": MONTHLY_DEFAULT_TREND_SQL,
    "score_by_emp_length": SCORE_BY_EMP_LENGTH_SQL,
    "tier_concentration": TIER_CONCENTRATION_SQL,
    "integrity_check": INTEGRITY_CHECK_SQL,
    "model_coefficients": MODEL_COEFFICIENTS_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "risk_tier_summary": RISK_TIER_SUMMARY_SQL,
    "score_distribution": SCORE_DISTRIBUTION_SQL,
    "grade_analysis": GRADE_ANALYSIS_SQL,
    "home_ownership_analysis": HOME_OWNERSHIP_ANALYSIS_SQL,
    "tier_outcome_counts": TIER_OUTCOME_COUNTS_SQL,
    "default_by_score_band": DEFAULT_BY_SCORE_BAND_SQL,
    "tier_stats": TIER_STATS_SQL,
    "tier_counts": TIER_COUNTS_SQL,
    "cutoff_sweep": CUTOFF_SWEEP_SQL,
    "approval_rate": APPROVAL_RATE_SQL,
    "predict_label": PREDICT_LABEL_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "roc_auc": ROC_AUC_SQL,
    "gini": GINI_SQL,
    "ks_exact": KS_EXACT_SQL,
    "ks_curve": KS_CURVE_SQL,
    "decile_table": DECILE_TABLE_SQL,
    "decile_analysis": DECILE_ANALYSIS_SQL,
    "slice_measures": SLICE_MEASURES_SQL,
    "cap_values": CAP_VALUES_SQL,
    "rate_by_category": RATE_BY_CATEGORY_SQL,
    "binning_table": BINNING_TABLE_SQL,
    "information_value": INFORMATION_VALUE_SQL,
}
