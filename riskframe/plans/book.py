"""The loan book's stage chain: raw records -> cleaned -> engineered -> scored.

Each stage is built from the previous one plus a small fitted state (fill
values, the dti cap, the score scale). :class:`LoanBook` fits each state once
per input folder and session. The engineered stage, which every model job and
report starts from, is written once as a Parquet stage table in the shared
folder and read back: later jobs scan only the columns they need instead of
re-parsing the raw export, and the written table cuts the lineage so a lost
executor never replays the cleaning chain. Scoring is a projection on top.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.cleaning import Cleaner, filter_status, fit_cleaner
from riskframe.operators.features import FeatureEngineer, fit_features
from riskframe.operators.scoring import LinearModel, ScoreScale, fit_scale, load_linear_model, \
    with_probability, with_scores
from riskframe.session import stage_path
from riskframe.sources.loans import read_loan_book, read_table, table_path, with_null_tokens
from riskframe.sources.sinks import write_table

FROZEN_MODEL = "frozen_v1"


class LoanBook:
    """Lazy stages of one loan book, with their fitted states, built once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._memo: dict = {}
        self._lock = threading.RLock()

    def _once(self, key, build):
        with self._lock:
            if key not in self._memo:
                self._memo[key] = build()
            return self._memo[key]

    def raw(self) -> DataFrame:
        """Raw loan records, missing-value tokens as null."""
        return self._once("raw", lambda: read_loan_book(self.spark, self.data_dir))

    def final_outcomes(self) -> DataFrame:
        """Raw records whose status is exactly one of the final outcomes.

        The status filter is applied to the stored text before the missing-value
        tokens are mapped (no token is a final status), so it reaches the
        Parquet scan as a pushed-down ``IN`` filter.
        """
        return self._once("final", lambda: with_null_tokens(
            filter_status(read_table(self.spark, self.data_dir, "loan_book"))))

    def cleaner(self) -> Cleaner:
        return self._once("cleaner", lambda: fit_cleaner(self.final_outcomes()))

    def cleaned(self) -> DataFrame:
        return self._once("cleaned", lambda: self.cleaner().transform(self.final_outcomes()))

    def engineer(self) -> FeatureEngineer:
        return self._once("engineer", lambda: fit_features(self.cleaned()))

    def features_plan(self) -> DataFrame:
        """The engineered book as a lazy plan over the raw export."""
        return self._once("features_plan", lambda: self.engineer().transform(self.cleaned()))

    def features(self) -> DataFrame:
        """The engineered book, read from its stage table (written on first use)."""
        return self._once("features", lambda: write_table(self.features_plan(),
                                                          stage_path(self.spark, "engineered_book")))

    def model(self, version: str = FROZEN_MODEL) -> LinearModel:
        return self._once(("model", version), lambda: load_linear_model(
            read_table(self.spark, self.data_dir, "scorecard_coefficients"), version))

    def _with_raw(self, version: str) -> DataFrame:
        return self._once(("raw_score", version), lambda: with_probability(self.features(), self.model(version)))

    def scale(self, version: str = FROZEN_MODEL) -> ScoreScale:
        return self._once(("scale", version), lambda: fit_scale(self._with_raw(version)))

    def scored(self, version: str = FROZEN_MODEL) -> DataFrame:
        """The scored book: every engineered loan with probability, score and tier."""
        return self._once(("scored", version), lambda: with_scores(self._with_raw(version), self.scale(version)))


_BOOKS: dict[tuple, LoanBook] = {}
_BOOKS_LOCK = threading.Lock()


def _file_state(spark: SparkSession, data_dir: str) -> int:
    """Hash of the names, sizes and times of the files that the book is fitted on."""
    paths = [table_path(data_dir, name) for name in ("loan_book", "scorecard_coefficients")]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    return files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]


def loan_book(spark: SparkSession, data_dir: str) -> LoanBook:
    """The :class:`LoanBook` of ``data_dir`` for this session, fitted once for each state of its files."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), _file_state(spark, data_dir))
    with _BOOKS_LOCK:
        book = _BOOKS.get(key)
        if book is None:
            book = LoanBook(spark, data_dir.rstrip("/"))
            _BOOKS[key] = book
        return book


def forget_books() -> None:
    """Drop all fitted states, e.g. after the input tables were replaced."""
    with _BOOKS_LOCK:
        _BOOKS.clear()
