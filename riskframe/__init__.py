"""riskframe: credit scoring and lending-portfolio reporting on Spark.

The library cleans raw loan records, derives credit features, bins them by
Weight of Evidence, selects them by Information Value, fits and applies a
logistic scorecard, turns probabilities into 300-900 scores and risk tiers,
measures the model and builds dashboard-ready portfolio reports.

Everything is written with the DataFrame API so that Catalyst and adaptive
query execution plan the work; only small fitted values (fill values, caps,
score bounds, bin edges) ever reach the Spark driver.

Layout:

* ``sources``    -- readers, schemas and writers of the loan tables
* ``functions``  -- column expressions (parsers, bands, tiers, rounding)
* ``operators``  -- DataFrame-to-DataFrame building blocks
* ``plans``      -- the named jobs, each a function of ``(spark, data_dir)``
* ``streaming``  -- the incremental scorer of application feed files
"""

__version__ = "0.1.0"
