"""sheaf: Spark jobs that turn messy published reports into analysis-ready tables.

The package is organised by what code does:

* ``sources``   - readers and writers: stored tables, HTML result pages, XLSX
                  workbooks, locale-specific CSV.
* ``functions`` - column expressions (text stripping, number and date parsing,
                  banker's rounding) that stay inside Spark's code generation.
* ``operators`` - reusable ``DataFrame -> DataFrame`` steps (profiling, null
                  policy, ranking, quantiles, histograms, densities, reshaping).
* ``plans``     - the analyses built from them: drug reimbursement sheets and
                  their audits, vehicle emissions, race results.
* ``streaming`` - incremental upkeep of result tables with Structured Streaming.
"""

__version__ = "0.1.0"
