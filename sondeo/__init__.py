"""Household-survey and census microdata analytics on Spark.

The package loads raw survey modules and a census sample, cleans and
validates them, builds a person-level analytic table, computes
survey-weighted rates and state indicators, and fits weighted probit
models with cluster-robust inference. Every step is a DataFrame plan.

Layout:
    functions/  Column -> Column building blocks (key clean-up, recodes)
    sources/    readers and writers (Parquet tables, CSV modules, archives)
    operators/  generic operators (ranking, weighted rates, integrity, probit)
    plans/      the survey-specific DataFrame plans
    streaming/  Structured Streaming loaders
    jobs.py     one function per job, taking (spark, tables_dir)
"""

__all__ = ["presets", "schemas"]
