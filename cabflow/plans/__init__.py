"""End-to-end jobs: revenue reports, trip questions, ETL, scoring.

Each job has a pure form over DataFrames and a form taking
``(spark, base_dir, **parameters)`` that reads the named tables under
``base_dir``.
"""
