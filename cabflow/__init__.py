"""cabflow: trip-record analytics on Apache Spark.

The package loads monthly trip files into a typed Parquet lake, cleans and
unifies the layouts of the yellow, green and for-hire services, computes
revenue reports and trip statistics by zone and time, runs keyed counts,
windowed counts and time-bounded joins over message topics, and scores trips
with models.  Every job is a DataFrame plan: Spark decides how to run it.

Layout:
    functions/  column expressions (money, time, parsing, codes)
    operators/  DataFrame -> DataFrame building blocks (cleaning, joins)
    sources/    readers and writers (CSV lines, lake, files, JDBC, topics)
    plans/      end-to-end jobs: reports, ETL, scoring
    streaming/  Structured Streaming jobs over message topics
"""

__version__ = "0.1.0"
