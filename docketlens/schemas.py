"""Spark schemas of the stored tables and of the ETL stages."""

from pyspark.sql import types as T

TIDY_COLUMNS = ("case_id", "url", "court_slug", "docket_number", "filing_date",
                "closing_date", "nature_of_suit", "nature_of_suit_numeric")

CASES = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("court_slug", T.StringType()),
    T.StructField("docket_number", T.StringType()),
    T.StructField("filing_date", T.DateType()),
    T.StructField("closing_date", T.DateType()),
    T.StructField("nature_of_suit", T.StringType()),
    T.StructField("nature_of_suit_numeric", T.IntegerType()),
    T.StructField("cause", T.StringType()),
    T.StructField("case_name", T.StringType()),
    T.StructField("judge_id", T.LongType()),
    T.StructField("win_bool", T.BooleanType()),
    T.StructField("disposition", T.StringType()),
])

TIDY = T.StructType([f for f in CASES.fields if f.name in TIDY_COLUMNS])

# Tidy rows as the transform writes them: source file, line number, the eight
# tidy columns and a flag for dates that were present but did not parse.
TIDY_WITH_SOURCE = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("src_seq", T.IntegerType())]
    + list(TIDY.fields) + [T.StructField("bad_date", T.BooleanType())])

# Raw docket fields the transform reads. Every field is text: Spark keeps the
# raw JSON text of numbers, so ids and dates are converted afterwards with
# try_cast, and a line that is not a JSON object lands in _corrupt.
RAW_DOCKET = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("absolute_url", T.StringType()),
    T.StructField("court", T.StringType()),
    T.StructField("docket_number", T.StringType()),
    T.StructField("date_filed", T.StringType()),
    T.StructField("date_terminated", T.StringType()),
    T.StructField("nature_of_suit", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])

# What a later pull of a docket can change, for a pass that reads only this.
DOCKET_STATE = T.StructType([T.StructField(name, T.StringType()) for name in
                             ("id", "date_modified", "date_terminated", "assigned_to_id", "case_name", "_corrupt")])

JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE",
                "allowSingleQuotes": "false"}

DOCKET_LINES = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
POLYGONS = T.ArrayType(T.ArrayType(RING))

COURTS = T.StructType([
    T.StructField("court_slug", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("state_usps", T.StringType()),
])

JUDGE_WIN_RATES = T.StructType([
    T.StructField("judge_id", T.LongType()),
    T.StructField("filing_year", T.IntegerType()),
    T.StructField("win_rate", T.DoubleType()),
])
