"""Explicit schemas of the raw inputs.

Reading with a declared schema skips inference (an extra pass over the data)
and makes a drifted or corrupt file fail at the scan instead of deep inside a
job.
"""

from __future__ import annotations

from pyspark.sql import types as T

AIRPORT_LINES = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]
)

HOUSE_LINES = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]
)

PROSE_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

INSURANCE_POLICIES = T.StructType(
    [
        T.StructField("policy_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("bmi", T.DoubleType()),
        T.StructField("children", T.IntegerType()),
        T.StructField("smoker", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("charges", T.DoubleType()),
    ]
)

BANK_CONTACTS = T.StructType(
    [
        T.StructField("contact_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("job", T.StringType()),
        T.StructField("marital", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("default", T.StringType()),
        T.StructField("balance", T.LongType()),
        T.StructField("housing", T.StringType()),
        T.StructField("loan", T.StringType()),
        T.StructField("contact", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("campaign", T.IntegerType()),
        T.StructField("pdays", T.IntegerType()),
        T.StructField("previous", T.IntegerType()),
        T.StructField("poutcome", T.StringType()),
        T.StructField("deposit", T.StringType()),
        T.StructField("contacted_at", T.TimestampType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

CARS = T.StructType(
    [
        T.StructField("car_id", T.LongType()),
        T.StructField("mpg", T.DoubleType()),
        T.StructField("cylinders", T.IntegerType()),
        T.StructField("displacement", T.DoubleType()),
        T.StructField("horsepower", T.IntegerType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("acceleration", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("origin", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)

RAW_TABLES: dict[str, T.StructType] = {
    "airport_lines": AIRPORT_LINES,
    "house_lines": HOUSE_LINES,
    "prose_lines": PROSE_LINES,
    "insurance_policies": INSURANCE_POLICIES,
    "bank_contacts": BANK_CONTACTS,
    "cars": CARS,
}
