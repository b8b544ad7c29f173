"""The canonical card table: column names, CSV headers and Spark types."""

from pyspark.sql import types as T

# CSV header text of each card column, in canonical order, with our column name.
CSV_HEADERS = {
    "Card Number": "card_number",
    "Issuing Bank": "issuer",
    "Card Type Full Name": "network",
    "Card Holder's Name": "holder",
    "CVV/CVV2": "security_code",
    "Issue Date": "issue_date",
    "Expiry Date": "expiry_date",
    "Billing Date": "billing_day",
    "Card PIN": "pin",
    "Credit Limit": "credit_limit",
}

CARD_SCHEMA = T.StructType(
    [
        T.StructField("card_number", T.LongType()),
        T.StructField("issuer", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("holder", T.StringType()),
        T.StructField("security_code", T.IntegerType()),
        T.StructField("issue_date", T.DateType()),
        T.StructField("expiry_date", T.DateType()),
        T.StructField("billing_day", T.IntegerType()),
        T.StructField("pin", T.IntegerType()),
        T.StructField("credit_limit", T.IntegerType()),
    ]
)

CARD_COLUMNS = [f.name for f in CARD_SCHEMA.fields]

# Columns that identify the delivery a parsed line came from.
LINE_KEY_COLUMNS = ["file_name", "line_no"]

# Schema of the delivered-lines table: one row per text line of a card CSV file.
CARD_FILE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Schema of loaded card records: the canonical columns plus their provenance.
CARD_RECORDS_SCHEMA = T.StructType(
    CARD_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Schema of the day-precision card issue log.
ISSUED_CARDS_SCHEMA = T.StructType(
    [
        T.StructField("issue_date", T.DateType()),
        T.StructField("card_number", T.LongType()),
    ]
)
