"""Explicit schemas for the stays table and its input feeds. Schemas are never inferred."""

from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STAY_SCHEMA = StructType(
    [
        StructField("patient_id", LongType()),
        StructField("admit_date", DateType()),
        StructField("discharge_date", DateType()),
        StructField("diagnosis", StringType()),
        StructField("bed_occupancy", StringType()),
        StructField("test", StringType()),
        StructField("doctor", StringType()),
        StructField("followup_date", DateType()),
        StructField("feedback", FloatType()),
        StructField("billing_amount", IntegerType()),
        StructField("health_insurance_amount", IntegerType()),
    ]
)

STAYS_TABLE = "stays"
PRIMARY_KEY = "patient_id"
STAY_COLUMNS = tuple(STAY_SCHEMA.names)
VALUE_COLUMNS = tuple(name for name in STAY_COLUMNS if name != PRIMARY_KEY)
DATE_COLUMNS = ("admit_date", "discharge_date", "followup_date")

# Maximum length of each label column, in Unicode code points.
MAX_LABEL_LENGTHS = {"diagnosis": 50, "bed_occupancy": 20, "test": 50, "doctor": 50}
LABEL_COLUMNS = tuple(MAX_LABEL_LENGTHS)

CHANGE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("change_type", StringType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *STAY_SCHEMA,
    ]
)

PENDING_SCHEMA = StructType([StructField("batch_id", LongType()), *STAY_SCHEMA])

STAGED_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("sheet_id", LongType()),
        *(StructField(name, StringType()) for name in STAY_COLUMNS),
    ]
)

EXPORT_LINE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)
