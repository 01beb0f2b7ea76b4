"""Fixed schemas of the sensor tables and the reports built from them."""

from pyspark.sql import types as T

# Registry: one row per sensor and channel, as a CSV registry gives it.
REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("channel_type", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

# Readings: one measurement; `temperature` holds the value of any channel.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)

# The gap-filled slot report.
SLOT_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("timeSlotStart", T.TimestampType()),
        T.StructField("location", T.StringType()),
        T.StructField("tempMin", T.DoubleType()),
        T.StructField("tempMax", T.DoubleType()),
        T.StructField("tempAvg", T.DoubleType()),
        T.StructField("tempCnt", T.LongType()),
        T.StructField("presence", T.BooleanType()),
        T.StructField("presenceCnt", T.IntegerType()),
    ]
)

# A slot-report record as decoded from JSON lines: wall-clock time, every
# number a double.
SLOT_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("timeSlotStart", T.TimestampNTZType()),
        T.StructField("location", T.StringType()),
        T.StructField("tempMin", T.DoubleType()),
        T.StructField("tempMax", T.DoubleType()),
        T.StructField("tempAvg", T.DoubleType()),
        T.StructField("tempCnt", T.DoubleType()),
        T.StructField("presence", T.BooleanType()),
        T.StructField("presenceCnt", T.DoubleType()),
    ]
)

# A merged (hourly or daily) rollup row; the time is printed text.
HOURLY_OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("timeSlotStart", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("tempMin", T.DoubleType()),
        T.StructField("tempMax", T.DoubleType()),
        T.StructField("tempAvg", T.DoubleType()),
        T.StructField("tempCnt", T.DoubleType()),
        T.StructField("presence", T.BooleanType()),
        T.StructField("presenceCnt", T.DoubleType()),
    ]
)

# Field names of a slot-report JSON line, in their written order.
SLOT_FIELDS = [f.name for f in SLOT_REPORT_SCHEMA.fields]
