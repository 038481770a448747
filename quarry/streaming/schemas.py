"""Result schemas of the per-batch streaming jobs (used when no batch ran)."""

from pyspark.sql import types as T

OCTET_PARTS = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("octets", T.DecimalType(38, 0)),
    T.StructField("known", T.LongType()),
    T.StructField("max_octets", T.LongType()),
])

MINUTE_OCTETS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("octets", T.DecimalType(38, 0)),
])

MINUTE_CONTACTS = T.StructType([
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("minute", T.LongType()),
])

PACKET_VALIDITY = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("packets", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("bad_field_count", T.LongType()),
    T.StructField("bad_time", T.LongType()),
    T.StructField("valid", T.LongType()),
])

WORD_COUNT = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])
