"""Verdicts and decoding of topic messages.

Every message gets a verdict (valid, or the first reason it is rejected);
valid ones decode into the 20 source fields as text.  Both are row-local
expressions, so they work unchanged on a stream and never shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.config import SOURCE_COLUMNS
from tracklab.functions.records import record_columns, reject_reason, split_record

KEY = ["partition", "offset"]


def with_verdict(messages: DataFrame) -> DataFrame:
    """Add `reason` (NULL when valid) and `valid` to each message."""
    return (messages.withColumn("reason", reject_reason("value"))
            .withColumn("valid", F.col("reason").isNull()))


def accepted(messages: DataFrame, keep=()) -> DataFrame:
    """Valid messages only, with their key and any `keep` columns."""
    return with_verdict(messages).where("valid").select(*KEY, *keep)


def decode(valid: DataFrame, keep=KEY) -> DataFrame:
    """The 20 source fields (text; empty is NULL) of valid messages."""
    fields = split_record("value")
    return valid.select(*keep, *record_columns(fields, SOURCE_COLUMNS))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decoded fields of every valid message, keyed by partition and offset."""
    return decode(accepted(messages, keep=("value",)))
