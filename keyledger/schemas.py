"""Fixed schemas of the shop records.

Values on the log are JSON with camelCase names; DataFrame columns are
snake_case.
"""

from pyspark.sql import types as T

# The envelope of a log record, as a stream reader of the topic sees it.
RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# JSON field names of each record value, in the order the producers write them.
ORDER_FIELDS = ["userName", "itemName", "transactionDate", "quantity"]
USER_FIELDS = ["name", "address", "gender", "age"]
ITEM_FIELDS = ["itemName", "address", "type", "price"]

ORDER = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("quantity", T.IntegerType()),
])

# Topic names and partition counts of the shop.
TOPICS = {"orders": 3, "users": 3, "items": 6, "words": 3}

# Table names of the four topics and of the landing-file lines.
TOPIC_TABLES = {
    "orders": "order_records",
    "users": "user_records",
    "items": "product_records",
    "words": "word_records",
}
UPLOAD_LINES = "upload_lines"
