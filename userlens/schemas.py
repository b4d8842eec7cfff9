"""Fixed schemas: the profile message body, the stored tables and the inputs.

Every leaf of the profile is text, whatever JSON type it arrives as, so that
numbers such as ages and postcodes keep their JSON text.
"""

from pyspark.sql import types as T

S = T.StringType()


def _struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S, True) for n in names])


# The profile body: nine top-level fields, four of them one-level structs,
# fifteen text leaves.
PROFILE_SCHEMA = T.StructType([
    T.StructField("gender", S, True),
    T.StructField("name", _struct("title", "first", "last"), True),
    T.StructField("location", _struct("country", "city", "postcode"), True),
    T.StructField("email", S, True),
    T.StructField("login", _struct("uuid", "username"), True),
    T.StructField("dob", _struct("date", "age"), True),
    T.StructField("phone", S, True),
    T.StructField("cell", S, True),
    T.StructField("nat", S, True),
])

# Leaves in declaration order, as (dotted path, flat column name).
PROFILE_LEAVES = [
    ("gender", "gender"),
    ("name.title", "name_title"),
    ("name.first", "name_first"),
    ("name.last", "name_last"),
    ("location.country", "location_country"),
    ("location.city", "location_city"),
    ("location.postcode", "location_postcode"),
    ("email", "email"),
    ("login.uuid", "login_uuid"),
    ("login.username", "login_username"),
    ("dob.date", "dob_date"),
    ("dob.age", "dob_age"),
    ("phone", "phone"),
    ("cell", "cell"),
    ("nat", "nat"),
]
LEAF_COLUMNS = [flat for _, flat in PROFILE_LEAVES]

# A message as a Kafka source delivers it (and as landed message folders hold it).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", S, True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])
POSITION = ["topic", "partition", "offset"]

# Consecutive offsets of a topic partition, both ends included.
OFFSET_RUN_SCHEMA = T.StructType([
    T.StructField("topic", S, True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("first_offset", T.LongType(), True),
    T.StructField("last_offset", T.LongType(), True),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType(), True),
    T.StructField("status_code", T.IntegerType(), True),
    T.StructField("body", S, True),
    T.StructField("fetched_at", T.TimestampType(), True),
])

DOCUMENT_COLUMNS = ["doc_id", "id", "gender", "full_name", "adresse", "email_domain",
                    "username", "age", "nationality", "country"]
DOCUMENT_SCHEMA = _struct(*DOCUMENT_COLUMNS)

COUNTRY_SCHEMA = T.StructType([
    T.StructField("name", S, True),
    T.StructField("iso_a3", S, True),
    T.StructField("continent", S, True),
    T.StructField("pop_est", T.LongType(), True),
])

ERASURE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("username", S, True),
    T.StructField("requested_at", T.TimestampType(), True),
])

# Stored tables.  ``adresse`` keeps the stored column's historical spelling.
SECURE_COLUMNS = ["id", "gender", "full_name", "adresse", "email", "email_domain", "username",
                  "date_of_birth", "age", "phone", "cell", "nationality"]
SECURE_SCHEMA = _struct(*SECURE_COLUMNS)
ANALYTICS_COLUMNS = ["gender", "full_name", "adresse", "email_domain", "username", "age",
                     "nationality", "country", "id"]
ANALYTICS_SCHEMA = _struct(*ANALYTICS_COLUMNS)
LISTING_COLUMNS = ["gender", "name", "location", "email", "username", "date_of_birth", "phone",
                   "cell", "nationality", "uuid", "postcode"]

# Rejected records: position, broker time and reasons, never the payload.
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", S, True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("reasons", T.ArrayType(S), True),
])
