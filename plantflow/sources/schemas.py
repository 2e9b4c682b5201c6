"""Declared schemas of the tables the jobs read and write.

Reading with a declared schema keeps a job from silently picking up a
different layout; ``plantflow.sources.tables.read_table`` additionally fails
when a declared column is missing from the stored files.
"""

REGISTRY = "plant_id BIGINT, country STRING, average_irradiation DOUBLE"

READINGS = "plant_id BIGINT, date TIMESTAMP, energy_produced DOUBLE, received_at TIMESTAMP"

GOLD = (
    "country STRING, date TIMESTAMP, average_irradiation DOUBLE, plant_id BIGINT, "
    "energy_produced DOUBLE"
)

PREDICTIONS = (
    "plant_id BIGINT, country STRING, date TIMESTAMP, average_irradiation DOUBLE, "
    "energy_produced DOUBLE, label INT"
)

REQUESTS = (
    "request_id STRING, request_time TIMESTAMP, http_method STRING, path STRING, "
    "headers MAP<STRING, STRING>, is_base64_encoded BOOLEAN, body STRING"
)

ENVELOPES = (
    "body STRING, path STRING, headers MAP<STRING, STRING>, httpMethod STRING, isBase64Encoded BOOLEAN, "
    "requestContext STRUCT<requestId: STRING>"
)

SAMPLES = (
    "sample_id BIGINT, sepal_length DOUBLE, sepal_width DOUBLE, petal_length DOUBLE, "
    "petal_width DOUBLE, species STRING"
)

LINEAR_MODEL = "class_id INT, class_name STRING, weights ARRAY<DOUBLE>, intercept DOUBLE"

SVM_SUPPORT = "class_a INT, class_b INT, sv_id INT, features ARRAY<DOUBLE>, coef DOUBLE"

SVM_PAIRS = "class_a INT, class_b INT, intercept DOUBLE, kernel STRING, gamma DOUBLE"

# The four measurements of a flower sample, in the order the models expect.
FEATURE_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
