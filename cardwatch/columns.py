"""Column names of the card-transaction schema and its standard feature sets."""

from __future__ import annotations

from pyspark.sql import types as T

TXN_ID = "txn_id"
TIME = "Time"
AMOUNT = "Amount"
LABEL = "Class"

# The 28 anonymised components, in file order.
COMPONENTS = [f"V{i}" for i in range(1, 29)]

# The 31 transaction columns in file order: Time, V1..V28, Amount, Class.
TRANSACTION_COLUMNS = [TIME, *COMPONENTS, AMOUNT, LABEL]

# The 29 model features: everything but Time and Class, in file order.
MODEL_FEATURES = [*COMPONENTS, AMOUNT]

# The 30 clustering / distance columns: everything but Class, in file order.
KMEANS_COLUMNS = [TIME, *COMPONENTS, AMOUNT]

# The columns watched by the IQR rule and by the drift simulation.
WATCHED = [AMOUNT, "V11", "V4", "V2"]

# The exact header line of a feed file.
HEADER_LINE = ",".join(TRANSACTION_COLUMNS)

MEASUREMENT = "fraud_detection"

# Detector tags used in the time-series points.
APPROACH_IQR = "IQR"
APPROACH_RF = "RandomForest"
APPROACH_IFOREST = "IsolationForest"
APPROACH_CASCADE = "IQRThenForest"
APPROACH_FIXED_IFOREST = "FixedIsolationForest"


def transaction_schema(with_id: bool = True) -> T.StructType:
    """Declared schema of a transaction table (no inference)."""
    fields = [T.StructField(TXN_ID, T.LongType(), False)] if with_id else []
    fields += [T.StructField(c, T.DoubleType(), True) for c in KMEANS_COLUMNS]
    fields.append(T.StructField(LABEL, T.IntegerType(), True))
    return T.StructType(fields)
