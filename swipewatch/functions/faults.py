"""Validation error messages. Clients and dashboards match on these strings, so they must not change."""

# Dataset errors, in rule evaluation order. The first and third are followed by a list of column names.
MISSING_COLUMNS = "Missing required columns: "
MISSING_VALUES = "Dataset contains missing values."
NON_NUMERIC_COLUMNS = "Columns must be numeric: "
NON_FINITE_VALUES = "Dataset contains non-finite values."
NEGATIVE_AMOUNT = "Amount must be non-negative."
UNKNOWN_LABEL = "Class must contain only 0 and 1."

# Prediction request errors. The first is followed by a list of names; the others are appended to a feature name.
MISSING_FEATURES = "Missing required feature columns: "
NOT_NUMERIC = " must be numeric."
NOT_FINITE = " must be finite."

# Dead-letter reasons for the message stream.
SCHEMA_FAILED = "schema_validation_failed"
NON_FINITE_MESSAGE = "non_finite_value"
