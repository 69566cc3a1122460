"""Field and column names of the transaction schema."""

# The 30 features by external name (used in messages, CSV headers and reports) and by table column name.
FEATURE_NAMES = ("Time", *(f"V{i}" for i in range(1, 29)), "Amount")
FEATURES = ("time_s", *(f"v{i}" for i in range(1, 29)), "amount")

LABEL_NAME = "Class"
LABEL = "class_label"
TXN_ID = "txn_id"

NAME_TO_COLUMN = dict(zip((*FEATURE_NAMES, LABEL_NAME), (*FEATURES, LABEL)))
COLUMN_TO_NAME = {column: name for name, column in NAME_TO_COLUMN.items()}

# Features monitored for drift.
MONITORED_NAMES = ("Amount", "Time", "V1", "V2", "V3", "V4")


def get_required_fields(labelled: bool = True) -> tuple[str, ...]:
    """Return the required dataset fields in the order that validation errors are reported."""
    return (*FEATURE_NAMES, LABEL_NAME) if labelled else FEATURE_NAMES
