"""Classification metrics over the columns ``tn``, ``fp``, ``fn`` and ``tp``. Fraud is the positive class."""

from swipewatch.functions.sql import double
from swipewatch.settings import PromotionGates

CONFUSION_COUNTS = ("tn", "fp", "fn", "tp")

# Each rate defaults to 0 when its denominator is 0.
RATES = {
    "precision": "coalesce(try_divide(tp, tp + fp), 0D)",
    "recall": "coalesce(try_divide(tp, tp + fn), 0D)",
    "f1": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)",
}


def outcome(is_alert: str, label: str) -> str:
    """Return the confusion matrix cell for a prediction, or null if its label is not 0 or 1."""
    return f"CASE {label} WHEN 0 THEN if({is_alert}, 'fp', 'tn') WHEN 1 THEN if({is_alert}, 'tp', 'fn') END"


def confusion_counts(is_alert: str, label: str) -> list[str]:
    """Return the four confusion matrix counts as aliased aggregate expressions."""
    return [
        f"count_if({label} = 0 AND NOT ({is_alert})) AS tn",
        f"count_if({label} = 0 AND ({is_alert})) AS fp",
        f"count_if({label} = 1 AND NOT ({is_alert})) AS fn",
        f"count_if({label} = 1 AND ({is_alert})) AS tp",
    ]


def meets_gates(
    gates: PromotionGates, recall: str = "recall", precision: str = "precision"
) -> str:
    """Check whether recall and precision both pass their promotion gates."""
    return f"({recall} >= {double(gates.min_recall)} AND {precision} >= {double(gates.min_precision)})"
