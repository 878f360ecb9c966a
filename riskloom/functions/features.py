"""The model's 21 features: their names, order and derivation from an enriched payment."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Merchant categories and terminal types. Order matters: the model encodes each value as its index.
MERCHANT_CATEGORIES = (
    "retail",
    "food",
    "travel",
    "entertainment",
    "online",
    "atm",
    "utility",
    "healthcare",
    "other",
)
POS_TYPES = ("chip", "swipe", "contactless", "online")

# Input features, in the order the model expects.
PAYMENT_FEATURES = (
    "amount",
    "hour_of_day",
    "day_of_week",
    "merchant_category_encoded",
    "pos_type_encoded",
)
VELOCITY_FEATURES = (
    "tx_count_1m",
    "tx_count_5m",
    "tx_count_1h",
    "tx_count_24h",
    "amount_sum_1h",
    "amount_avg_1h",
    "amount_max_1h",
    "amount_sum_24h",
    "distinct_merchants_1h",
    "distinct_countries_1h",
)
PROFILE_FEATURES = (
    "card_risk_score",
    "merchant_fraud_rate_30d",
    "merchant_avg_amount",
    "card_avg_spend_30d",
)
RATIO_FEATURES = ("amount_vs_avg_ratio", "amount_vs_merchant_ratio")
FEATURES = PAYMENT_FEATURES + VELOCITY_FEATURES + PROFILE_FEATURES + RATIO_FEATURES

CATEGORICAL_FEATURES = ("day_of_week", "merchant_category_encoded", "pos_type_encoded")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)
INTEGER_FEATURES = (
    "hour_of_day",
    *CATEGORICAL_FEATURES,
    *(name for name in VELOCITY_FEATURES if not name.startswith("amount")),
)

FRAUD_THRESHOLD = 0.5


def encode(category: Column, vocabulary: Sequence[str], fallback: str) -> Column:
    """Encode a category as its zero-based vocabulary index. Unknown values get the index of `fallback`."""
    position = F.array_position(F.lit(list(vocabulary)), category)
    return F.when(position > 0, position - 1).otherwise(vocabulary.index(fallback))


def amount_ratio(average_col: str) -> Column:
    """Divide the amount by a profile average. An average of 0, the default for a missing profile, is treated as 1."""
    return F.col("amount") / F.when(F.col(average_col) == 0, 1.0).otherwise(
        F.col(average_col)
    )


def model_features(hour: Column, weekday: Column) -> list[Column]:
    """Build the 21 feature columns as doubles from a payment enriched with velocity and profile columns."""
    derived_features = {
        "hour_of_day": hour,
        "day_of_week": weekday,
        "merchant_category_encoded": encode(
            F.col("merchant_category"), MERCHANT_CATEGORIES, "other"
        ),
        "pos_type_encoded": encode(F.col("pos_type"), POS_TYPES, "chip"),
        "amount_vs_avg_ratio": amount_ratio("card_avg_spend_30d"),
        "amount_vs_merchant_ratio": amount_ratio("merchant_avg_amount"),
    }
    return [
        derived_features.get(name, F.col(name)).cast("double").alias(name)
        for name in FEATURES
    ]


def feature_vector(element_type: str = "float") -> Column:
    """Assemble the 21 feature columns into an array. Defaults to float because the trees compare 32-bit floats."""
    return F.array(*FEATURES).cast(f"array<{element_type}>")
