"""60/20/20 train/validation/test split of ratings by the last digit of their timestamp."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLITS = (TRAIN, VALIDATION, TEST)
HOLDOUT_SPLITS = (VALIDATION, TEST)
ALL_SPLITS = "all"

# Buckets below 6 map to train, 6-7 to validation and 8-9 to test.
N_BUCKETS = 10
FIRST_VALIDATION_BUCKET = 6
FIRST_TEST_BUCKET = 8

N_FOLDS = 5


def bucket() -> Column:
    """Return the signed last digit of ``ts``, so negative timestamps always fall in the training split."""
    return (F.col("ts") % N_BUCKETS).cast("int")


def is_train() -> Column:
    """Check whether a rating belongs to the training split."""
    return bucket() < FIRST_VALIDATION_BUCKET


def split_name() -> Column:
    """Return the name of a rating's split."""
    return (
        F.when(is_train(), TRAIN)
        .when(bucket() < FIRST_TEST_BUCKET, VALIDATION)
        .otherwise(TEST)
    )


def fold() -> Column:
    """Return a rating's cross-validation fold. Each fold covers two buckets; negative buckets map to fold 0."""
    return F.floor(F.greatest(bucket(), F.lit(0)) * N_FOLDS / N_BUCKETS).cast("int")
