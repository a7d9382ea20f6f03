"""Deterministic pseudorandom assignments based on a hash of a key and a seed.

Unlike ``rand`` or ``randomSplit``, the results are unaffected by row order, partitioning or task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

SEED = 42
TEST_SHARE = 0.2

_MANTISSA_BITS = 53


def uniform_draw(key_col: str, salt: str, seed: int = SEED) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts produce independent values."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), key_col)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def draw_for_split(key_col: str, seed: int = SEED) -> Column:
    return uniform_draw(key_col, "split", seed)


def assign_split(
    key_col: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> Column:
    """Assign approximately ``test_share`` of the keys to 'test' and the rest to 'train'."""
    return when(draw_for_split(key_col, seed) < test_share, "test").otherwise("train")


def assign_bucket(
    key_col: str, num_buckets: int, salt: str, seed: int = SEED
) -> Column:
    """Assign each key to a bucket from 1 to ``num_buckets`` with equal probability."""
    return (uniform_draw(key_col, salt, seed) * num_buckets).cast("int") + 1
