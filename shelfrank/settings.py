"""Defaults that affect results, and size limits that only affect how work is partitioned."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

# Evaluation protocol: the minimum review count for test customers, the candidate pool size per
# method, and the number of recommendations shown to a customer.
MIN_REVIEWS = 5
POOL_SIZE = 100
LIST_LENGTH = 10

# The skin types that the review form offers.
SKIN_TYPES = ("combination", "dry", "normal", "oily")


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters of the implicit-feedback matrix factorization model."""

    rank: int = 32
    iterations: int = 10
    reg_param: float = 0.1
    alpha: float = 10.0
    seed: int = 42

    def __post_init__(self):
        if min(self.rank, self.iterations, self.reg_param) <= 0 or self.alpha < 0:
            raise ValueError(
                f"rank, iterations and reg_param must be > 0, and alpha >= 0: {self}"
            )


@dataclass(frozen=True)
class ListSettings:
    """Recommendation list sizes: keep the top `length` unseen of `pool_size` candidate products."""

    pool_size: int = POOL_SIZE
    length: int = LIST_LENGTH

    def __post_init__(self):
        if min(self.pool_size, self.length) <= 0:
            raise ValueError(f"pool_size and length must be > 0: {self}")


@dataclass(frozen=True)
class Limit:
    """A size threshold above which work is split further. The Spark config `name` overrides it."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum rows per key in a single task.
MAX_GROUP_ROWS = Limit("spark.shelfrank.maxGroupRows", 100_000)
# Maximum rows that one task should sort or aggregate. Larger inputs use more tasks.
MAX_TASK_ROWS = Limit("spark.shelfrank.maxTaskRows", 500_000)
# Maximum hot keys to broadcast. Above this, Spark splits the skewed joins that route their rows.
MAX_BROADCAST_KEYS = Limit("spark.shelfrank.maxBroadcastKeys", 100_000)
# Maximum rows per bucket of a stored table. Looking up a key reads its entire bucket.
MAX_BUCKET_ROWS = Limit("spark.shelfrank.maxBucketRows", 1_000_000)
# Maximum 64-bit words in a join's broadcast Bloom filter. As the filter saturates, more false
# positives reach the shuffle.
MAX_BLOOM_FILTER_WORDS = Limit("spark.shelfrank.maxSieveWords", 500_000)
# Maximum vectors to broadcast or hold in one task: 13 MB at rank 32.
MAX_BLOCK_VECTORS = Limit("spark.shelfrank.maxBlockVectors", 50_000)
# Maximum products per chunk of a customer's basket when counting co-occurrences.
MAX_BASKET_PRODUCTS = Limit("spark.shelfrank.maxBasketProducts", 1_000)
# Maximum product pairs to broadcast so that tasks count only those pairs: 32 MB.
MAX_BROADCAST_PAIRS = Limit("spark.shelfrank.maxBroadcastPairs", 4_000_000)
