"""Size thresholds that control how work is distributed. They never affect results.

Each is a regular session config, so it can be set with ``--conf`` or ``spark.conf.set``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session config with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that is broadcast instead of shuffled.
BROADCAST_BYTES = IntSetting("spark.featureloom.broadcastBytes", 48 * 2**20)

# Maximum number of labels, terms or stop words to inline in a query plan.
INLINE_ROWS = IntSetting("spark.featureloom.inlineRows", 2_000)

# Maximum rows per task for a single key or group. Larger groups are split.
ROWS_PER_TASK = IntSetting("spark.featureloom.rowsPerTask", 250_000)

# Maximum row pairs compared per task for a single join key. Keys with more pairs are split.
PAIRS_PER_TASK = IntSetting("spark.featureloom.pairsPerTask", 16_000_000)

# Maximum identical points or sets that a similarity join compares without deduplicating them.
COPIES_PER_GROUP = IntSetting("spark.featureloom.copiesPerGroup", 1_000)

# Maximum candidates per set from one shared member. More frequent members only match in pairs.
PARTNERS_PER_MEMBER = IntSetting("spark.featureloom.partnersPerMember", 1_000)

# Maximum input bytes per micro-batch of a replayed stream.
BATCH_BYTES = IntSetting("spark.featureloom.batchBytes", 64 * 2**30)
