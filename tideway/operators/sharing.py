"""Deduplicate API calls by finding blocks that are fully covered by another call in the same run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.functions.times import minutes_between, timestamp
from tideway.operators.requests import ARGUMENT_COLUMNS, normalize_arguments
from tideway.patterns.lookup import Lookup
from tideway.patterns.ordered import with_preceding_aggregate
from tideway.patterns.slices import slice_of
from tideway.patterns.staging import checkpoint
from tideway.sources.transport import BLOCK_KEY

LEADER_KEY = [f"leader_{name}" for name in BLOCK_KEY]


def with_leaders(blocks: DataFrame) -> DataFrame:
    """Add ``leader_request_id``, ``leader_block_no`` and ``is_leader`` to identify the call that covers each block.

    A block's leader is the block that ends last among those with the same normalized arguments and an equal
    or earlier start. Ties are broken by earliest start, then by lowest request ID and block number. A leader
    therefore covers its followers' full periods, is its own leader, and is never contained in another leader.

    Blocks with the same start are reduced to one before the shuffle, and the rest are compared by time slice.
    """
    normalized = normalize_arguments(
        blocks.withColumn("_as_typed", F.struct(*blocks.columns))
    )
    keyed = normalized.select("_as_typed.*", F.struct(*ARGUMENT_COLUMNS).alias("_call"))
    start_key = ["_call", "block_begin"]
    end_descending = minutes_between("block_end", timestamp("1970-01-01"))
    candidate = F.min(
        F.struct(end_descending.alias("end"), "block_begin", *BLOCK_KEY)
    ).alias("claim")
    candidates = checkpoint(
        keyed.groupBy(start_key)
        .agg(candidate)
        .withColumn("slice", slice_of("block_begin"))
    )
    with_preceding = with_preceding_aggregate(
        candidates, "earlier", F.min, "claim", keys=["_call"], order="block_begin"
    )
    leader = F.least("claim", "earlier")
    leader_lookup = Lookup(
        with_preceding.select(
            *start_key,
            *(leader[name].alias(alias) for name, alias in zip(BLOCK_KEY, LEADER_KEY)),
        ),
        *start_key,
    )
    is_leader = (F.array(*BLOCK_KEY) == F.array(*LEADER_KEY)).alias("is_leader")
    return leader_lookup.join(keyed, spread_by="request_id").select(
        *blocks.columns, *LEADER_KEY, is_leader
    )
