"""An exact similarity self-join for edit distances up to two, without comparing all pairs.

Two texts are compared only if they share a signature, which all texts within that distance do:

* Segment signatures. Two edits leave one of the shorter text's three segments intact, at nearly
  the same position in the longer text (Li et al., "Pass-Join", VLDB 2011). This needs about a
  dozen signatures regardless of text length.
* Deletion signatures. Deleting at most two characters from each text makes them equal (Bocek
  et al., "Fast Similarity Search in Large Dictionaries", 2007). This needs many more signatures
  but yields few false positives. It is used for short texts in hot blocks, where too many
  texts share a segment, such as a common given name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
    xxhash64,
)

from caremart.operators.joins import existence_flag, lookup, tiled_join
from caremart.sources.scratch import Scratch

MAX_EDITS = 2
SHORT_TEXT_LENGTH = 40

# A block is hot if its texts share each segment with this many others, on average.
HOT_SEGMENT_THRESHOLD = 100

_NUM_SEGMENTS = MAX_EDITS + 1

# Each segment is (segment index, how much shorter the indexed text is, position shift).
# Edits before an intact segment account for its shift; edits after it account for the
# remaining length difference.
_INDEX_SEGMENTS = [(segment_index, 0, 0) for segment_index in range(_NUM_SEGMENTS)]
_PROBE_SEGMENTS = [
    (segment_index, length_diff, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment_index in range(_NUM_SEGMENTS)
    for shift in range(-segment_index, segment_index + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment_index
]


def find_similar_text_pairs(
    texts: DataFrame, scratch: Scratch, hot_threshold: int = HOT_SEGMENT_THRESHOLD
) -> DataFrame:
    """Find pairs at edit distance 1 or 2 within each block of distinct (`block`, `text`) rows.

    Each pair is returned once, as (`block`, `text_a`, `text_b`, `distance`).
    """
    segment_frequency = col("count")
    hot_blocks = scratch.keep(
        _segment_signatures(texts, _INDEX_SEGMENTS)
        .groupBy("block", "signature")
        .count()
        .groupBy("block")
        .agg(
            (F.sum(F.pow(segment_frequency, 2)) / F.sum(segment_frequency)).alias(
                "sharers"
            )
        )
        .filter(col("sharers") >= hot_threshold)
    )
    if hot_blocks.isEmpty():
        return _match_by_segments(texts).distinct()

    flagged_texts = lookup(texts, existence_flag(hot_blocks, "block", "crowded"))
    is_hot = col("crowded").isNotNull()
    length = F.length("text")
    # The two length ranges overlap by MAX_EDITS, so every matching pair falls within one of them.
    signatures = _deletion_signatures(
        flagged_texts.filter(is_hot & (length <= SHORT_TEXT_LENGTH + MAX_EDITS))
    )
    other_texts = flagged_texts.filter(~is_hot | (length > SHORT_TEXT_LENGTH))
    return (
        _match_by_signature(signatures, signatures)
        .union(_match_by_segments(other_texts))
        .distinct()
    )


def _match_by_segments(texts: DataFrame) -> DataFrame:
    return _match_by_signature(
        _segment_signatures(texts, _INDEX_SEGMENTS),
        _segment_signatures(texts, _PROBE_SEGMENTS),
    )


def _match_by_signature(shorter: DataFrame, longer: DataFrame) -> DataFrame:
    """Join texts on signature and keep pairs with an edit distance from 1 to `MAX_EDITS`."""
    length_a = F.length("text_a")
    length_b = F.length("text_b")
    is_ordered = (length_a < length_b) | (
        (length_a == length_b) & (col("text_a") < col("text_b"))
    )
    is_candidate = is_ordered & (col("block") == col("block_b"))
    distance = when(is_candidate, levenshtein("text_a", "text_b", MAX_EDITS))
    # The signature already includes the block, and a single numeric join key sorts fastest.
    pairs = tiled_join(
        shorter.toDF("block", "text_a", "signature"),
        longer.toDF("block_b", "text_b", "signature"),
        "signature",
    )
    scored_pairs = pairs.select("block", "text_a", "text_b", distance.alias("distance"))
    return scored_pairs.filter(col("distance") > 0)


def _segment_signatures(
    texts: DataFrame, segments: list[tuple[int, int, int]]
) -> DataFrame:
    def build_signature_sql(segment_index: int, length_diff: int, shift: int) -> str:
        length = f"(size - {length_diff})"
        start, end = (
            f"({length} * {boundary} div {_NUM_SEGMENTS})"
            for boundary in (segment_index, segment_index + 1)
        )
        segment = f"substr(text, {start} + {shift + 1}, {end} - {start})"
        return f"xxhash64(block, {length}, {segment_index}, {segment})"

    signatures = ", ".join(build_signature_sql(*segment) for segment in segments)
    return texts.withColumn("size", F.length("text")).selectExpr(
        "block", "text", f"explode(array({signatures})) AS signature"
    )


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Generate a signature per pair of deleted positions, either of which may be past the end."""
    text = col("text")
    length = F.length("text")
    one = lit(1)
    first_pos = col("first")
    second_pos = col("second")
    variant = concat(
        substr(text, one, first_pos - 1),
        substr(text, first_pos + 1, second_pos - first_pos - 1),
        substr(text, second_pos + 1),
    )
    return (
        texts.withColumn("first", explode(sequence(one, length + 1)))
        .withColumn("second", explode(sequence(first_pos + 1, length + 2)))
        .select("block", "text", xxhash64("block", variant).alias("signature"))
    )
