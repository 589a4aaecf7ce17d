"""A blocked Bloom filter stored as a table, so it need not fit on a single machine.

Each token sets a few bits within one 64-bit word. Building the filter is therefore an aggregation
by word index, and probing it is a join on word index.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.scaling.joins import lookup_join

# Three bytes per token give a false positive rate of about 0.1%.
BITS_PER_TOKEN = 24
_NUM_HASHES = 7
_WORDS_PER_ROW = 1024

_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(bit_hash, {6 * i}) & 63))"
    for i in range(_NUM_HASHES)
)


def build_bloom_filter(tokens: DataFrame, capacity: int) -> DataFrame:
    """Build a Bloom filter sized for `capacity` values of `token`.

    Each output row holds an array of `words` starting at index `first_word`.
    """
    n_words = max(1, capacity * BITS_PER_TOKEN // 64)
    zero_words = tokens.sparkSession.range(n_words).selectExpr(
        "id AS word_no", "0L AS bits"
    )
    return (
        _with_bit_mask(tokens.select("token"), n_words)
        .unionByName(zero_words)
        .groupBy("word_no")
        .agg(F.expr("bit_or(bits) AS bits"))
        .groupBy(F.expr(f"word_no - word_no % {_WORDS_PER_ROW} AS first_word"))
        .agg(F.expr("sort_array(collect_list(struct(word_no, bits))).bits AS words"))
    )


def probe_bloom_filter(tokens: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Replace `token` with `maybe_enrolled`, a membership flag with no false negatives."""
    (n_words,) = bloom_filter.selectExpr("max(first_word + size(words))").first()
    words = bloom_filter.selectExpr("first_word", "posexplode(words)").selectExpr(
        "first_word + pos AS word_no", "col AS word"
    )
    return lookup_join(_with_bit_mask(tokens, n_words), words, ["word_no"]).selectExpr(
        "* EXCEPT (word_no, word, bits)", "word & bits = bits AS maybe_enrolled"
    )


def _with_bit_mask(tokens: DataFrame, n_words: int) -> DataFrame:
    """Replace `token` with its word index (`word_no`) and its bit mask in that word (`bits`)."""
    return tokens.selectExpr(
        "* EXCEPT (token)",
        f"pmod(xxhash64(token), {n_words}) AS word_no",
        "xxhash64('bits', token) AS bit_hash",
    ).selectExpr("* EXCEPT (bit_hash)", f"{_BIT_MASK_SQL} AS bits")
