"""String similarity scores from 0 to 100, as Spark column expressions.

Names are first normalised: lower case, every character that is not a
letter, digit or underscore becomes a space, and outer spaces are trimmed
(inner runs of spaces are kept as they are). Three scores follow:

* ``ratio``: ``round_half_even(200 * L / (len a + len b))`` where ``L`` is the
  length of the longest common subsequence (0 when both are empty);
* ``partial``: the best ratio of the shorter name against every substring of
  the longer one of the same length;
* ``token_sort``: the ratio of the names' space-separated tokens, sorted and
  joined by one space.

The longest common subsequence is computed with the bit-parallel method of
Allison and Dix (1986) / Hyyro (2004): one 64-bit word holds a state bit per
character of the shorter string, and each character of the other string
updates it with an add, a subtract and two bit operations. Names longer than
``BIT_PARALLEL_LIMIT`` characters use the classic dynamic programme instead.
Everything stays inside Spark's expression engine (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The state word must hold m bits plus one carry bit without overflowing a signed long.
BIT_PARALLEL_LIMIT = 62


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bit(position: Column) -> Column:
    """The long with only bit ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def normalise_name(c: Column | str) -> Column:
    """Lower case, non-word characters to spaces, outer spaces trimmed."""
    spaced = F.regexp_replace(F.lower(_col(c)), r"[^\p{L}\p{N}_]", " ")
    return F.trim(spaced)


def sorted_tokens(normalised: Column | str) -> Column:
    """Space-separated tokens sorted and joined by one space."""
    tokens = F.filter(F.split(_col(normalised), " "), lambda t: t != "")
    return F.array_join(F.array_sort(tokens), " ")


def chars(text: Column | str) -> Column:
    """The characters of a string as an array (empty for an empty string)."""
    t = _col(text)
    return F.when(F.length(t) > 0, F.split(t, "")).otherwise(F.array().cast("array<string>"))


def match_masks(text: Column | str) -> Column:
    """``map<char, long>``: for each distinct character, the bit mask of its positions.

    Only defined for strings of at most ``BIT_PARALLEL_LIMIT`` characters.
    """
    cs = chars(text)
    distinct = F.array_distinct(cs)
    masks = F.transform(
        distinct,
        lambda ch: F.aggregate(
            F.sequence(F.lit(0), F.size(cs) - 1),
            F.lit(0).cast("long"),
            lambda acc, i: acc.bitwiseOR(F.when(F.get(cs, i) == ch, _bit(i)).otherwise(F.lit(0).cast("long"))),
        ),
    )
    return F.when(
        (F.size(cs) > 0) & (F.size(cs) <= BIT_PARALLEL_LIMIT), F.map_from_arrays(distinct, masks)
    )


def lcs_bit_parallel(masks: Column, m: Column, other_chars: Column) -> Column:
    """LCS length of a string (given by its ``masks`` and length ``m``) and ``other_chars``."""
    full = _bit(m) - F.lit(1).cast("long")

    def step(v: Column, ch: Column) -> Column:
        u = v.bitwiseAND(F.coalesce(F.try_element_at(masks, ch), F.lit(0).cast("long")))
        return (v + u).bitwiseOR(v - u).bitwiseAND(full)

    final = F.aggregate(other_chars, full, step)
    return (m - F.bit_count(final)).cast("int")


def lcs_dynamic(a_chars: Column, b_chars: Column) -> Column:
    """LCS length by the row-by-row dynamic programme (any length, slower)."""
    m = F.size(a_chars)
    first_row = F.array_repeat(F.lit(0), m + 1)

    def next_row(prev: Column, ch: Column) -> Column:
        def cell(row: Column, i: Column) -> Column:
            value = F.when(F.get(a_chars, i - 1) == ch, F.get(prev, i - 1) + 1).otherwise(
                F.greatest(F.get(prev, i), F.get(row, i - 1))
            )
            return F.concat(row, F.array(value))

        return F.aggregate(F.sequence(F.lit(1), F.greatest(m, F.lit(1))), F.array(F.lit(0)), cell)

    last = F.aggregate(b_chars, first_row, next_row)
    return F.when(m == 0, F.lit(0)).otherwise(F.get(last, m)).cast("int")


def lcs(a_masks: Column, a_chars: Column, b_chars: Column) -> Column:
    """LCS length, bit-parallel when ``a`` fits in one word."""
    m = F.size(a_chars)
    return (
        F.when(m == 0, F.lit(0))
        .when(a_masks.isNotNull(), lcs_bit_parallel(a_masks, m, b_chars))
        .otherwise(lcs_dynamic(a_chars, b_chars))
    )


def ratio_of(common: Column, len_a: Column, len_b: Column) -> Column:
    """``round_half_even(200 * common / (len_a + len_b))``, 0 when both are empty."""
    total = len_a + len_b
    return F.when(total == 0, F.lit(0)).otherwise(F.bround(F.lit(200.0) * common / total, 0)).cast("int")


def profile(normalised: Column | str) -> Column:
    """Precomputed pieces of one normalised name, so pair scoring does not redo them.

    ``struct(chars, masks, tchars, tmasks)``: characters and match masks of the
    name and of its sorted-token form.
    """
    n = _col(normalised)
    st = sorted_tokens(n)
    return F.struct(
        chars(n).alias("chars"),
        match_masks(n).alias("masks"),
        chars(st).alias("tchars"),
        match_masks(st).alias("tmasks"),
    )


def score_pairs(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Add ``ratio``, ``partial`` and ``token_sort`` for the profiles in columns ``a`` and ``b``.

    The work is staged in projections (shorter side first, then the LCS
    lengths, then the scores) so that each piece is evaluated once per row.
    """
    keep = [c for c in pairs.columns]
    pa, pb = F.col(a), F.col(b)
    a_short = F.size(pa["chars"]) <= F.size(pb["chars"])
    ta_short = F.size(pa["tchars"]) <= F.size(pb["tchars"])
    sides = pairs.select(
        *keep,
        F.when(a_short, pa["chars"]).otherwise(pb["chars"]).alias("__s"),
        F.when(a_short, pa["masks"]).otherwise(pb["masks"]).alias("__sm"),
        F.when(a_short, pb["chars"]).otherwise(pa["chars"]).alias("__t"),
        F.when(ta_short, pa["tchars"]).otherwise(pb["tchars"]).alias("__ts"),
        F.when(ta_short, pa["tmasks"]).otherwise(pb["tmasks"]).alias("__tsm"),
        F.when(ta_short, pb["tchars"]).otherwise(pa["tchars"]).alias("__tt"),
    )
    s, sm, t = F.col("__s"), F.col("__sm"), F.col("__t")
    ls, lt = F.size(s), F.size(t)
    best_window = F.aggregate(
        F.sequence(F.lit(1), F.greatest(lt - ls + 1, F.lit(1))),
        F.lit(0),
        lambda best, j: F.greatest(best, lcs(sm, s, F.slice(t, j, ls))),
    )
    common = sides.select(
        *keep,
        F.size("__s").alias("__ls"),
        F.size("__t").alias("__lt"),
        F.size("__ts").alias("__lts"),
        F.size("__tt").alias("__ltt"),
        lcs(sm, s, t).alias("__whole"),
        F.when(ls < lt, best_window).alias("__window"),
        lcs(F.col("__tsm"), F.col("__ts"), F.col("__tt")).alias("__token"),
    )
    ratio = ratio_of(F.col("__whole"), F.col("__ls"), F.col("__lt"))
    partial = (
        F.when(F.col("__ls") == 0, F.lit(0))
        .when(F.col("__ls") == F.col("__lt"), ratio)
        .otherwise(ratio_of(F.col("__window"), F.col("__ls"), F.col("__ls")))
    )
    return common.select(
        *keep,
        ratio.alias("ratio"),
        partial.alias("partial"),
        ratio_of(F.col("__token"), F.col("__lts"), F.col("__ltt")).alias("token_sort"),
    )


def placed_bigrams(text_chars: Column) -> Column:
    """The two characters at every place of a character array but the last; equal ones are repeated."""
    pairs = F.zip_with(text_chars, F.slice(text_chars, 2, F.greatest(F.size(text_chars), F.lit(1))), lambda a, b: F.concat(a, b))
    return F.filter(pairs, lambda g: g.isNotNull())
