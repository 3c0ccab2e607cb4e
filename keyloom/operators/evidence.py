"""Record-linkage features, drawn from both stores, for deciding whether two keys have the same owner."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.numbers import null_to_zero
from keyloom.functions.text import is_blank
from keyloom.model import LABELS
from keyloom.operators.links import member_pairs
from keyloom.operators.ordering import with_position
from keyloom.operators.skew import lookup_join, many_to_many_join
from keyloom.sources.scratch import materialize, create_literal_df

# Fields that carry the same information about an owner are grouped into one kind and weighted together.
FIELDS_BY_KIND = {
    "idcard": ("idcard",),
    "name": ("name",),
    "bankcard": ("bankcard",),
    "vehicle": ("platenum", "vin"),
    "account": (
        "qq",
        "wx",
        "weibo",
        "email",
        "jd",
        "alipay",
        "taobao",
        "webaccount",
        "appaccount",
    ),
    "sim": ("imsi",),
    "handset": ("imei",),
    "home": ("address", "telephone"),
    "work": ("company", "salary", "asset"),
    "birth": ("birth", "age"),
    "gender": ("gender",),
}

# Kinds that are tied to one person. Handsets change owners, and homes and employers are shared.
PERSONAL_KINDS = ("idcard", "name", "bankcard", "vehicle", "account", "sim")

# Comparison levels per kind: a rare value matches (rare); one does, but the overlap is a tiny fraction of the larger
# key's values (diluted); only common values match (common); or both keys have values and none match (differs).
_COMPARISON_LEVELS = ("rare", "diluted", "common", "differs")
_DILUTED_SHARE = 0.01

# Pair-level features: imbalanced sizes, low overlap relative to the larger key, or matches only on very
# frequent values. A gateway, which reports other lines' values, triggers the first three features.
_PAIR_FEATURE_EXPRS = {
    "uneven": "larger >= 8 * smaller AND smaller > 0",
    "very_uneven": "larger >= 64 * smaller AND smaller > 0",
    "small_overlap": "16 * overlap < larger",
    "only_placeholders": "fewest_holders > 1000",
}
FEATURES = (
    *(f"{kind}_{level}" for level in _COMPARISON_LEVELS for kind in FIELDS_BY_KIND),
    *_PAIR_FEATURE_EXPRS,
)

# Assumed maximum number of phone lines per owner. A value is rare if at most this many keys have it.
MAX_PHONE_LINES = 20

_PAIR_COLUMNS = ["key_a", "key_b"]


@dataclass(frozen=True)
class Facts:
    """Facts (field-value pairs) shared between keys, with per-key statistics.

    `shared` has (key, fact, kind, holders, is_rare) for facts held by multiple keys, and `keys` has
    (key, size, kinds) for every key. `kind` and `kinds` are bitmasks over `FIELDS_BY_KIND`.
    """

    shared: DataFrame
    keys: DataFrame


def extract_facts(
    index: DataFrame, cells: DataFrame, max_lines: int = MAX_PHONE_LINES
) -> Facts:
    """Extract each key's current and historical values from both stores, ignoring case and all whitespace."""
    field_masks = [
        (field, 1 << i)
        for i, fields in enumerate(FIELDS_BY_KIND.values())
        for field in fields
    ]
    lookup_rows = [(LABELS.get(field), field, kind) for field, kind in field_masks]
    field_lookup = F.broadcast(
        create_literal_df(
            index.sparkSession,
            lookup_rows,
            "attriname string, qualifier string, kind int",
        )
    )
    index_values = index.join(field_lookup, "attriname").select(
        "phonenum", "qualifier", "kind", "attrivalue"
    )
    cell_values = cells.join(field_lookup, "qualifier").select(
        "row_key", "qualifier", "kind", "value"
    )
    normalized = F.lower(F.regexp_replace("value", r"[\x00-\x20\p{Z}]+", ""))
    cleaned = (
        cell_values.union(index_values)
        .withColumn("value", normalized)
        .filter(~is_blank(F.col("value")))
    )
    # Use a 64-bit hash to avoid shuffling long strings. A rare collision only adds noise to the model.
    facts = materialize(
        cleaned.select(
            F.col("row_key").alias("key"),
            F.xxhash64("qualifier", "value").alias("fact"),
            "kind",
        ).distinct()
    )
    holder_counts = (
        facts.groupBy("fact")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    fact_stats = holder_counts.withColumn("is_rare", F.col("holders") <= max_lines)
    key_stats = facts.groupBy("key").agg(
        F.count("*").alias("size"), F.bit_or("kind").alias("kinds")
    )
    return Facts(
        materialize(lookup_join(facts, fact_stats, ["fact"])), materialize(key_stats)
    )


def generate_candidate_pairs(facts: Facts) -> DataFrame:
    """Return distinct (key_a, key_b) candidates for scoring, blocking on shared personal values.

    A rare value generates all pairs of its holders. A common value pairs each holder only with the next
    in key order, so its pair count grows linearly.
    """
    personal_mask = sum(
        1 << i for i, kind in enumerate(FIELDS_BY_KIND) if kind in PERSONAL_KINDS
    )
    personal_facts = facts.shared.filter(F.col("kind").bitwiseAND(personal_mask) != 0)
    rare_blocks = (
        personal_facts.filter("is_rare")
        .groupBy("fact")
        .agg(F.sort_array(F.collect_list("key")).alias("members"))
    )

    ranked = with_position(
        personal_facts.filter("NOT is_rare").select("fact", "key"), ["fact", "key"]
    )
    next_keys = ranked.select(
        "fact", F.col("key").alias("key_b"), (F.col("position") - 1).alias("position")
    )
    adjacent_pairs = ranked.withColumnRenamed("key", "key_a").join(
        next_keys, ["fact", "position"]
    )
    return (
        member_pairs(rare_blocks, *_PAIR_COLUMNS)
        .select(*_PAIR_COLUMNS)
        .union(adjacent_pairs.select(*_PAIR_COLUMNS))
        .distinct()
    )


def with_pair_features(pairs: DataFrame, facts: Facts) -> DataFrame:
    """Add `evidence`, a bitmask over `FEATURES`, to rows with distinct (key_a, key_b).

    The bitmask is symmetric in the two keys, and is zero for keys missing from the stores.
    """
    enriched = pairs
    for side in "ab":
        key_stats = facts.keys.toDF(f"key_{side}", f"size_{side}", f"kinds_{side}")
        enriched = lookup_join(
            enriched, key_stats, [f"key_{side}"], "left", costly=True
        )
    # Probe from the key with fewer facts, so the cost of a pair with a gateway is bounded by the other key.
    a_is_smaller = null_to_zero("size_a") <= null_to_zero("size_b")
    enriched = materialize(
        enriched.select(
            *pairs.columns,
            F.when(a_is_smaller, F.col("key_a")).otherwise(F.col("key_b")).alias("key"),
            F.when(a_is_smaller, F.col("key_b"))
            .otherwise(F.col("key_a"))
            .alias("other"),
            null_to_zero(F.col("kinds_a").bitwiseAND(F.col("kinds_b"))).alias(
                "comparable"
            ),
            F.least(null_to_zero("size_a"), null_to_zero("size_b")).alias("smaller"),
            F.greatest("size_a", "size_b").alias("larger"),
        )
    )
    probes = many_to_many_join(
        enriched.select(*_PAIR_COLUMNS, "key", "other"), facts.shared, ["key"]
    )
    other_facts = facts.shared.select(F.col("key").alias("other"), "fact")
    matches = (
        lookup_join(probes, other_facts, ["other", "fact"], "left_semi", costly=True)
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.bit_or(F.when(F.col("is_rare"), F.col("kind"))).alias("rare"),
            F.bit_or("kind").alias("any"),
            F.count("*").alias("overlap"),
            F.min("holders").alias("fewest_holders"),
        )
    )
    rare_mask = null_to_zero("rare").cast("bigint")
    shared_mask = null_to_zero("any").cast("bigint")
    diluted_mask = F.when(
        F.col("overlap") < _DILUTED_SHARE * F.col("larger"), rare_mask
    ).otherwise(0)
    level_masks = [
        rare_mask - diluted_mask,
        diluted_mask,
        shared_mask - rare_mask,
        F.col("comparable") - shared_mask,
    ]
    bits = sum(
        F.shiftleft(mask, i * len(FIELDS_BY_KIND)) for i, mask in enumerate(level_masks)
    )
    bits += sum(
        F.when(F.expr(condition), 1 << FEATURES.index(name)).otherwise(0)
        for name, condition in _PAIR_FEATURE_EXPRS.items()
    )
    return enriched.join(matches, _PAIR_COLUMNS, "left").select(
        *pairs.columns, bits.alias("evidence")
    )


def evidence_to_array(evidence: Column | str) -> Column:
    """Expand the bitmask from `with_pair_features` into an array with 0.0 or 1.0 for each of `FEATURES`."""
    bit_positions = F.sequence(F.lit(0), F.lit(len(FEATURES) - 1))
    return F.transform(
        bit_positions, lambda position: F.getbit(evidence, position).cast("double")
    )
