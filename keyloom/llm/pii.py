"""Detect and redact personally identifiable information (PII) using only built-in Spark expressions.

Email addresses, IPv4 addresses, card numbers and international phone numbers that pass format validation
are always redacted. For ambiguous cases, permissive regexes generate candidates, which may overlap.
Boosted trees score each candidate on its format and context, and a per-kind threshold, calibrated on
held-out labels, selects the ones to redact.
"""

import math
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.boosting import BoostedTrees, fit_boosted_trees
from keyloom.llm.frames import stage, generate_temp_name, sanitize_text, expand_struct
from keyloom.llm.pii_examples import generate_example_texts
from keyloom.llm.spans import find_matches, let, replace_spans, with_previous_max_end
from keyloom.llm.training import bounded_sample, fit_platt


def _digit_count(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]+", ""))


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit, index):
        term = digit.cast("int") * (index % 2 + 1)
        return F.when(term > 9, term - 9).otherwise(term)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return _digit_count(value).between(13, 19) & (checksum % 10 == 0)


class _FormatRule(NamedTuple):
    """A rule whose matches are PII if they pass `is_valid`. Texts that fail the `sign` prefilter are skipped."""

    sign: str
    pattern: str
    is_valid: Callable[[Column], Column]


class _CandidateRule(NamedTuple):
    """A rule whose matches are candidates for scoring. `cue` matches preceding keywords that suggest PII."""

    sign: str
    pattern: str
    cue: str


# Lookbehinds and possessive quantifiers keep matching linear-time and non-recursive on very long character runs.
_FORMAT_RULES = {
    "email": _FormatRule(
        "at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": _FormatRule(
        "digit", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    "card": _FormatRule("digit", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": _FormatRule(
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _digit_count(value).between(9, 15),
    ),
}
CERTAIN_KINDS = tuple(_FORMAT_RULES)

_API_KEY_PREFIX_PATTERN = "AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-"
_CANDIDATE_RULES = {
    "email": _CandidateRule(
        "spelled_out",
        r"(?<![\w.%+-])[\w.%+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        "mail|contact|write",
    ),
    "card": _CandidateRule(
        "digit",
        r"[0-9](?<![\w.-].)(?:[0-9]{12,18}|[0-9]{3}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?!\w)",
        "card|visa|amex|karte|tarjeta",
    ),
    "phone": _CandidateRule(
        "digit",
        r"(?=[+(0-9])(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{1,6}\)?(?:[ ./-]?[0-9]{2,4}){1,4}"
        r"(?<=[0-9 ()./-]{7})(?![./-]?[0-9])",
        r"phone|\btel\b|tel[eé]fon|\bcall\b|mobile|\bfax\b",
    ),
    "id": _CandidateRule(
        "digit",
        r"[A-Z0-9](?<![\w-].)[A-Z]?[0-9][0-9-]{4,16}[0-9A-Z](?![\w-])",
        r"\bssn\b|passport|social security|\bid\b|\bdni\b|ausweis|licen[cs]e n",
    ),
    "account": _CandidateRule(
        "digit",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        "iban|account|bank|konto",
    ),
    "device": _CandidateRule(
        "digit",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}(?![\w:])",
        r"\bmac\b|\bip\b|ipv6|client|login",
    ),
    "birth": _CandidateRule(
        "digit",
        r"[0-9](?<![\w./-].)[0-9]{0,3}[./-][0-9]{1,2}[./-][0-9]{2,4}(?!\w)",
        r"born|birth|\bdob\b|geboren|née? le|nacid[oa]",
    ),
    "address": _CandidateRule(
        "digit",
        r"[0-9](?<![\w.-].)[0-9]{0,4}(?: [A-Z][a-z]++){2,4}",
        "lives? at|address|adresse|dirección|ship to",
    ),
    "secret": _CandidateRule(
        "digit_or_key",
        rf"(?<![\w+/-])(?={_API_KEY_PREFIX_PATTERN}|[A-Za-z_+/-]*+[0-9])[\w+/-]{{8,}}+",
        r"passw|token|secret|bearer|(?:\b|_)key\b",
    ),
}
KINDS = tuple(_FORMAT_RULES | _CANDIDATE_RULES)

# Character classes whose counts in a candidate are used as features.
_CHARACTER_CLASSES = {
    "digits": "0-9",
    "capitals": "A-Z",
    "small": "a-z",
    "spaces": " ",
    "hyphens": "-",
    "dots": ".",
    "colons": ":",
}
_STREET_SUFFIX_PATTERN = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard"
_STRONG_SIGNAL_PATTERN = rf"\A(?:{_API_KEY_PREFIX_PATTERN}|[+(0])|[\[(]at[\])]| dot | (?:{_STREET_SUFFIX_PATTERN})\b"
_NEUTRAL_CUE_PATTERN = r"order|invoice|version|commit|checksum|\bsha|isbn|published|updated|total|page|\bref\b"


class PiiDetector(NamedTuple):
    """A fitted detector. `thresholds` maps each kind to the minimum log-odds at which a candidate is redacted."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_pii_detector(
    labelled_docs: DataFrame,
    min_probability: float = 0.5,
    max_candidates: int = 50_000,
    num_trees: int = 16,
    depth: int = 6,
) -> PiiDetector:
    """Fit a detector on (text, spans) rows, where `spans` lists all PII as (kind, start, end) structs.

    A candidate is positive if it exactly matches a labelled span. At most `max_candidates` are sampled, and a
    quarter of them are held out to calibrate each kind's threshold to `min_probability`. Null texts and span
    arrays are treated as empty. A kind with no positive held-out candidates is never selected.
    """
    texts = labelled_docs.select(sanitize_text(), "spans")
    candidates = texts.select(
        "text", "spans", F.inline(_find_candidate_spans(F.col("text")))
    )
    is_positive = F.exists(
        "spans",
        lambda span: _build_span_key(span)
        == _build_span_key(F.struct("kind", "start", "end")),
    )
    examples = stage(
        candidates.select(
            "kind",
            "features",
            F.coalesce(is_positive, F.lit(False)).cast("double").alias("label"),
            F.xxhash64("text").alias("source"),
        )
    )
    examples = stage(bounded_sample(examples, max_candidates))
    is_held_out = F.pmod("source", F.lit(4)) == 0
    model = fit_boosted_trees(examples.filter(~is_held_out), num_trees, depth)

    scored_rows = (
        examples.filter(is_held_out)
        .select("kind", F.expr(model.log_odds("features")), "label")
        .collect()
    )
    thresholds = {}
    min_log_odds = math.log(min_probability / (1 - min_probability))
    for kind in {row.kind for row in scored_rows if row.label}:
        calibration = fit_platt(
            *np.array([row[1:] for row in scored_rows if row.kind == kind]).T
        )
        if calibration.slope > 0:
            thresholds[kind] = (
                min_log_odds - calibration.intercept
            ) / calibration.slope
    return PiiDetector(model, dict(sorted(thresholds.items())))


@cache
def default_detector(spark: SparkSession) -> PiiDetector:
    """Return a detector fitted on synthetic examples, cached per session."""
    return fit_pii_detector(generate_example_texts(spark))


def find_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add `pii_spans` for each row's `text`: (kind, start, end, certain) structs in `KINDS` order, then by start.

    Offsets are in code points and end-exclusive. `certain` spans are the leftmost matches of each format rule
    that pass validation. They are always kept and may overlap. A selected candidate is dropped only if another
    span contains it; among candidates with identical offsets, one preceded by a cue takes priority. Null or
    empty text has no spans. Rows are processed independently.
    """
    text_col = generate_temp_name()
    candidates_col = generate_temp_name()
    when_clauses = "".join(
        f"WHEN '{kind}' THEN {threshold!r}D "
        for kind, threshold in detector.thresholds.items()
    )
    threshold = f"CASE found.kind {when_clauses}END" if when_clauses else "NULL"
    selected = F.expr(
        f"filter({candidates_col}, found -> {detector.trees.log_odds('found.features')} >= {threshold})"
    )
    sorted_by_cue = F.array_sort(
        selected,
        lambda left, right: (right.features.cue - left.features.cue).cast("int"),
    )
    predicted_spans = F.transform(
        sorted_by_cue, lambda candidate: candidate.dropFields("features")
    )

    def with_kind_rank(span):
        rank = F.array_position(F.lit(list(KINDS)), span["kind"])
        return F.struct(rank.alias("rank"), span.dropFields("reach").alias("span"))

    spans = with_previous_max_end(
        F.concat(_find_certain_spans(F.col(text_col)), predicted_spans)
    )
    spans = F.filter(
        spans, lambda span: span["certain"] | (span["end"] > span["reach"])
    )
    prepared_docs = expand_struct(docs, F.struct(sanitize_text().alias(text_col)))
    prepared_docs = prepared_docs.withColumn(
        candidates_col, _find_candidate_spans(F.col(text_col))
    )
    sorted_spans = F.sort_array(F.transform(spans, with_kind_rank))["span"]
    return expand_struct(prepared_docs, F.struct(sorted_spans.alias("pii_spans"))).drop(
        text_col, candidates_col
    )


def redact_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Run `find_pii` and replace each span in `text` with a placeholder such as `[EMAIL]`.

    Overlapping spans share one placeholder. Text without spans is unchanged, and null text stays null.
    """

    def build_placeholder(span):
        return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

    spans = F.col("pii_spans")
    redacted = F.when(
        F.size(spans) > 0, replace_spans(sanitize_text(), spans, build_placeholder)
    ).otherwise(F.col("text"))
    return find_pii(docs, detector).withColumn("text", redacted)


def _build_span_key(span: Column) -> Column:
    return F.concat_ws(":", span["kind"], span["start"], span["end"])


def _build_span(kind: Column, match: Column, certain: bool) -> Column:
    return F.struct(
        kind.alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        F.lit(certain).alias("certain"),
    )


def _search_patterns(
    text: Column,
    rules: dict[str, _FormatRule | _CandidateRule],
    build_spans: Callable[[Column, Column], Column],
) -> Column:
    """Apply `build_spans` to each kind's matches and flatten. Cheap prefilters skip most regexes for most texts."""

    def search(prefilters):
        active_kinds = F.filter(
            F.lit(list(rules)),
            lambda kind: prefilters[_lookup_rule_field(rules, "sign", kind)],
        )
        spans_by_kind = F.transform(
            active_kinds,
            lambda kind: build_spans(
                kind, find_matches(text, _lookup_rule_field(rules, "pattern", kind))
            ),
        )
        return F.flatten(spans_by_kind)

    def search_with_prefilters(has_digit):
        return let(
            F.create_map(
                F.lit("digit"),
                has_digit,
                F.lit("digit_or_key"),
                has_digit | text.contains("AKIA"),
                F.lit("at_sign"),
                text.contains("@"),
                F.lit("spelled_out"),
                text.contains("[at]") | text.contains("(at)") | text.contains(" dot "),
            ),
            search,
        )

    return let(text.rlike("[0-9]"), search_with_prefilters)


def _lookup_rule_field(
    rules: dict[str, _FormatRule | _CandidateRule], field: str, kind: Column
) -> Column:
    return F.map_from_arrays(
        F.lit(list(rules)), F.lit([getattr(rule, field) for rule in rules.values()])
    )[kind]


def _find_certain_spans(text: Column) -> Column:
    def build_valid_spans(kind, matches):
        def is_valid_match(match):
            return F.coalesce(
                *(
                    F.when(kind == name, rule.is_valid(match["value"]))
                    for name, rule in _FORMAT_RULES.items()
                )
            )

        return F.transform(
            F.filter(matches, is_valid_match),
            lambda match: _build_span(kind, match, certain=True),
        )

    return _search_patterns(text, _FORMAT_RULES, build_valid_spans)


def _find_candidate_spans(text: Column) -> Column:
    """Return the spans matched by any candidate rule, each with its `features`."""

    def build_candidate_spans(kind, matches):
        return F.transform(
            matches,
            lambda match: _build_span(kind, match, certain=False).withField(
                "features", _extract_features(kind, match)
            ),
        )

    return _search_patterns(text, _CANDIDATE_RULES, build_candidate_spans)


def _extract_features(kind: Column, match: Column) -> Column:
    value = match["value"]
    left_context = F.lower(match["before"])
    features = {
        "kind": F.array_position(F.lit(list(_CANDIDATE_RULES)), kind),
        "length": F.length(value),
        **{
            name: F.length(F.regexp_replace(value, f"[^{characters}]+", ""))
            for name, characters in _CHARACTER_CLASSES.items()
        },
        "first_group": F.length(F.regexp_extract(value, r"\A\p{Alnum}*", 0)),
        "card_checksum": _is_card_number(value),
        "telling_form": value.rlike(_STRONG_SIGNAL_PATTERN),
        "cue": F.rlike(left_context, _lookup_rule_field(_CANDIDATE_RULES, "cue", kind)),
        "neutral_cue": left_context.rlike(_NEUTRAL_CUE_PATTERN),
        "assigned": left_context.rlike(r"""[=:] ?["']?\z"""),
        "runs_on": match["after"].rlike(r"\A[./:@-]\w"),
    }
    return F.struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )
