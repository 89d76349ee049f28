"""Probabilistic record linkage: match records of the same person using weights learnt from the data.

The model follows Fellegi and Sunter, "A Theory for Record Linkage" (1969). Each field contributes
log(m / u), where m and u are the probabilities of its agreement level among matches and non-matches.
m is estimated from keys present in both source and target, and u from value frequencies in the
target. Keys are used only for this estimation and are not evidence of a match.

The model assumes that fields are independent, which does not hold for address, phone and email
because a household shares them. Only the strongest agreement among such fields counts, so that
members of the same household are not merged.

No candidate pairs are generated. The weights determine which combinations of agreeing fields are
sufficient, and records in the same block of such a combination are linked to one representative. The
connected components equal those from scoring all pairs, at a cost linear in the number of records.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise, product
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    lpad,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from lakesync.functions.columns import (
    column,
    get_fields,
    quote_identifier,
    quote_identifiers,
)
from lakesync.functions.comparison import row_hash
from lakesync.operators.graph import connected_components, edges_by_shared_value
from lakesync.operators.joins import union_all
from lakesync.operators.keys import group_by_columns, drop_null_keys
from lakesync.operators.skew import find_hot_keys, join_lookup
from lakesync.sources.scratch import materialize

# Maps each column to its normalised forms, one per comparison level, from strictest to loosest.
# Two values agree at a level if they are equal in that form and in all looser ones.
# A value whose loosest form is null or empty never matches.
Forms = Mapping[str, Sequence[Column]]

# Additive smoothing for every count, so an unobserved agreement level does not get an infinite weight.
_SMOOTHING = 0.5


@dataclass(frozen=True)
class MatchModel:
    """Prior log odds that two random records match, and the match weights for each field.

    A field has one weight per comparison level, applied when that is the strictest level at which
    two records agree, plus a final weight for disagreement. Among ``household`` fields, all negative
    weights apply, but only the largest positive one.
    """

    prior: float
    weights: Mapping[str, Sequence[float]]
    household: Collection[str] = ()

    def log_odds(self, levels: Sequence[int]) -> float:
        """Return the log odds of a match, given each field's agreement level."""
        weights = {
            name: self.weights[name][level] for name, level in zip(self.weights, levels)
        }
        household_weights = [
            weight
            for name, weight in weights.items()
            if name in self.household and weight > 0
        ]
        return (
            self.prior
            + sum(weights.values())
            - sum(household_weights)
            + max(household_weights, default=0)
        )

    def sufficient_agreements(self, threshold: float) -> list[dict[str, int]]:
        """Return the minimal agreement patterns (field to level) whose match probability reaches ``threshold``."""
        min_log_odds = log(threshold / (1 - threshold))
        patterns = product(*(range(len(weights)) for weights in self.weights.values()))
        sufficient = {
            levels for levels in patterns if self.log_odds(levels) >= min_log_odds
        }
        minimal = [
            levels
            for levels in sorted(sufficient)
            if not any(
                (*levels[:i], level + 1, *levels[i + 1 :]) in sufficient
                for i, level in enumerate(levels)
            )
        ]
        agreements = [
            {
                name: level
                for name, level in zip(self.weights, levels)
                if level < len(self.weights[name]) - 1
            }
            for levels in minimal
        ]
        return [agreement for agreement in agreements if agreement]

    def probability(self, other_struct: str) -> Column:
        """Return the match probability between a record and the one in column ``other_struct``."""
        terms = [f"{self.prior!r}D"]
        household_terms = ["0"]
        for name, (*agree_weights, disagree_weight) in self.weights.items():
            cases = [
                f"WHEN {_agreement_expr(name, level, other_struct)} THEN {weight!r}D"
                for level, weight in enumerate(agree_weights)
            ]
            weight = f"CASE {' '.join(cases)} ELSE {disagree_weight!r}D END"
            terms.append(f"least({weight}, 0)" if name in self.household else weight)
            household_terms += [weight] if name in self.household else []
        return expr(
            f"1 / (1 + exp(-({' + '.join(terms)} + array_max(array({', '.join(household_terms)})))))"
        )


def prepare_match_records(
    source: DataFrame, target: DataFrame, key: str, forms: Forms
) -> DataFrame:
    """Materialize the distinct records of both tables with ``in_source``, ``in_target`` and hashed forms."""
    record_cols = [key, *forms]
    sides = {"true": source, "false": target}
    combined = union_all(
        df.selectExpr(*quote_identifiers(record_cols), f"{flag} AS _from_source")
        for flag, df in sides.items()
    )
    records = group_by_columns(
        combined,
        record_cols,
        in_source=F.max("_from_source"),
        in_target=~F.min("_from_source"),
    )
    form_exprs = {
        _form(name, level): form
        for name, levels in forms.items()
        for level, form in enumerate(levels)
    }
    hashes = {}
    for name, levels in forms.items():
        form_cols = quote_identifiers(
            _form(name, level) for level in range(len(levels))
        )
        for level in range(len(levels)):
            hashes[_form(name, level)] = when(
                col(form_cols[-1]) != "", xxhash64(*form_cols[level:])
            )
    # Materialize immediately so the generated node IDs stay stable in downstream steps.
    return materialize(
        records.withColumns(form_exprs).withColumns(
            {**hashes, "node": monotonically_increasing_id()}
        )
    )


def fit_match_model(
    records: DataFrame, key: str, forms: Forms, household_cols: Collection[str] = ()
) -> MatchModel:
    """Fit weights on :func:`prepare_match_records` output. ``household_cols`` are fields a household shares."""
    form_cols = [
        _form(name, level)
        for name, levels in forms.items()
        for level in range(len(levels))
    ]
    num_known_pairs, m_counts = _count_same_key_agreements(records, key, form_cols)
    target_count, u_counts = _count_random_pair_agreements(records, form_cols)
    weights = {}
    for name, levels in forms.items():
        field_form_cols = [_form(name, level) for level in range(len(levels))]
        m_probs = _level_probabilities(
            [m_counts[c] for c in field_form_cols], num_known_pairs
        )
        u_probs = _level_probabilities(
            [u_counts[c] for c in field_form_cols],
            target_count * (target_count - 1) / 2,
        )
        log_ratios = [log(m / u) for m, u in zip(m_probs, u_probs)]
        # Enforce monotonicity: a stricter agreement level must never weigh less than a looser one.
        weights[name] = list(accumulate(reversed(log_ratios), max))[::-1]
    return MatchModel(-log(max(target_count, 1)), weights, household_cols)


def resolve_people(
    records: DataFrame, key: str, model: MatchModel, threshold: float
) -> DataFrame:
    """Transitively cluster :func:`prepare_match_records` rows whose match probability reaches ``threshold``.

    Each person has a master record: the target record with the smallest key, if any. Every record gets
    a ``person_id`` derived from the master, the master's key as ``main_key``, and the cluster size.
    Non-master records also get their ``match_probability`` and ``agreeing_fields`` against the master.
    """
    clusters = _find_matching_groups(records, model, threshold)
    record_cols = [key, *model.weights]
    labelled = records.join(clusters, "node", "left").withColumn(
        "_own", _master_record_sort_key(records, key, record_cols)
    )
    clustered = labelled.filter("group IS NOT NULL")
    masters = clustered.groupBy("group").agg(
        F.min("_own").alias("_main"), F.count("*").alias("person_records")
    )
    singletons = labelled.filter("group IS NULL").selectExpr(
        "*", "_own AS _main", "1L AS person_records"
    )

    is_non_master = expr("node != _main.node")
    agreeing_fields = (
        when(expr(_agreement_expr(name, len(weights) - 2, "_main")), name)
        for name, weights in model.weights.items()
    )
    return union_all(
        [join_lookup(clustered, masters, find_hot_keys(clusters, "group")), singletons]
    ).select(
        *quote_identifiers(record_cols),
        "in_source",
        "in_target",
        col("_main.id").alias("person_id"),
        column(key, "_main").alias("main_key"),
        "person_records",
        when(is_non_master, model.probability("_main")).alias("match_probability"),
        when(is_non_master, concat_ws(",", *agreeing_fields)).alias("agreeing_fields"),
    )


def _find_matching_groups(
    records: DataFrame, model: MatchModel, threshold: float
) -> DataFrame:
    """Return the ``node`` and ``group`` of each record that shares a blocking key with another."""
    null_blocking_key = "struct(bigint(NULL), 0L)"
    blocking_keys = (
        ", ".join(map(_blocking_key, model.sufficient_agreements(threshold)))
        or null_blocking_key
    )
    block_members = records.selectExpr(
        "node", f"inline(array({blocking_keys})) AS (_high, _low)"
    )
    return connected_components(
        edges_by_shared_value(block_members.filter("_high IS NOT NULL"), "node")
    )


def _master_record_sort_key(
    records: DataFrame, key: str, record_cols: Sequence[str]
) -> Column:
    """Build a struct of a record's key, ``id`` and forms that sorts the preferred master record first."""
    hash_parts = (
        lpad(F.hex(row_hash(get_fields(records, record_cols), seed)), 16, "0")
        for seed in (1, 2)
    )
    form_cols = quote_identifiers(
        name for name in records.columns if name.startswith("_form")
    )
    sort_cols = ~col("in_target"), column(key).isNull(), quote_identifier(key)
    return struct(*sort_cols, concat(*hash_parts).alias("id"), "node", *form_cols)


def _count_same_key_agreements(
    records: DataFrame, key: str, form_cols: Sequence[str]
) -> tuple[int, dict[str, int]]:
    """Count keys with a target record and exactly one source record, and how many agree in each form."""
    agreement_sql = (
        "max(if(in_source, {0}, NULL)) = max(if(in_target, {0}, NULL)) AS {0}"
    )
    pairs = (
        drop_null_keys(records, [key])
        .groupBy(quote_identifier(key))
        .agg(
            expr("count_if(in_source) = 1 AND max(in_target) AS _known"),
            *(expr(agreement_sql.format(c)) for c in quote_identifiers(form_cols)),
        )
    )
    total_pairs, *agreement_counts = (
        pairs.filter("_known")
        .agg(F.count("*"), *map(count_if, quote_identifiers(form_cols)))
        .first()
    )
    return total_pairs, dict(zip(form_cols, agreement_counts))


def _count_random_pair_agreements(
    records: DataFrame, form_cols: Sequence[str]
) -> tuple[int, dict[str, float]]:
    """Count target records and, from value frequencies, how many pairs of them agree in each form."""
    target_records = records.filter("in_target")
    values = target_records.select(
        posexplode(array(*quote_identifiers(form_cols)))
    ).filter("col IS NOT NULL")
    pair_counts = (
        values.groupBy("pos", "col")
        .count()
        .groupBy("pos")
        .agg(expr("sum(count / 2 * (count - 1))"))
    )
    counts_by_pos = dict(pair_counts.collect())
    return target_records.count(), {
        c: counts_by_pos.get(pos, 0.0) for pos, c in enumerate(form_cols)
    }


def _level_probabilities(
    cumulative_counts: Sequence[float], total_pairs: float
) -> list[float]:
    counts = [
        max(upper - lower, 0) + _SMOOTHING
        for lower, upper in pairwise([0, *cumulative_counts, total_pairs])
    ]
    return [count / sum(counts) for count in counts]


def _blocking_key(agreement: Mapping[str, int]) -> str:
    """Build SQL for a 128-bit blocking key over the forms in ``agreement``; null if any form is null."""
    form_cols = quote_identifiers(
        _form(name, level) for name, level in agreement.items()
    )
    hash_args = f"X'{repr(agreement).encode().hex()}', {', '.join(form_cols)}"
    all_not_null = " AND ".join(f"{c} IS NOT NULL" for c in form_cols)
    return f"if({all_not_null}, struct(xxhash64(1, {hash_args}), xxhash64(2, {hash_args})), NULL)"


def _agreement_expr(name: str, level: int, other_struct: str) -> str:
    return f"{quote_identifier(_form(name, level))} = {quote_identifier(_form(name, level), other_struct)}"


def _form(name: str, level: int) -> str:
    return f"_form{level}_{name}"
