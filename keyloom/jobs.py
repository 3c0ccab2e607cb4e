"""Registry of all jobs, exported under their CLI names."""

from keyloom.plans.estimates.counts import (
    approx_frequent_values,
    approx_index_cardinality,
    approx_rolling_keys,
)
from keyloom.plans.estimates.layout import (
    approx_profile_sizes,
    approx_split_points,
    new_key_prefilter,
)
from keyloom.plans.exports.batches import (
    cell_bulk_load_batches,
    index_export_batches,
    index_posting_lists,
)
from keyloom.plans.exports.masking import masked_export_risk, masked_profile_export
from keyloom.plans.exports.records import (
    nested_device_documents,
    typed_profile_records,
    wide_profiles,
)
from keyloom.plans.history.days import daily_change_feed, key_growth
from keyloom.plans.history.devices import account_device_as_of, device_history
from keyloom.plans.identity.clusters import (
    cluster_daily_update,
    golden_profiles,
    identity_clusters,
    link_distance,
)
from keyloom.plans.identity.pairs import linked_key_pairs, similar_keys
from keyloom.plans.loads.catalog import catalog_source_publish
from keyloom.plans.loads.catch_up import daily_catch_up_restart, stores_catch_up
from keyloom.plans.loads.index import (
    backfill_index_load,
    daily_index_load,
    index_full_rebuild,
    index_store_upsert,
)
from keyloom.plans.loads.merges import (
    backfill_gap_fill,
    profile_full_rebuild,
    profile_store_upsert,
    versioned_cell_merge,
    versioned_profile_load,
)
from keyloom.plans.loads.profiles import (
    backfill_account_load,
    backfill_profile_load,
    daily_profile_load,
)
from keyloom.plans.loads.runs import backfill_run, daily_delivery, daily_run
from keyloom.plans.lookups.by_key import profile_fetch
from keyloom.plans.lookups.by_text import fuzzy_name_lookup, prefix_lookup
from keyloom.plans.lookups.by_value import (
    lookup_with_profile,
    reverse_lookup,
    reverse_lookup_all_terms,
    reverse_lookup_as_of,
)
from keyloom.plans.models.behaviour import coverage_segments, unusual_keys
from keyloom.plans.models.owners import learned_owner_groups, same_owner_model
from keyloom.plans.models.values import misfiled_value_model
from keyloom.plans.quality.backfill import (
    account_tables_reconciliation,
    backfill_duplicate_audit,
    backfill_key_normalisation,
    backfill_overwrite_preview,
    cell_size_check,
)
from keyloom.plans.quality.drift import feed_drift
from keyloom.plans.quality.feeds import (
    daily_key_quarantine,
    daily_load_metrics,
    field_fill_rates,
    hot_keys,
    late_arrival_report,
)
from keyloom.plans.quality.schemas import schema_version_audit
from keyloom.plans.quality.senders import (
    collector_health,
    daily_key_corrections,
    resend_delays,
)
from keyloom.plans.quality.stores import (
    feed_key_coverage,
    identifier_checks,
    index_id_collisions,
    index_profile_consistency,
    placeholder_values,
    row_key_salt_balance,
)
from keyloom.plans.upkeep.erasure import erasure_residue, key_erasure
from keyloom.plans.upkeep.expiry import cell_store_compaction, index_retention
from keyloom.plans.upkeep.recovery import index_gap_repair, profile_rollback
from keyloom.plans.upkeep.rekeying import index_value_id_migration, row_key_repair
from keyloom.plans.upkeep.reshaping import index_compaction, profile_schema_migration
from keyloom.streaming.health import stream_hourly_feed_health
from keyloom.streaming.index import (
    stream_index_load,
    stream_new_values,
    stream_standing_lookups,
)
from keyloom.streaming.profiles import (
    stream_feed_match,
    stream_profile_upsert,
    stream_sim_changes,
)

__all__ = [
    # Loads
    "daily_index_load",
    "backfill_index_load",
    "index_store_upsert",
    "index_full_rebuild",
    "daily_profile_load",
    "backfill_profile_load",
    "backfill_account_load",
    "daily_run",
    "backfill_run",
    "daily_catch_up_restart",
    "profile_store_upsert",
    "backfill_gap_fill",
    "versioned_cell_merge",
    "profile_full_rebuild",
    "versioned_profile_load",
    "stores_catch_up",
    "daily_delivery",
    "catalog_source_publish",
    # Exports
    "index_export_batches",
    "cell_bulk_load_batches",
    "index_posting_lists",
    "typed_profile_records",
    "nested_device_documents",
    "wide_profiles",
    "masked_profile_export",
    "masked_export_risk",
    # Maintenance
    "index_retention",
    "cell_store_compaction",
    "index_value_id_migration",
    "row_key_repair",
    "index_gap_repair",
    "profile_rollback",
    "key_erasure",
    "erasure_residue",
    "index_compaction",
    "profile_schema_migration",
    # Lookups
    "reverse_lookup",
    "lookup_with_profile",
    "reverse_lookup_as_of",
    "reverse_lookup_all_terms",
    "prefix_lookup",
    "fuzzy_name_lookup",
    "profile_fetch",
    # Data quality
    "daily_key_quarantine",
    "daily_load_metrics",
    "field_fill_rates",
    "late_arrival_report",
    "hot_keys",
    "daily_key_corrections",
    "resend_delays",
    "collector_health",
    "feed_drift",
    "schema_version_audit",
    "backfill_key_normalisation",
    "cell_size_check",
    "account_tables_reconciliation",
    "backfill_overwrite_preview",
    "backfill_duplicate_audit",
    "index_id_collisions",
    "identifier_checks",
    "placeholder_values",
    "row_key_salt_balance",
    "index_profile_consistency",
    "feed_key_coverage",
    # History
    "daily_change_feed",
    "key_growth",
    "device_history",
    "account_device_as_of",
    # Identity resolution
    "linked_key_pairs",
    "similar_keys",
    "identity_clusters",
    "cluster_daily_update",
    "golden_profiles",
    "link_distance",
    # Estimates
    "approx_index_cardinality",
    "approx_rolling_keys",
    "approx_frequent_values",
    "approx_split_points",
    "approx_profile_sizes",
    "new_key_prefilter",
    # Models
    "same_owner_model",
    "learned_owner_groups",
    "misfiled_value_model",
    "coverage_segments",
    "unusual_keys",
    # Streaming
    "stream_index_load",
    "stream_new_values",
    "stream_standing_lookups",
    "stream_profile_upsert",
    "stream_sim_changes",
    "stream_feed_match",
    "stream_hourly_feed_health",
]
