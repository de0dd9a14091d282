"""Pairs of (job, expected-result SQL) compared by the oracle tests."""

from __future__ import annotations

from rewind.plans import archive, archive_index, delivery, event_jobs, keyed, replay, routing_reports, timeline

CASES = {
    "delivery_status": (delivery.delivery_status, delivery.DELIVERY_STATUS_SQL),
    "retry_candidates": (delivery.retry_candidates, delivery.RETRY_CANDIDATES_SQL),
    "missing_groups": (delivery.missing_groups, delivery.MISSING_GROUPS_SQL),
    "run_summary": (delivery.run_summary, delivery.RUN_SUMMARY_SQL),
    "throughput_by_hub": (delivery.throughput_by_hub, delivery.THROUGHPUT_BY_HUB_SQL),
    "duplicate_delivery_check": (delivery.duplicate_delivery_check, delivery.DUPLICATE_DELIVERY_CHECK_SQL),
    "error_class_counts": (delivery.error_class_counts, delivery.ERROR_CLASS_COUNTS_SQL),
    "failure_report": (delivery.failure_report, delivery.FAILURE_REPORT_SQL),
    "publish_latency_by_batch": (delivery.publish_latency_by_batch, delivery.PUBLISH_LATENCY_BY_BATCH_SQL),
    "duplicate_capture_report": (archive.duplicate_capture_report, archive.DUPLICATE_CAPTURE_REPORT_SQL),
    "late_records": (archive.late_records, archive.LATE_RECORDS_SQL),
    "sequence_gaps": (archive.sequence_gaps, archive.SEQUENCE_GAPS_SQL),
    "capture_inventory": (archive.capture_inventory, archive.CAPTURE_INVENTORY_SQL),
    "validate_capture": (archive.validate_capture, archive.VALIDATE_CAPTURE_SQL),
    "oversized_events": (archive.oversized_events, archive.OVERSIZED_EVENTS_SQL),
    "unregistered_devices": (archive.unregistered_devices, archive.UNREGISTERED_DEVICES_SQL),
    "device_activity_daily": (archive.device_activity_daily, archive.DEVICE_ACTIVITY_DAILY_SQL),
    "ingest_lag": (archive.ingest_lag, archive.INGEST_LAG_SQL),
    "tenant_event_counts": (archive.tenant_event_counts, archive.TENANT_EVENT_COUNTS_SQL),
    "key_partition": (routing_reports.key_partition_table, routing_reports.KEY_PARTITION_SQL),
    "partition_skew_report": (routing_reports.partition_skew_report, routing_reports.PARTITION_SKEW_REPORT_SQL),
    "top_partition_keys": (routing_reports.top_partition_keys, routing_reports.TOP_PARTITION_KEYS_SQL),
    "routing_balance_by_hub": (routing_reports.routing_balance_by_hub, routing_reports.ROUTING_BALANCE_BY_HUB_SQL),
    "calendar_order": (keyed.calendar_order, routing_reports.CALENDAR_ORDER_SQL),
    "capture_timestamp": (event_jobs.capture_timestamp, event_jobs.CAPTURE_TIMESTAMP_SQL),
    "time_bounds": (event_jobs.time_bounds, event_jobs.TIME_BOUNDS_SQL),
    "time_slices": (event_jobs.time_slices, event_jobs.TIME_SLICES_SQL),
    "assign_slices": (event_jobs.assign_slices, event_jobs.ASSIGN_SLICES_SQL),
    "date_range_events": (event_jobs.date_range_events, event_jobs.DATE_RANGE_EVENTS_SQL),
    "catalog_source": (event_jobs.catalog_source, event_jobs.CATALOG_SOURCE_SQL),
    "slice_stats": (keyed.slice_stats, keyed.SLICE_STATS_SQL),
    "partition_summary": (keyed.partition_summary, keyed.PARTITION_SUMMARY_SQL),
    "ordered_events": (keyed.ordered_events, keyed.ORDERED_EVENTS_SQL),
    "pack_batches": (keyed.pack_batches, keyed.PACK_BATCHES_SQL),
    "dry_run_plan": (keyed.dry_run_plan, keyed.DRY_RUN_PLAN_SQL),
    "replay_skew_plan": (keyed.replay_skew_plan, keyed.REPLAY_SKEW_PLAN_SQL),
    "paced_publish": (keyed.paced_publish, keyed.PACED_PUBLISH_SQL),
    "keyed_capture_replay": (replay.keyed_capture_replay, replay.KEYED_CAPTURE_REPLAY_SQL),
    "capture_day_replay": (replay.capture_day_replay, replay.CAPTURE_DAY_REPLAY_SQL),
    "date_range_replay": (replay.date_range_replay, replay.DATE_RANGE_REPLAY_SQL),
    "multi_hub_replay": (replay.multi_hub_replay, replay.MULTI_HUB_REPLAY_SQL),
    "publish_roundtrip": (replay.publish_roundtrip, replay.PUBLISH_ROUNDTRIP_SQL),
    "pacing_time_estimate": (routing_reports.pacing_time_estimate, replay.PACING_TIME_ESTIMATE_SQL),
    "query_replay": (replay.query_replay, replay.QUERY_REPLAY_SQL),
    "joined_query_replay": (replay.joined_query_replay, replay.JOINED_QUERY_REPLAY_SQL),
    "balanced_key_assignment": (routing_reports.balanced_key_assignment, routing_reports.BALANCED_KEY_ASSIGNMENT_SQL),
    "replay_time_floor": (routing_reports.replay_time_floor, routing_reports.REPLAY_TIME_FLOOR_SQL),
    "resume_replay": (replay.resume_replay, replay.RESUME_REPLAY_SQL),
    "delivery_reconciliation": (replay.delivery_reconciliation, replay.DELIVERY_RECONCILIATION_SQL),
    "colocate_partitions": (keyed.colocate_partitions, keyed.COLOCATE_PARTITIONS_SQL),
    "dedup_capture_records": (archive.dedup_capture_records, archive.DEDUP_CAPTURE_RECORDS_SQL),
    "archive_compaction": (archive.archive_compaction, archive.ARCHIVE_COMPACTION_SQL),
    "merge_into_event_store": (archive.merge_into_event_store, archive.MERGE_INTO_EVENT_STORE_SQL),
    "incremental_capture_ingest": (archive.incremental_capture_ingest, archive.INCREMENTAL_CAPTURE_INGEST_SQL),
    "json_field_extract": (archive.json_field_extract, archive.JSON_FIELD_EXTRACT_SQL),
    "body_format_profile": (archive.body_format_profile, archive.BODY_FORMAT_PROFILE_SQL),
    "json_key_partition": (routing_reports.json_key_partition, routing_reports.JSON_KEY_PARTITION_SQL),
    "named_inputs": (event_jobs.named_inputs, event_jobs.NAMED_INPUTS_SQL),
    "query_to_events": (event_jobs.query_to_events, event_jobs.QUERY_TO_EVENTS_SQL),
    "conform_events": (event_jobs.conform_events, event_jobs.CONFORM_EVENTS_SQL),
    "registration_backfill": (archive_index.registration_backfill, archive_index.REGISTRATION_BACKFILL_SQL),
    "alert_context": (timeline.alert_context, timeline.ALERT_CONTEXT_SQL),
    "equal_load_slices": (timeline.equal_load_slices, timeline.EQUAL_LOAD_SLICES_SQL),
    "message_envelope": (event_jobs.message_envelope, event_jobs.MESSAGE_ENVELOPE_SQL),
}
